SELECT * FROM silver_user_id
