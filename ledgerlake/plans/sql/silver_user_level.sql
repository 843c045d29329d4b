SELECT * FROM silver_user_level
