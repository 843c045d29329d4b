SELECT * FROM silver_deposit
