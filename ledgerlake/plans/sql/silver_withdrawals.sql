SELECT * FROM silver_withdrawals
