SELECT * FROM silver_event
