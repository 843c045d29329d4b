SELECT count(DISTINCT s.currency) AS unique_currencies_deposited
FROM fact_transactions f
JOIN silver_deposit s ON f.transaction_id = s.id
WHERE f.transaction_type = 'deposit' AND CAST(f.transaction_timestamp AS DATE) = DATE '2023-03-15'
