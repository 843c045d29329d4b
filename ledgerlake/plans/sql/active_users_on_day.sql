SELECT count(DISTINCT entity_id) AS active_users
FROM fact_transactions
WHERE CAST(transaction_timestamp AS DATE) = DATE '2023-03-15'
