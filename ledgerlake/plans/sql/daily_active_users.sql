SELECT CAST(transaction_timestamp AS DATE) AS day, count(DISTINCT entity_id) AS active_users
FROM fact_transactions
WHERE transaction_timestamp IS NOT NULL
GROUP BY 1
