SELECT entity_id, min(transaction_timestamp) AS transaction_timestamp
FROM fact_transactions
WHERE transaction_type = 'deposit' AND CAST(transaction_timestamp AS DATE) = DATE '2023-03-15'
GROUP BY entity_id
HAVING count(transaction_id) > 5
