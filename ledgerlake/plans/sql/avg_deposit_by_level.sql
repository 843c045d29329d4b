SELECT avg(f.amount) AS average_deposit
FROM fact_transactions f
JOIN dim_entity d ON f.entity_id = d.entity_id
WHERE f.transaction_type = 'deposit' AND d.user_level = 2 AND d.jurisdiction = 'mx'
