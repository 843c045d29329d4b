SELECT c.year, c.quarter, c.month, f.transaction_type, count(*) AS transaction_count,
       sum(f.amount) AS total_amount, count(DISTINCT f.entity_id) AS distinct_entities
FROM fact_transactions f
JOIN dim_date c ON CAST(f.transaction_timestamp AS DATE) = c.full_date
GROUP BY 1, 2, 3, 4
