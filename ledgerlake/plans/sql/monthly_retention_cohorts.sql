SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size, count(DISTINCT entity_id) AS active_users
FROM (SELECT entity_id, CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month FROM fact_transactions WHERE transaction_timestamp IS NOT NULL)
JOIN (SELECT entity_id, CAST(date_trunc('month', min(transaction_timestamp)) AS DATE) AS cohort_month,
             count(*) OVER (PARTITION BY date_trunc('month', min(transaction_timestamp))) AS cohort_size
      FROM fact_transactions WHERE transaction_timestamp IS NOT NULL GROUP BY entity_id) USING (entity_id)
GROUP BY ALL
