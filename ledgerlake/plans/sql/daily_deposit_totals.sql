SELECT CAST(event_timestamp AS DATE) AS day, currency, count(*) AS deposit_count, sum(amount) AS total_amount
FROM silver_deposit
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
