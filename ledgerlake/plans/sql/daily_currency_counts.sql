SELECT CAST(event_timestamp AS DATE) AS day, transaction_type, count(DISTINCT currency) AS unique_currencies
FROM (
  SELECT id, event_timestamp, currency, 'deposit' AS transaction_type FROM silver_deposit
  UNION ALL
  SELECT id, event_timestamp, currency, 'withdrawal' FROM silver_withdrawals
) t
WHERE id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2
