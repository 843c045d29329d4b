SELECT avg(amount) AS average_deposit
FROM (
  SELECT f.amount, d.user_level, d.jurisdiction
  FROM fact_transactions f
  ASOF JOIN dim_entity d ON f.entity_id = d.entity_id AND f.transaction_timestamp >= d.event_timestamp
  WHERE f.transaction_type = 'deposit'
) t
WHERE user_level = 2 AND jurisdiction = 'mx'
