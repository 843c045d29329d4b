SELECT u.user_id
FROM silver_user_id u
WHERE NOT EXISTS (
  SELECT 1 FROM fact_transactions f WHERE f.transaction_type = 'deposit' AND f.entity_id = u.user_id
)
