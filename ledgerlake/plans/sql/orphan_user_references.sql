SELECT feed, user_id, count(*) AS row_count
FROM (
  SELECT 'deposit' AS feed, user_id FROM silver_deposit
  UNION ALL SELECT 'withdrawals', user_id FROM silver_withdrawals
  UNION ALL SELECT 'event', user_id FROM silver_event
  UNION ALL SELECT 'user_level', user_id FROM silver_user_level
) t
WHERE user_id NOT IN (SELECT user_id FROM silver_user_id)
GROUP BY feed, user_id
