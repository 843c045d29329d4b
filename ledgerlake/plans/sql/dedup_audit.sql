SELECT 'silver_deposit' AS table_name, (SELECT count(*) FROM deposit_feed) AS rows_before,
       (SELECT count(*) FROM silver_deposit) AS rows_after,
       (SELECT count(*) FROM deposit_feed) - (SELECT count(*) FROM silver_deposit) AS rows_removed
UNION ALL SELECT 'silver_withdrawals', (SELECT count(*) FROM withdrawal_feed), (SELECT count(*) FROM silver_withdrawals),
       (SELECT count(*) FROM withdrawal_feed) - (SELECT count(*) FROM silver_withdrawals)
UNION ALL SELECT 'silver_event', (SELECT count(*) FROM user_event_feed), (SELECT count(*) FROM silver_event),
       (SELECT count(*) FROM user_event_feed) - (SELECT count(*) FROM silver_event)
UNION ALL SELECT 'silver_user_id', (SELECT count(*) FROM user_registry), (SELECT count(*) FROM silver_user_id),
       (SELECT count(*) FROM user_registry) - (SELECT count(*) FROM silver_user_id)
UNION ALL SELECT 'silver_user_level', (SELECT count(*) FROM level_feed), (SELECT count(*) FROM silver_user_level),
       (SELECT count(*) FROM level_feed) - (SELECT count(*) FROM silver_user_level)
