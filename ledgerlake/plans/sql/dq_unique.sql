SELECT table_name, rule, column_name, row_count, unexpected_count, unexpected_count = 0 AS success
FROM (
SELECT 'silver_deposit' AS table_name, 'unique' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_deposit WHERE id IS NOT NULL GROUP BY id) g WHERE n > 1) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'unique' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_event WHERE id IS NOT NULL GROUP BY id) g WHERE n > 1) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_id' AS table_name, 'unique' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_user_id) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_user_id WHERE user_id IS NOT NULL GROUP BY user_id) g WHERE n > 1) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'unique' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_withdrawals WHERE id IS NOT NULL GROUP BY id) g WHERE n > 1) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'unique' AS rule, 'transaction_id' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id) g WHERE n > 1) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'unique' AS rule, 'entity_id' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_entity WHERE entity_id IS NOT NULL GROUP BY entity_id) g WHERE n > 1) AS BIGINT) AS unexpected_count
) r
