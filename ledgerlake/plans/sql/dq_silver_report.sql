SELECT table_name, rule, column_name, row_count, unexpected_count, unexpected_count = 0 AS success
FROM (
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE event_timestamp IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE user_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE amount IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'currency' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'currency' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE currency IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'tx_status' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'tx_status' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE tx_status IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'unique' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_deposit WHERE id IS NOT NULL GROUP BY id) g WHERE n > 1) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'between' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE amount IS NOT NULL AND (amount < 0 OR isnan(CAST(amount AS DOUBLE)))) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'column_exists' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST((SELECT count(*) FROM silver_event WHERE id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'column_exists' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST((SELECT count(*) FROM silver_event WHERE event_timestamp IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'column_exists' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST((SELECT count(*) FROM silver_event WHERE user_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'column_exists' AS rule, 'event_name' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'event_name' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST((SELECT count(*) FROM silver_event WHERE event_name IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'unique' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_event WHERE id IS NOT NULL GROUP BY id) g WHERE n > 1) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_id' AS table_name, 'column_exists' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_user_id) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_id' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_user_id) AS row_count, CAST((SELECT count(*) FROM silver_user_id WHERE user_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_id' AS table_name, 'unique' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_user_id) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_user_id WHERE user_id IS NOT NULL GROUP BY user_id) g WHERE n > 1) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_level' AS table_name, 'column_exists' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_level' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST((SELECT count(*) FROM silver_user_level WHERE user_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_level' AS table_name, 'column_exists' AS rule, 'jurisdiction' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_level' AS table_name, 'not_null' AS rule, 'jurisdiction' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST((SELECT count(*) FROM silver_user_level WHERE jurisdiction IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_level' AS table_name, 'column_exists' AS rule, 'level' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_level' AS table_name, 'in_set' AS rule, 'level' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST((SELECT count(*) FROM silver_user_level WHERE level IS NOT NULL AND level NOT IN (1, 2, 3)) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'column_exists' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'column_exists' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE event_timestamp IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'column_exists' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE user_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'column_exists' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE amount IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'column_exists' AS rule, 'currency' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'currency' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE currency IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'unique' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_withdrawals WHERE id IS NOT NULL GROUP BY id) g WHERE n > 1) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'between' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE amount IS NOT NULL AND (amount < 0 OR isnan(CAST(amount AS DOUBLE)))) AS BIGINT) AS unexpected_count
) r
