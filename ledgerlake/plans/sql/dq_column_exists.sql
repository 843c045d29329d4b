SELECT table_name, rule, column_name, row_count, unexpected_count, unexpected_count = 0 AS success
FROM (
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'currency' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'column_exists' AS rule, 'tx_status' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'column_exists' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'column_exists' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'column_exists' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'column_exists' AS rule, 'event_name' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_id' AS table_name, 'column_exists' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_user_id) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_level' AS table_name, 'column_exists' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_level' AS table_name, 'column_exists' AS rule, 'jurisdiction' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_level' AS table_name, 'column_exists' AS rule, 'level' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'column_exists' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'column_exists' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'column_exists' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'column_exists' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'column_exists' AS rule, 'currency' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'column_exists' AS rule, 'transaction_id' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'column_exists' AS rule, 'transaction_timestamp' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'column_exists' AS rule, 'entity_id' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'column_exists' AS rule, 'amount' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'column_exists' AS rule, 'entity_id' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'column_exists' AS rule, 'jurisdiction' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'column_exists' AS rule, 'user_level' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_date' AS table_name, 'column_exists' AS rule, 'full_date' AS column_name, (SELECT count(*) FROM dim_date) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
) r
