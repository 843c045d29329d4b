SELECT table_name, rule, column_name, row_count, unexpected_count, unexpected_count = 0 AS success
FROM (
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE event_timestamp IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE user_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE amount IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'currency' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE currency IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'tx_status' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE tx_status IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST((SELECT count(*) FROM silver_event WHERE id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST((SELECT count(*) FROM silver_event WHERE event_timestamp IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST((SELECT count(*) FROM silver_event WHERE user_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'event_name' AS column_name, (SELECT count(*) FROM silver_event) AS row_count, CAST((SELECT count(*) FROM silver_event WHERE event_name IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_id' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_user_id) AS row_count, CAST((SELECT count(*) FROM silver_user_id WHERE user_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_level' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST((SELECT count(*) FROM silver_user_level WHERE user_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_user_level' AS table_name, 'not_null' AS rule, 'jurisdiction' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST((SELECT count(*) FROM silver_user_level WHERE jurisdiction IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'id' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'event_timestamp' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE event_timestamp IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE user_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE amount IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'currency' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE currency IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'transaction_id' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT count(*) FROM fact_transactions WHERE transaction_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'transaction_timestamp' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT count(*) FROM fact_transactions WHERE transaction_timestamp IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'entity_id' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT count(*) FROM fact_transactions WHERE entity_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'amount' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT count(*) FROM fact_transactions WHERE amount IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'not_null' AS rule, 'entity_id' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST((SELECT count(*) FROM dim_entity WHERE entity_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'not_null' AS rule, 'jurisdiction' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST((SELECT count(*) FROM dim_entity WHERE jurisdiction IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'not_null' AS rule, 'user_level' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST((SELECT count(*) FROM dim_entity WHERE user_level IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'full_date' AS column_name, (SELECT count(*) FROM dim_date) AS row_count, CAST((SELECT count(*) FROM dim_date WHERE full_date IS NULL) AS BIGINT) AS unexpected_count
) r
