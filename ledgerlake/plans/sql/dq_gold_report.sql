SELECT table_name, rule, column_name, row_count, unexpected_count, unexpected_count = 0 AS success
FROM (
SELECT 'fact_transactions' AS table_name, 'column_exists' AS rule, 'transaction_id' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'transaction_id' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT count(*) FROM fact_transactions WHERE transaction_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'column_exists' AS rule, 'transaction_timestamp' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'transaction_timestamp' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT count(*) FROM fact_transactions WHERE transaction_timestamp IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'column_exists' AS rule, 'entity_id' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'entity_id' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT count(*) FROM fact_transactions WHERE entity_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'column_exists' AS rule, 'amount' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'amount' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT count(*) FROM fact_transactions WHERE amount IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'unique' AS rule, 'transaction_id' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id) g WHERE n > 1) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'between' AS rule, 'amount' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT count(*) FROM fact_transactions WHERE amount IS NOT NULL AND (amount < 0 OR isnan(CAST(amount AS DOUBLE)))) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'column_exists' AS rule, 'entity_id' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'not_null' AS rule, 'entity_id' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST((SELECT count(*) FROM dim_entity WHERE entity_id IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'column_exists' AS rule, 'jurisdiction' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'not_null' AS rule, 'jurisdiction' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST((SELECT count(*) FROM dim_entity WHERE jurisdiction IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'column_exists' AS rule, 'user_level' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'not_null' AS rule, 'user_level' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST((SELECT count(*) FROM dim_entity WHERE user_level IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_entity' AS table_name, 'unique' AS rule, 'entity_id' AS column_name, (SELECT count(*) FROM dim_entity) AS row_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_entity WHERE entity_id IS NOT NULL GROUP BY entity_id) g WHERE n > 1) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_date' AS table_name, 'column_exists' AS rule, 'full_date' AS column_name, (SELECT count(*) FROM dim_date) AS row_count, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'full_date' AS column_name, (SELECT count(*) FROM dim_date) AS row_count, CAST((SELECT count(*) FROM dim_date WHERE full_date IS NULL) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_date' AS table_name, 'in_set' AS rule, 'day_of_week' AS column_name, (SELECT count(*) FROM dim_date) AS row_count, CAST((SELECT count(*) FROM dim_date WHERE day_of_week IS NOT NULL AND day_of_week NOT IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_date' AS table_name, 'between' AS rule, 'month' AS column_name, (SELECT count(*) FROM dim_date) AS row_count, CAST((SELECT count(*) FROM dim_date WHERE month IS NOT NULL AND (month < 1 OR month > 12 OR isnan(CAST(month AS DOUBLE)))) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_date' AS table_name, 'between' AS rule, 'year' AS column_name, (SELECT count(*) FROM dim_date) AS row_count, CAST((SELECT count(*) FROM dim_date WHERE year IS NOT NULL AND (year < 2000 OR year > 2100 OR isnan(CAST(year AS DOUBLE)))) AS BIGINT) AS unexpected_count
) r
