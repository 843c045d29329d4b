SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_deposit WHERE id IS NULL
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'event_timestamp' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_deposit WHERE event_timestamp IS NULL
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_deposit WHERE user_id IS NULL
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'amount' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_deposit WHERE amount IS NULL
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'currency' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_deposit WHERE currency IS NULL
UNION ALL
SELECT 'silver_deposit' AS table_name, 'not_null' AS rule, 'tx_status' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_deposit WHERE tx_status IS NULL
UNION ALL
SELECT 'silver_deposit', 'unique', 'id', CAST(id AS VARCHAR) FROM silver_deposit WHERE id IN (SELECT id FROM silver_deposit WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'silver_deposit', 'between', 'amount', CAST(amount AS VARCHAR) FROM silver_deposit WHERE amount IS NOT NULL AND (amount < 0 OR isnan(CAST(amount AS DOUBLE)))
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_event WHERE id IS NULL
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'event_timestamp' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_event WHERE event_timestamp IS NULL
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_event WHERE user_id IS NULL
UNION ALL
SELECT 'silver_event' AS table_name, 'not_null' AS rule, 'event_name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_event WHERE event_name IS NULL
UNION ALL
SELECT 'silver_event', 'unique', 'id', CAST(id AS VARCHAR) FROM silver_event WHERE id IN (SELECT id FROM silver_event WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'silver_user_id' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_user_id WHERE user_id IS NULL
UNION ALL
SELECT 'silver_user_id', 'unique', 'user_id', CAST(user_id AS VARCHAR) FROM silver_user_id WHERE user_id IN (SELECT user_id FROM silver_user_id WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'silver_user_level' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_user_level WHERE user_id IS NULL
UNION ALL
SELECT 'silver_user_level' AS table_name, 'not_null' AS rule, 'jurisdiction' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_user_level WHERE jurisdiction IS NULL
UNION ALL
SELECT 'silver_user_level', 'in_set', 'level', CAST(level AS VARCHAR) FROM silver_user_level WHERE level IS NOT NULL AND level NOT IN (1, 2, 3)
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_withdrawals WHERE id IS NULL
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'event_timestamp' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_withdrawals WHERE event_timestamp IS NULL
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_withdrawals WHERE user_id IS NULL
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'amount' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_withdrawals WHERE amount IS NULL
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'not_null' AS rule, 'currency' AS column_name, CAST(NULL AS VARCHAR) AS value FROM silver_withdrawals WHERE currency IS NULL
UNION ALL
SELECT 'silver_withdrawals', 'unique', 'id', CAST(id AS VARCHAR) FROM silver_withdrawals WHERE id IN (SELECT id FROM silver_withdrawals WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'silver_withdrawals', 'between', 'amount', CAST(amount AS VARCHAR) FROM silver_withdrawals WHERE amount IS NOT NULL AND (amount < 0 OR isnan(CAST(amount AS DOUBLE)))
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'transaction_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM fact_transactions WHERE transaction_id IS NULL
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'transaction_timestamp' AS column_name, CAST(NULL AS VARCHAR) AS value FROM fact_transactions WHERE transaction_timestamp IS NULL
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'entity_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM fact_transactions WHERE entity_id IS NULL
UNION ALL
SELECT 'fact_transactions' AS table_name, 'not_null' AS rule, 'amount' AS column_name, CAST(NULL AS VARCHAR) AS value FROM fact_transactions WHERE amount IS NULL
UNION ALL
SELECT 'fact_transactions', 'unique', 'transaction_id', CAST(transaction_id AS VARCHAR) FROM fact_transactions WHERE transaction_id IN (SELECT transaction_id FROM fact_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
UNION ALL
SELECT 'fact_transactions', 'between', 'amount', CAST(amount AS VARCHAR) FROM fact_transactions WHERE amount IS NOT NULL AND (amount < 0 OR isnan(CAST(amount AS DOUBLE)))
UNION ALL
SELECT 'dim_entity' AS table_name, 'not_null' AS rule, 'entity_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM dim_entity WHERE entity_id IS NULL
UNION ALL
SELECT 'dim_entity' AS table_name, 'not_null' AS rule, 'jurisdiction' AS column_name, CAST(NULL AS VARCHAR) AS value FROM dim_entity WHERE jurisdiction IS NULL
UNION ALL
SELECT 'dim_entity' AS table_name, 'not_null' AS rule, 'user_level' AS column_name, CAST(NULL AS VARCHAR) AS value FROM dim_entity WHERE user_level IS NULL
UNION ALL
SELECT 'dim_entity', 'unique', 'entity_id', CAST(entity_id AS VARCHAR) FROM dim_entity WHERE entity_id IN (SELECT entity_id FROM dim_entity WHERE entity_id IS NOT NULL GROUP BY entity_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'full_date' AS column_name, CAST(NULL AS VARCHAR) AS value FROM dim_date WHERE full_date IS NULL
UNION ALL
SELECT 'dim_date', 'in_set', 'day_of_week', CAST(day_of_week AS VARCHAR) FROM dim_date WHERE day_of_week IS NOT NULL AND day_of_week NOT IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
UNION ALL
SELECT 'dim_date', 'between', 'month', CAST(month AS VARCHAR) FROM dim_date WHERE month IS NOT NULL AND (month < 1 OR month > 12 OR isnan(CAST(month AS DOUBLE)))
UNION ALL
SELECT 'dim_date', 'between', 'year', CAST(year AS VARCHAR) FROM dim_date WHERE year IS NOT NULL AND (year < 2000 OR year > 2100 OR isnan(CAST(year AS DOUBLE)))
