SELECT table_name, rule, column_name, row_count, unexpected_count, unexpected_count = 0 AS success
FROM (
SELECT 'silver_deposit' AS table_name, 'between' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_deposit) AS row_count, CAST((SELECT count(*) FROM silver_deposit WHERE amount IS NOT NULL AND (amount < 0 OR isnan(CAST(amount AS DOUBLE)))) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'silver_withdrawals' AS table_name, 'between' AS rule, 'amount' AS column_name, (SELECT count(*) FROM silver_withdrawals) AS row_count, CAST((SELECT count(*) FROM silver_withdrawals WHERE amount IS NOT NULL AND (amount < 0 OR isnan(CAST(amount AS DOUBLE)))) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'fact_transactions' AS table_name, 'between' AS rule, 'amount' AS column_name, (SELECT count(*) FROM fact_transactions) AS row_count, CAST((SELECT count(*) FROM fact_transactions WHERE amount IS NOT NULL AND (amount < 0 OR isnan(CAST(amount AS DOUBLE)))) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_date' AS table_name, 'between' AS rule, 'month' AS column_name, (SELECT count(*) FROM dim_date) AS row_count, CAST((SELECT count(*) FROM dim_date WHERE month IS NOT NULL AND (month < 1 OR month > 12 OR isnan(CAST(month AS DOUBLE)))) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_date' AS table_name, 'between' AS rule, 'year' AS column_name, (SELECT count(*) FROM dim_date) AS row_count, CAST((SELECT count(*) FROM dim_date WHERE year IS NOT NULL AND (year < 2000 OR year > 2100 OR isnan(CAST(year AS DOUBLE)))) AS BIGINT) AS unexpected_count
) r
