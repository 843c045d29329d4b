SELECT table_name, rule, column_name, row_count, unexpected_count, unexpected_count = 0 AS success
FROM (
SELECT 'silver_user_level' AS table_name, 'in_set' AS rule, 'level' AS column_name, (SELECT count(*) FROM silver_user_level) AS row_count, CAST((SELECT count(*) FROM silver_user_level WHERE level IS NOT NULL AND level NOT IN (1, 2, 3)) AS BIGINT) AS unexpected_count
UNION ALL
SELECT 'dim_date' AS table_name, 'in_set' AS rule, 'day_of_week' AS column_name, (SELECT count(*) FROM dim_date) AS row_count, CAST((SELECT count(*) FROM dim_date WHERE day_of_week IS NOT NULL AND day_of_week NOT IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')) AS BIGINT) AS unexpected_count
) r
