SELECT feed, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE raw IS NULL) AS null_values,
       count(*) FILTER (WHERE raw IS NOT NULL AND NOT readable) AS bad_values
FROM (
  SELECT 'deposit' AS feed, 'id' AS column_name, r.id AS raw, c.id IS NOT NULL AS readable
  FROM deposit_feed r JOIN silver_deposit_coerced c USING (src_file, line_no)
  UNION ALL SELECT 'deposit', 'event_timestamp', r.event_timestamp, c.event_timestamp IS NOT NULL
  FROM deposit_feed r JOIN silver_deposit_coerced c USING (src_file, line_no)
  UNION ALL SELECT 'deposit', 'amount', r.amount,
         regexp_matches(trim(r.amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         AND NOT isnan(TRY_CAST(trim(r.amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(r.amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE))
  FROM deposit_feed r
  UNION ALL SELECT 'withdrawals', 'id', r.id, c.id IS NOT NULL
  FROM withdrawal_feed r JOIN silver_withdrawals_coerced c USING (src_file, line_no)
  UNION ALL SELECT 'withdrawals', 'event_timestamp', r.event_timestamp, c.event_timestamp IS NOT NULL
  FROM withdrawal_feed r JOIN silver_withdrawals_coerced c USING (src_file, line_no)
  UNION ALL SELECT 'withdrawals', 'amount', r.amount,
         regexp_matches(trim(r.amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         AND NOT isnan(TRY_CAST(trim(r.amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(r.amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE))
  FROM withdrawal_feed r
  UNION ALL SELECT 'event', 'id', r.id, c.id IS NOT NULL
  FROM user_event_feed r JOIN silver_event_coerced c USING (src_file, line_no)
  UNION ALL SELECT 'event', 'event_timestamp', r.event_timestamp, c.event_timestamp IS NOT NULL
  FROM user_event_feed r JOIN silver_event_coerced c USING (src_file, line_no)
  UNION ALL SELECT 'user_level', 'level', r.level, c.level IS NOT NULL
  FROM level_feed r JOIN silver_user_level_coerced c USING (src_file, line_no)
  UNION ALL SELECT 'user_level', 'event_timestamp', r.event_timestamp, c.event_timestamp IS NOT NULL
  FROM level_feed r JOIN silver_user_level_coerced c USING (src_file, line_no)
) t
GROUP BY feed, column_name
