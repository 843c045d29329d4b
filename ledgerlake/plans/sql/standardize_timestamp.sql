SELECT c.src_file, c.line_no, r.event_timestamp AS raw, c.event_timestamp AS value
FROM silver_deposit_coerced c JOIN deposit_feed r USING (src_file, line_no)
UNION ALL
SELECT c.src_file, c.line_no, r.event_timestamp, c.event_timestamp
FROM silver_withdrawals_coerced c JOIN withdrawal_feed r USING (src_file, line_no)
UNION ALL
SELECT c.src_file, c.line_no, r.event_timestamp, c.event_timestamp
FROM silver_event_coerced c JOIN user_event_feed r USING (src_file, line_no)
UNION ALL
SELECT c.src_file, c.line_no, r.event_timestamp, c.event_timestamp
FROM silver_user_level_coerced c JOIN level_feed r USING (src_file, line_no)
