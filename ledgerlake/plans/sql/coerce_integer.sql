SELECT c.src_file, c.line_no, r.id AS raw, c.id AS value
FROM silver_deposit_coerced c JOIN deposit_feed r USING (src_file, line_no)
UNION ALL
SELECT c.src_file, c.line_no, r.id, c.id
FROM silver_withdrawals_coerced c JOIN withdrawal_feed r USING (src_file, line_no)
UNION ALL
SELECT c.src_file, c.line_no, r.id, c.id
FROM silver_event_coerced c JOIN user_event_feed r USING (src_file, line_no)
