SELECT c.src_file, c.line_no, r.amount AS raw, c.amount AS value
FROM silver_deposit_coerced c JOIN deposit_feed r USING (src_file, line_no)
UNION ALL
SELECT c.src_file, c.line_no, r.amount, c.amount
FROM silver_withdrawals_coerced c JOIN withdrawal_feed r USING (src_file, line_no)
