SELECT id AS transaction_id, transaction_type, arg_min(tx_status, (src_file, line_no)) AS kept_status,
       arg_max(tx_status, (src_file, line_no)) AS latest_status, CAST(regexp_extract(max(src_file), 'dt=([0-9-]+)', 1) AS DATE) AS corrected_on
FROM (SELECT id, tx_status, src_file, line_no, 'deposit' AS transaction_type FROM silver_deposit_coerced
      UNION ALL SELECT id, tx_status, src_file, line_no, 'withdrawal' FROM silver_withdrawals_coerced)
WHERE id IS NOT NULL
GROUP BY id, transaction_type
HAVING kept_status <> latest_status
