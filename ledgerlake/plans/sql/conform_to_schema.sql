SELECT src_file, line_no, id, event_timestamp, user_id, amount, currency, tx_status FROM silver_deposit_coerced
