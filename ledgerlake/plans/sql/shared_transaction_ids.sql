SELECT d.id, d.user_id AS deposit_user, w.user_id AS withdrawal_user, d.user_id = w.user_id AS same_user
FROM silver_deposit d
JOIN silver_withdrawals w ON d.id = w.id
