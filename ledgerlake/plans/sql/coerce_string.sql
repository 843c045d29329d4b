SELECT src_file, line_no, user_id AS raw, coalesce(user_id, '') AS value FROM deposit_feed
UNION ALL SELECT src_file, line_no, user_id, coalesce(user_id, '') FROM withdrawal_feed
UNION ALL SELECT src_file, line_no, user_id, coalesce(user_id, '') FROM user_event_feed
UNION ALL SELECT src_file, line_no, user_id, coalesce(user_id, '') FROM level_feed
UNION ALL SELECT src_file, line_no, user_id, coalesce(user_id, '') FROM user_registry
