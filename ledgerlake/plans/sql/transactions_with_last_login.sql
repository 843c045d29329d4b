SELECT f.transaction_id, f.transaction_type, f.transaction_timestamp, f.entity_id, l.event_timestamp AS last_login
FROM fact_transactions f
ASOF LEFT JOIN (SELECT DISTINCT user_id, event_timestamp FROM silver_event
                WHERE event_name = 'login' AND event_timestamp IS NOT NULL) l
  ON f.entity_id = l.user_id AND f.transaction_timestamp >= l.event_timestamp
