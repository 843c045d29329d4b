SELECT user_id, jurisdiction, max(event_timestamp) AS latest_event
FROM silver_user_level
GROUP BY user_id, jurisdiction
