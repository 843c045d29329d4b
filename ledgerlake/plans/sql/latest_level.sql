SELECT user_id, jurisdiction, max(event_timestamp) AS latest_event,
       (arg_max({'level': level}, event_timestamp) FILTER (WHERE event_timestamp IS NOT NULL)).level AS level
FROM silver_user_level
GROUP BY user_id, jurisdiction
