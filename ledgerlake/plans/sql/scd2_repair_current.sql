SELECT entity_id, entity_type, jurisdiction, user_level, event_timestamp, start_date, end_date,
       event_timestamp = max(event_timestamp) OVER (PARTITION BY entity_id) AS is_current
FROM dim_entity_by_jurisdiction
