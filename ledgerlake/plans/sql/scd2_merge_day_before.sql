SELECT entity_id, entity_type, jurisdiction, user_level, event_timestamp, start_date,
       coalesce(CAST(lead(event_timestamp) OVER (PARTITION BY entity_id ORDER BY event_timestamp) AS DATE) - 1,
                DATE '9999-12-31') AS end_date,
       is_current
FROM dim_entity
