SELECT entity_id,
       coalesce(entity_type, 'unknown') AS entity_type,
       coalesce(jurisdiction, 'unknown') AS jurisdiction,
       coalesce(user_level, 0) AS user_level,
       coalesce(event_timestamp, TIMESTAMP '1970-01-01 00:00:00') AS event_timestamp,
       coalesce(start_date, DATE '1970-01-01') AS start_date,
       coalesce(end_date, DATE '9999-12-31') AS end_date,
       coalesce(is_current, false) AS is_current
FROM (
  SELECT * FROM dim_entity
  UNION ALL BY NAME
  SELECT user_id AS entity_id FROM silver_user_id WHERE user_id NOT IN (SELECT entity_id FROM dim_entity)
) t
