SELECT entity_id, v.jurisdiction, v.user_level, v.event_timestamp
FROM (
  SELECT entity_id,
         arg_max({'jurisdiction': jurisdiction, 'user_level': user_level, 'event_timestamp': event_timestamp},
                 event_timestamp) AS v
  FROM dim_entity
  WHERE event_timestamp <= TIMESTAMP '2023-06-30 23:59:59.999999'
  GROUP BY entity_id
) t
