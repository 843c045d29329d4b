-- The whole dimension is derived again for every arrival day, then compared with the day before.
, registered AS (
  SELECT user_id, CAST(regexp_extract(arg_min(src_file, (src_file, line_no)), 'dt=([0-9-]+)', 1) AS DATE) AS day
  FROM silver_user_id_coerced GROUP BY user_id
), arrived AS (
  SELECT l.user_id AS entity_id, l.jurisdiction, l.level AS user_level, l.event_timestamp,
         greatest(r.day, CAST(regexp_extract(l.src_file, 'dt=([0-9-]+)', 1) AS DATE)) AS day
  FROM (SELECT * FROM silver_user_level_coerced
        QUALIFY row_number() OVER (PARTITION BY user_id, event_timestamp ORDER BY src_file, line_no) = 1) l
  JOIN registered r USING (user_id)
  WHERE l.event_timestamp IS NOT NULL
), states AS (
  SELECT d.day AS arrival_date, a.entity_id, a.jurisdiction, a.user_level, a.event_timestamp, a.day AS since,
         coalesce(CAST(lead(a.event_timestamp) OVER w AS DATE), DATE '9999-12-31') AS end_date,
         lead(a.event_timestamp) OVER w IS NULL AS is_current
  FROM (SELECT DISTINCT entity_id, day FROM arrived) d JOIN arrived a ON a.entity_id = d.entity_id AND a.day <= d.day
  WINDOW w AS (PARTITION BY d.entity_id, d.day ORDER BY a.event_timestamp)
)
SELECT arrival_date, CASE WHEN since = arrival_date THEN 'insert' ELSE 'update' END AS change_type, entity_id,
       'human' AS entity_type, jurisdiction, user_level, event_timestamp, CAST(event_timestamp AS DATE) AS start_date, end_date, is_current
FROM states
QUALIFY since = arrival_date
     OR (end_date, is_current) IS DISTINCT FROM lag((end_date, is_current)) OVER (PARTITION BY entity_id, event_timestamp ORDER BY arrival_date)
