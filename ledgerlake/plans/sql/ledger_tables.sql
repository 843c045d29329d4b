-- Silver and gold tables of the ledger, derived from the landed feed tables.
-- Coercion and deduplication follow the library's rules; used as common table expressions.
WITH
silver_deposit_coerced AS (
  SELECT src_file, line_no,
    (SELECT CASE
            WHEN NOT regexp_matches(x.t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN NULL
            WHEN x.sig = '' THEN 0
            WHEN x.e IS NULL OR x.pad < 0 OR x.pad > 40 THEN NULL
            ELSE TRY_CAST((CASE WHEN x.sg = '-' THEN '-' ELSE '' END) || x.sig || repeat('0', greatest(x.pad, 0)) AS BIGINT)
          END
          FROM (SELECT y.*, length(y.idig) + y.e - length(y.sig) AS pad
                FROM (SELECT z.t, z.p.sg AS sg, ltrim(z.p.ip, '0') AS idig,
                             rtrim(ltrim(z.p.ip, '0') || z.p.fp, '0') AS sig,
                             CASE WHEN z.p.ex = '' THEN 0 ELSE TRY_CAST(z.p.ex AS INTEGER) END AS e
                      FROM (SELECT trim(id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t, regexp_extract(trim(id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', ['sg', 'ip', 'fp', 'ex']) AS p) z) y) x) AS id,
    (SELECT CASE WHEN x.ok AND x.dt IS NOT NULL
                THEN make_timestamp(epoch_us(x.dt::TIMESTAMP) + x.h::BIGINT * 3600000000 + x.mi::BIGINT * 60000000
                                    + x.s::BIGINT * 1000000 + x.us - x.off::BIGINT * 60000000) END
          FROM (SELECT y.*, TRY_CAST(y.p.y || '-' || y.p.mo || '-' || y.p.d AS DATE) AS dt,
                       TRY_CAST(y.p.y AS INTEGER) >= 1 AND y.h < 24 AND y.mi < 60 AND y.s < 60
                       AND (y.p.z IN ('', 'Z') OR (TRY_CAST(substr(y.p.z, 2, 2) AS INTEGER) < 24 AND TRY_CAST(substr(y.p.z, 5, 2) AS INTEGER) < 60)) AS ok
                FROM (SELECT z.p,
                             CASE WHEN z.p.h = '' THEN 0 ELSE TRY_CAST(z.p.h AS INTEGER) END AS h,
                             CASE WHEN z.p.mi = '' THEN 0 ELSE TRY_CAST(z.p.mi AS INTEGER) END AS mi,
                             CASE WHEN z.p.s = '' THEN 0 ELSE TRY_CAST(z.p.s AS INTEGER) END AS s,
                             TRY_CAST(substr(z.p.f || '000000', 1, 6) AS BIGINT) AS us,
                             CASE WHEN z.p.z IN ('', 'Z') THEN 0
                                  ELSE (CASE WHEN substr(z.p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                                       * (TRY_CAST(substr(z.p.z, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(z.p.z, 5, 2) AS INTEGER)) END AS off
                      FROM (SELECT CASE WHEN regexp_matches(event_timestamp, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') THEN regexp_extract(event_timestamp, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) END AS p) z
                      WHERE z.p IS NOT NULL) y) x) AS event_timestamp,
    coalesce(user_id, '') AS user_id,
    (SELECT CASE WHEN regexp_matches(x.t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(x.t AS DOUBLE) IS NOT NULL
                   AND NOT isnan(TRY_CAST(x.t AS DOUBLE)) AND NOT isinf(TRY_CAST(x.t AS DOUBLE))
              THEN TRY_CAST(x.t AS DOUBLE) ELSE 0.0 END FROM (SELECT trim(amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t) x) AS amount,
    coalesce(currency, '') AS currency,
    coalesce(tx_status, '') AS tx_status
  FROM deposit_feed
),
silver_deposit AS (
  SELECT id, event_timestamp, user_id, amount, currency, tx_status FROM silver_deposit_coerced
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_file, line_no) = 1
),
silver_withdrawals_coerced AS (
  SELECT src_file, line_no,
    (SELECT CASE
            WHEN NOT regexp_matches(x.t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN NULL
            WHEN x.sig = '' THEN 0
            WHEN x.e IS NULL OR x.pad < 0 OR x.pad > 40 THEN NULL
            ELSE TRY_CAST((CASE WHEN x.sg = '-' THEN '-' ELSE '' END) || x.sig || repeat('0', greatest(x.pad, 0)) AS BIGINT)
          END
          FROM (SELECT y.*, length(y.idig) + y.e - length(y.sig) AS pad
                FROM (SELECT z.t, z.p.sg AS sg, ltrim(z.p.ip, '0') AS idig,
                             rtrim(ltrim(z.p.ip, '0') || z.p.fp, '0') AS sig,
                             CASE WHEN z.p.ex = '' THEN 0 ELSE TRY_CAST(z.p.ex AS INTEGER) END AS e
                      FROM (SELECT trim(id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t, regexp_extract(trim(id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', ['sg', 'ip', 'fp', 'ex']) AS p) z) y) x) AS id,
    (SELECT CASE WHEN x.ok AND x.dt IS NOT NULL
                THEN make_timestamp(epoch_us(x.dt::TIMESTAMP) + x.h::BIGINT * 3600000000 + x.mi::BIGINT * 60000000
                                    + x.s::BIGINT * 1000000 + x.us - x.off::BIGINT * 60000000) END
          FROM (SELECT y.*, TRY_CAST(y.p.y || '-' || y.p.mo || '-' || y.p.d AS DATE) AS dt,
                       TRY_CAST(y.p.y AS INTEGER) >= 1 AND y.h < 24 AND y.mi < 60 AND y.s < 60
                       AND (y.p.z IN ('', 'Z') OR (TRY_CAST(substr(y.p.z, 2, 2) AS INTEGER) < 24 AND TRY_CAST(substr(y.p.z, 5, 2) AS INTEGER) < 60)) AS ok
                FROM (SELECT z.p,
                             CASE WHEN z.p.h = '' THEN 0 ELSE TRY_CAST(z.p.h AS INTEGER) END AS h,
                             CASE WHEN z.p.mi = '' THEN 0 ELSE TRY_CAST(z.p.mi AS INTEGER) END AS mi,
                             CASE WHEN z.p.s = '' THEN 0 ELSE TRY_CAST(z.p.s AS INTEGER) END AS s,
                             TRY_CAST(substr(z.p.f || '000000', 1, 6) AS BIGINT) AS us,
                             CASE WHEN z.p.z IN ('', 'Z') THEN 0
                                  ELSE (CASE WHEN substr(z.p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                                       * (TRY_CAST(substr(z.p.z, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(z.p.z, 5, 2) AS INTEGER)) END AS off
                      FROM (SELECT CASE WHEN regexp_matches(event_timestamp, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') THEN regexp_extract(event_timestamp, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) END AS p) z
                      WHERE z.p IS NOT NULL) y) x) AS event_timestamp,
    coalesce(user_id, '') AS user_id,
    (SELECT CASE WHEN regexp_matches(x.t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(x.t AS DOUBLE) IS NOT NULL
                   AND NOT isnan(TRY_CAST(x.t AS DOUBLE)) AND NOT isinf(TRY_CAST(x.t AS DOUBLE))
              THEN TRY_CAST(x.t AS DOUBLE) ELSE 0.0 END FROM (SELECT trim(amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t) x) AS amount,
    coalesce(interface, '') AS interface,
    coalesce(currency, '') AS currency,
    coalesce(tx_status, '') AS tx_status
  FROM withdrawal_feed
),
silver_withdrawals AS (
  SELECT id, event_timestamp, user_id, amount, interface, currency, tx_status FROM silver_withdrawals_coerced
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_file, line_no) = 1
),
silver_event_coerced AS (
  SELECT src_file, line_no,
    (SELECT CASE
            WHEN NOT regexp_matches(x.t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN NULL
            WHEN x.sig = '' THEN 0
            WHEN x.e IS NULL OR x.pad < 0 OR x.pad > 40 THEN NULL
            ELSE TRY_CAST((CASE WHEN x.sg = '-' THEN '-' ELSE '' END) || x.sig || repeat('0', greatest(x.pad, 0)) AS BIGINT)
          END
          FROM (SELECT y.*, length(y.idig) + y.e - length(y.sig) AS pad
                FROM (SELECT z.t, z.p.sg AS sg, ltrim(z.p.ip, '0') AS idig,
                             rtrim(ltrim(z.p.ip, '0') || z.p.fp, '0') AS sig,
                             CASE WHEN z.p.ex = '' THEN 0 ELSE TRY_CAST(z.p.ex AS INTEGER) END AS e
                      FROM (SELECT trim(id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t, regexp_extract(trim(id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', ['sg', 'ip', 'fp', 'ex']) AS p) z) y) x) AS id,
    (SELECT CASE WHEN x.ok AND x.dt IS NOT NULL
                THEN make_timestamp(epoch_us(x.dt::TIMESTAMP) + x.h::BIGINT * 3600000000 + x.mi::BIGINT * 60000000
                                    + x.s::BIGINT * 1000000 + x.us - x.off::BIGINT * 60000000) END
          FROM (SELECT y.*, TRY_CAST(y.p.y || '-' || y.p.mo || '-' || y.p.d AS DATE) AS dt,
                       TRY_CAST(y.p.y AS INTEGER) >= 1 AND y.h < 24 AND y.mi < 60 AND y.s < 60
                       AND (y.p.z IN ('', 'Z') OR (TRY_CAST(substr(y.p.z, 2, 2) AS INTEGER) < 24 AND TRY_CAST(substr(y.p.z, 5, 2) AS INTEGER) < 60)) AS ok
                FROM (SELECT z.p,
                             CASE WHEN z.p.h = '' THEN 0 ELSE TRY_CAST(z.p.h AS INTEGER) END AS h,
                             CASE WHEN z.p.mi = '' THEN 0 ELSE TRY_CAST(z.p.mi AS INTEGER) END AS mi,
                             CASE WHEN z.p.s = '' THEN 0 ELSE TRY_CAST(z.p.s AS INTEGER) END AS s,
                             TRY_CAST(substr(z.p.f || '000000', 1, 6) AS BIGINT) AS us,
                             CASE WHEN z.p.z IN ('', 'Z') THEN 0
                                  ELSE (CASE WHEN substr(z.p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                                       * (TRY_CAST(substr(z.p.z, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(z.p.z, 5, 2) AS INTEGER)) END AS off
                      FROM (SELECT CASE WHEN regexp_matches(event_timestamp, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') THEN regexp_extract(event_timestamp, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) END AS p) z
                      WHERE z.p IS NOT NULL) y) x) AS event_timestamp,
    coalesce(user_id, '') AS user_id,
    coalesce(event_name, '') AS event_name
  FROM user_event_feed
),
silver_event AS (
  SELECT id, event_timestamp, user_id, event_name FROM silver_event_coerced
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_file, line_no) = 1
),
silver_user_id_coerced AS (
  SELECT src_file, line_no,
    coalesce(user_id, '') AS user_id
  FROM user_registry
),
silver_user_id AS (
  SELECT user_id FROM silver_user_id_coerced
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file, line_no) = 1
),
silver_user_level_coerced AS (
  SELECT src_file, line_no,
    coalesce(user_id, '') AS user_id,
    coalesce(jurisdiction, '') AS jurisdiction,
    (SELECT CASE
            WHEN NOT regexp_matches(x.t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN NULL
            WHEN x.sig = '' THEN 0
            WHEN x.e IS NULL OR x.pad < 0 OR x.pad > 40 THEN NULL
            ELSE TRY_CAST((CASE WHEN x.sg = '-' THEN '-' ELSE '' END) || x.sig || repeat('0', greatest(x.pad, 0)) AS INTEGER)
          END
          FROM (SELECT y.*, length(y.idig) + y.e - length(y.sig) AS pad
                FROM (SELECT z.t, z.p.sg AS sg, ltrim(z.p.ip, '0') AS idig,
                             rtrim(ltrim(z.p.ip, '0') || z.p.fp, '0') AS sig,
                             CASE WHEN z.p.ex = '' THEN 0 ELSE TRY_CAST(z.p.ex AS INTEGER) END AS e
                      FROM (SELECT trim(level, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t, regexp_extract(trim(level, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', ['sg', 'ip', 'fp', 'ex']) AS p) z) y) x) AS level,
    (SELECT CASE WHEN x.ok AND x.dt IS NOT NULL
                THEN make_timestamp(epoch_us(x.dt::TIMESTAMP) + x.h::BIGINT * 3600000000 + x.mi::BIGINT * 60000000
                                    + x.s::BIGINT * 1000000 + x.us - x.off::BIGINT * 60000000) END
          FROM (SELECT y.*, TRY_CAST(y.p.y || '-' || y.p.mo || '-' || y.p.d AS DATE) AS dt,
                       TRY_CAST(y.p.y AS INTEGER) >= 1 AND y.h < 24 AND y.mi < 60 AND y.s < 60
                       AND (y.p.z IN ('', 'Z') OR (TRY_CAST(substr(y.p.z, 2, 2) AS INTEGER) < 24 AND TRY_CAST(substr(y.p.z, 5, 2) AS INTEGER) < 60)) AS ok
                FROM (SELECT z.p,
                             CASE WHEN z.p.h = '' THEN 0 ELSE TRY_CAST(z.p.h AS INTEGER) END AS h,
                             CASE WHEN z.p.mi = '' THEN 0 ELSE TRY_CAST(z.p.mi AS INTEGER) END AS mi,
                             CASE WHEN z.p.s = '' THEN 0 ELSE TRY_CAST(z.p.s AS INTEGER) END AS s,
                             TRY_CAST(substr(z.p.f || '000000', 1, 6) AS BIGINT) AS us,
                             CASE WHEN z.p.z IN ('', 'Z') THEN 0
                                  ELSE (CASE WHEN substr(z.p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                                       * (TRY_CAST(substr(z.p.z, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(z.p.z, 5, 2) AS INTEGER)) END AS off
                      FROM (SELECT CASE WHEN regexp_matches(event_timestamp, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') THEN regexp_extract(event_timestamp, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) END AS p) z
                      WHERE z.p IS NOT NULL) y) x) AS event_timestamp
  FROM level_feed
),
silver_user_level AS (
  SELECT user_id, jurisdiction, level, event_timestamp FROM silver_user_level_coerced
  QUALIFY row_number() OVER (PARTITION BY user_id, event_timestamp ORDER BY src_file, line_no) = 1
),
fact_transactions AS (
  SELECT id AS transaction_id, event_timestamp AS transaction_timestamp, user_id AS entity_id, amount, tx_status,
         'deposit' AS transaction_type FROM silver_deposit
  UNION ALL
  SELECT id, event_timestamp, user_id, amount, tx_status, 'withdrawal' FROM silver_withdrawals
),
dim_entity_versions AS (
  SELECT l.user_id AS entity_id, 'human' AS entity_type, l.jurisdiction, l.level AS user_level, l.event_timestamp
  FROM silver_user_level l
  WHERE l.event_timestamp IS NOT NULL AND l.user_id IN (SELECT user_id FROM silver_user_id)
),
dim_entity AS (
  SELECT entity_id, entity_type, jurisdiction, user_level, event_timestamp,
         CAST(event_timestamp AS DATE) AS start_date,
         coalesce(CAST(lead(event_timestamp) OVER (PARTITION BY entity_id ORDER BY event_timestamp) AS DATE), DATE '9999-12-31') AS end_date,
         lead(event_timestamp) OVER (PARTITION BY entity_id ORDER BY event_timestamp) IS NULL AS is_current
  FROM dim_entity_versions
),
dim_entity_by_jurisdiction AS (
  SELECT entity_id, entity_type, jurisdiction, user_level, event_timestamp,
         CAST(event_timestamp AS DATE) AS start_date,
         coalesce(CAST(lead(event_timestamp) OVER (PARTITION BY entity_id, jurisdiction ORDER BY event_timestamp) AS DATE), DATE '9999-12-31') AS end_date,
         lead(event_timestamp) OVER (PARTITION BY entity_id, jurisdiction ORDER BY event_timestamp) IS NULL AS is_current
  FROM dim_entity_versions
),
dim_date AS (
  SELECT CAST(d AS DATE) AS full_date, dayname(d) AS day_of_week, CAST(month(d) AS INTEGER) AS month,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
  FROM range(DATE '2000-01-01', DATE '2091-01-01', INTERVAL 1 DAY) r(d)
)
