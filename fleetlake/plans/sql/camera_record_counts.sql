-- Records, distinct records, devices and first/last sighting per camera.
-- Feeds are parsed as in the ingest queries: strings as sent, other JSON values as
-- compact JSON text, numbers narrowed to FLOAT, integers in range, strict event times.
WITH traffic_m AS (
  SELECT CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
              ELSE try(decode(value)) END AS t
  FROM feed_messages WHERE topic = 'traffic_topic'
), traffic_j AS (
  SELECT CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
              THEN t::JSON END AS j
  FROM traffic_m
), traffic_p AS (
  SELECT
    CASE json_type(j, '$."id"') WHEN 'VARCHAR' THEN j->>'$."id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."id"') AS VARCHAR) END AS id,
    CASE json_type(j, '$."device_id"') WHEN 'VARCHAR' THEN j->>'$."device_id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."device_id"') AS VARCHAR) END AS device_id,
    CASE WHEN json_type(j, '$."timestamp"') IN ('BIGINT', 'UBIGINT')
              THEN to_timestamp(CAST(json_extract(j, '$."timestamp"') AS BIGINT))
         WHEN json_type(j, '$."timestamp"') = 'VARCHAR'
              AND regexp_matches(j->>'$."timestamp"',
                  '^\d{4}-\d{2}-\d{2}T? ?\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
              THEN try(make_timestamp(
                  CAST(substr(j->>'$."timestamp"', 1, 4) AS BIGINT),
                  CAST(substr(j->>'$."timestamp"', 6, 2) AS BIGINT),
                  CAST(substr(j->>'$."timestamp"', 9, 2) AS BIGINT),
                  CAST(regexp_extract(j->>'$."timestamp"', '(\d{2}):\d{2}:\d{2}', 1) AS BIGINT),
                  CAST(regexp_extract(j->>'$."timestamp"', '\d{2}:(\d{2}):\d{2}', 1) AS BIGINT),
                  CAST(regexp_extract(j->>'$."timestamp"', ':(\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$', 1) AS DOUBLE))
                - to_minutes(CAST(coalesce(nullif(regexp_extract(j->>'$."timestamp"', '([+-])\d{2}:\d{2}$', 1) || '1', '1'), '+1') AS BIGINT)
                    * (60 * CAST(coalesce(nullif(regexp_extract(j->>'$."timestamp"', '[+-](\d{2}):\d{2}$', 1), ''), '0') AS BIGINT)
                       + CAST(coalesce(nullif(regexp_extract(j->>'$."timestamp"', '[+-]\d{2}:(\d{2})$', 1), ''), '0') AS BIGINT))))
                AT TIME ZONE 'UTC'
    END AS "timestamp",
    CASE json_type(j, '$."location"') WHEN 'VARCHAR' THEN j->>'$."location"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."location"') AS VARCHAR) END AS location,
    CASE json_type(j, '$."camera_id"') WHEN 'VARCHAR' THEN j->>'$."camera_id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."camera_id"') AS VARCHAR) END AS camera_id,
    CASE json_type(j, '$."snapshot"') WHEN 'VARCHAR' THEN j->>'$."snapshot"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."snapshot"') AS VARCHAR) END AS snapshot
  FROM traffic_j
), traffic AS (
  SELECT id, device_id, "timestamp", location, camera_id, snapshot
  FROM traffic_p
)
SELECT camera_id, count(*) AS records, count(DISTINCT id) AS distinct_records,
       count(DISTINCT device_id) AS devices, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM traffic GROUP BY camera_id
