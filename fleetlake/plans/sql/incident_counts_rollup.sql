-- Incidents by type, normalised severity and status, with rollup levels.
-- Feeds are parsed as in the ingest queries: strings as sent, other JSON values as
-- compact JSON text, numbers narrowed to FLOAT, integers in range, strict event times.
WITH emergency_m AS (
  SELECT CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
              ELSE try(decode(value)) END AS t
  FROM feed_messages WHERE topic = 'emergency_topic'
), emergency_j AS (
  SELECT CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
              THEN t::JSON END AS j
  FROM emergency_m
), emergency_p AS (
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
    CASE json_type(j, '$."type"') WHEN 'VARCHAR' THEN j->>'$."type"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."type"') AS VARCHAR) END AS type,
    CASE json_type(j, '$."location"') WHEN 'VARCHAR' THEN j->>'$."location"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."location"') AS VARCHAR) END AS location,
    CASE json_type(j, '$."severity"') WHEN 'VARCHAR' THEN j->>'$."severity"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."severity"') AS VARCHAR) END AS severity,
    CASE json_type(j, '$."status"') WHEN 'VARCHAR' THEN j->>'$."status"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."status"') AS VARCHAR) END AS status,
    CASE json_type(j, '$."description"') WHEN 'VARCHAR' THEN j->>'$."description"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."description"') AS VARCHAR) END AS description
  FROM emergency_j
), emergency AS (
  SELECT id, device_id, "timestamp", type, location, severity, status, description, CASE WHEN json_type(TRY_CAST(location AS JSON)) = 'ARRAY'
            AND list_bool_and(list_transform(CAST(json_extract(TRY_CAST(location AS JSON), '$[*]') AS JSON[]),
                              lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL')))
       THEN CAST(json_extract(TRY_CAST(location AS JSON), '$[0]') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(TRY_CAST(location AS JSON)) = 'ARRAY'
            AND list_bool_and(list_transform(CAST(json_extract(TRY_CAST(location AS JSON), '$[*]') AS JSON[]),
                              lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL')))
       THEN CAST(json_extract(TRY_CAST(location AS JSON), '$[1]') AS DOUBLE) END AS longitude
  FROM emergency_p
),
norm AS (
  SELECT type, status,
         CASE lower(regexp_replace(severity, '^\s+|\s+$', '', 'g'))
              WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High'
              ELSE regexp_replace(severity, '^\s+|\s+$', '', 'g') END AS severity
  FROM emergency
)
SELECT CAST(CASE grouping(type, severity, status) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       type, severity, status, count(*) AS incidents
FROM norm GROUP BY ROLLUP (type, severity, status)
