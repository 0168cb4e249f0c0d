-- compact_lake_files: the vehicle lake table equals the parsed vehicle messages.
-- Strings are kept as sent, other JSON values become compact JSON text; numbers
-- narrow to FLOAT; integers only within INTEGER range; event time is ISO text
-- (optional fraction, optional Z or offset) or epoch seconds; anything else is NULL.
WITH m AS (
  SELECT CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
              ELSE try(decode(value)) END AS t
  FROM feed_messages WHERE topic = 'vehicle_topic'
), j AS (
  SELECT CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
              THEN t::JSON END AS j
  FROM m
), p AS (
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
    CASE WHEN json_type(j, '$."speed"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(j, '$."speed"') AS DOUBLE) AS FLOAT) END AS speed,
    CASE json_type(j, '$."direction"') WHEN 'VARCHAR' THEN j->>'$."direction"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."direction"') AS VARCHAR) END AS direction,
    CASE json_type(j, '$."make"') WHEN 'VARCHAR' THEN j->>'$."make"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."make"') AS VARCHAR) END AS make,
    CASE json_type(j, '$."model"') WHEN 'VARCHAR' THEN j->>'$."model"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."model"') AS VARCHAR) END AS model,
    CASE WHEN json_type(j, '$."year"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$."year"') AS INTEGER) IS NOT NULL THEN CAST(json_extract(j, '$."year"') AS INTEGER) END AS year,
    CASE json_type(j, '$."fuel_type"') WHEN 'VARCHAR' THEN j->>'$."fuel_type"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."fuel_type"') AS VARCHAR) END AS fuel_type
  FROM j
)
SELECT id, device_id, "timestamp", location, speed, direction, make, model, year, fuel_type
FROM p
