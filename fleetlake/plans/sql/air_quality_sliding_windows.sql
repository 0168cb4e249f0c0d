-- Per-device air quality over ten-minute windows sliding by five.
-- Feeds are parsed as in the ingest queries: strings as sent, other JSON values as
-- compact JSON text, numbers narrowed to FLOAT, integers in range, strict event times.
WITH weather_m AS (
  SELECT CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
              ELSE try(decode(value)) END AS t
  FROM feed_messages WHERE topic = 'weather_topic'
), weather_j AS (
  SELECT CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
              THEN t::JSON END AS j
  FROM weather_m
), weather_p AS (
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
    CASE WHEN json_type(j, '$."temperature_celsius"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(j, '$."temperature_celsius"') AS DOUBLE) AS FLOAT) END AS temperature_celsius,
    CASE WHEN json_type(j, '$."humidity_percent"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(j, '$."humidity_percent"') AS DOUBLE) AS FLOAT) END AS humidity_percent,
    CASE json_type(j, '$."condition"') WHEN 'VARCHAR' THEN j->>'$."condition"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."condition"') AS VARCHAR) END AS condition,
    CASE WHEN json_type(j, '$."precipitation_mm"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(j, '$."precipitation_mm"') AS DOUBLE) AS FLOAT) END AS precipitation_mm,
    CASE WHEN json_type(j, '$."wind_speed_kmh"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(j, '$."wind_speed_kmh"') AS DOUBLE) AS FLOAT) END AS wind_speed_kmh,
    CASE WHEN json_type(j, '$."air_quality_index"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(j, '$."air_quality_index"') AS DOUBLE) AS FLOAT) END AS air_quality_index
  FROM weather_j
), weather AS (
  SELECT id, device_id, "timestamp", location, temperature_celsius, humidity_percent, condition, precipitation_mm, wind_speed_kmh, air_quality_index, CASE WHEN json_type(TRY_CAST(location AS JSON)) = 'ARRAY'
            AND list_bool_and(list_transform(CAST(json_extract(TRY_CAST(location AS JSON), '$[*]') AS JSON[]),
                              lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL')))
       THEN CAST(json_extract(TRY_CAST(location AS JSON), '$[0]') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(TRY_CAST(location AS JSON)) = 'ARRAY'
            AND list_bool_and(list_transform(CAST(json_extract(TRY_CAST(location AS JSON), '$[*]') AS JSON[]),
                              lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL')))
       THEN CAST(json_extract(TRY_CAST(location AS JSON), '$[1]') AS DOUBLE) END AS longitude
  FROM weather_p
),
slots AS (
  SELECT device_id, air_quality_index,
         to_timestamp(CAST(floor(epoch("timestamp") / 300) * 300 AS BIGINT)) AS s
  FROM weather WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL
), both_windows AS (
  SELECT device_id, air_quality_index, s AS window_start FROM slots
  UNION ALL
  SELECT device_id, air_quality_index, s - INTERVAL 5 MINUTE FROM slots
)
SELECT device_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS readings,
       avg(air_quality_index) AS avg_air_quality
FROM both_windows GROUP BY device_id, window_start
