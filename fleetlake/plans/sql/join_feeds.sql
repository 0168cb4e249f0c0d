-- One wide row per combination of rows of all five feeds sharing device and event time.
-- Feeds are parsed as in the ingest queries: strings as sent, other JSON values as
-- compact JSON text, numbers narrowed to FLOAT, integers in range, strict event times.
WITH vehicle_m AS (
  SELECT CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
              ELSE try(decode(value)) END AS t
  FROM feed_messages WHERE topic = 'vehicle_topic'
), vehicle_j AS (
  SELECT CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
              THEN t::JSON END AS j
  FROM vehicle_m
), vehicle_p AS (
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
  FROM vehicle_j
), vehicle AS (
  SELECT id, device_id, "timestamp", location, speed, direction, make, model, year, fuel_type, CASE WHEN json_type(TRY_CAST(location AS JSON)) = 'ARRAY'
            AND list_bool_and(list_transform(CAST(json_extract(TRY_CAST(location AS JSON), '$[*]') AS JSON[]),
                              lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL')))
       THEN CAST(json_extract(TRY_CAST(location AS JSON), '$[0]') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(TRY_CAST(location AS JSON)) = 'ARRAY'
            AND list_bool_and(list_transform(CAST(json_extract(TRY_CAST(location AS JSON), '$[*]') AS JSON[]),
                              lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL')))
       THEN CAST(json_extract(TRY_CAST(location AS JSON), '$[1]') AS DOUBLE) END AS longitude
  FROM vehicle_p
),
gps_m AS (
  SELECT CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
              ELSE try(decode(value)) END AS t
  FROM feed_messages WHERE topic = 'gps_topic'
), gps_j AS (
  SELECT CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
              THEN t::JSON END AS j
  FROM gps_m
), gps_p AS (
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
    CASE WHEN json_type(j, '$."speed"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(j, '$."speed"') AS DOUBLE) AS FLOAT) END AS speed,
    CASE json_type(j, '$."direction"') WHEN 'VARCHAR' THEN j->>'$."direction"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."direction"') AS VARCHAR) END AS direction,
    CASE json_type(j, '$."vehicle_type"') WHEN 'VARCHAR' THEN j->>'$."vehicle_type"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."vehicle_type"') AS VARCHAR) END AS vehicle_type
  FROM gps_j
), gps AS (
  SELECT id, device_id, "timestamp", speed, direction, vehicle_type
  FROM gps_p
),
traffic_m AS (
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
  SELECT id, device_id, "timestamp", location, camera_id, snapshot, CASE WHEN json_type(TRY_CAST(location AS JSON)) = 'ARRAY'
            AND list_bool_and(list_transform(CAST(json_extract(TRY_CAST(location AS JSON), '$[*]') AS JSON[]),
                              lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL')))
       THEN CAST(json_extract(TRY_CAST(location AS JSON), '$[0]') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(TRY_CAST(location AS JSON)) = 'ARRAY'
            AND list_bool_and(list_transform(CAST(json_extract(TRY_CAST(location AS JSON), '$[*]') AS JSON[]),
                              lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL')))
       THEN CAST(json_extract(TRY_CAST(location AS JSON), '$[1]') AS DOUBLE) END AS longitude
  FROM traffic_p
),
weather_m AS (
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
emergency_m AS (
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
)
SELECT v.device_id,
       v."timestamp",
       v.id AS vehicle_id,
       v.location AS vehicle_location,
       v.speed AS vehicle_speed,
       v.direction AS vehicle_direction,
       v.make AS vehicle_make,
       v.model AS vehicle_model,
       v.year AS vehicle_year,
       v.fuel_type AS vehicle_fuel_type,
       v.latitude AS vehicle_latitude,
       v.longitude AS vehicle_longitude,
       g.id AS gps_id,
       g.speed AS gps_speed,
       g.direction AS gps_direction,
       g.vehicle_type AS gps_vehicle_type,
       t.id AS traffic_id,
       t.location AS traffic_location,
       t.camera_id AS traffic_camera_id,
       t.snapshot AS traffic_snapshot,
       t.latitude AS traffic_latitude,
       t.longitude AS traffic_longitude,
       w.id AS weather_id,
       w.location AS weather_location,
       w.temperature_celsius AS weather_temperature_celsius,
       w.humidity_percent AS weather_humidity_percent,
       w.condition AS weather_condition,
       w.precipitation_mm AS weather_precipitation_mm,
       w.wind_speed_kmh AS weather_wind_speed_kmh,
       w.air_quality_index AS weather_air_quality_index,
       w.latitude AS weather_latitude,
       w.longitude AS weather_longitude,
       e.id AS emergency_id,
       e.type AS emergency_type,
       e.location AS emergency_location,
       e.severity AS emergency_severity,
       e.status AS emergency_status,
       e.description AS emergency_description,
       e.latitude AS emergency_latitude,
       e.longitude AS emergency_longitude
FROM vehicle v
JOIN gps g ON v.device_id = g.device_id AND v."timestamp" = g."timestamp"
JOIN traffic t ON v.device_id = t.device_id AND v."timestamp" = t."timestamp"
JOIN weather w ON v.device_id = w.device_id AND v."timestamp" = w."timestamp"
JOIN emergency e ON v.device_id = e.device_id AND v."timestamp" = e."timestamp"
