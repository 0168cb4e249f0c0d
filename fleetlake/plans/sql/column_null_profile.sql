-- Row count, NULL count and NULL fraction per landed table and column.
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
  SELECT id, device_id, "timestamp", location, speed, direction, make, model, year, fuel_type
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
  SELECT id, device_id, "timestamp", location, camera_id, snapshot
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
    CASE WHEN json_type(j, '$."wind_speed_kph"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(j, '$."wind_speed_kph"') AS DOUBLE) AS FLOAT) END AS wind_speed_kph,
    CASE WHEN json_type(j, '$."air_quality_index"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(j, '$."air_quality_index"') AS DOUBLE) AS FLOAT) END AS air_quality_index
  FROM weather_j
), weather AS (
  SELECT id, device_id, "timestamp", location, temperature_celsius, humidity_percent, condition, precipitation_mm, wind_speed_kph, air_quality_index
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
    CASE WHEN json_type(j, '$."severity"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$."severity"') AS INTEGER) IS NOT NULL THEN CAST(json_extract(j, '$."severity"') AS INTEGER) END AS severity
  FROM emergency_j
), emergency AS (
  SELECT id, device_id, "timestamp", type, location, severity
  FROM emergency_p
),
profile AS (
  SELECT 'vehicle_data' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count FROM vehicle
  UNION ALL
  SELECT 'vehicle_data' AS table_name, 'device_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "device_id" IS NULL) AS null_count FROM vehicle
  UNION ALL
  SELECT 'vehicle_data' AS table_name, 'timestamp' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count FROM vehicle
  UNION ALL
  SELECT 'vehicle_data' AS table_name, 'location' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "location" IS NULL) AS null_count FROM vehicle
  UNION ALL
  SELECT 'vehicle_data' AS table_name, 'speed' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "speed" IS NULL) AS null_count FROM vehicle
  UNION ALL
  SELECT 'vehicle_data' AS table_name, 'direction' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "direction" IS NULL) AS null_count FROM vehicle
  UNION ALL
  SELECT 'vehicle_data' AS table_name, 'make' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "make" IS NULL) AS null_count FROM vehicle
  UNION ALL
  SELECT 'vehicle_data' AS table_name, 'model' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "model" IS NULL) AS null_count FROM vehicle
  UNION ALL
  SELECT 'vehicle_data' AS table_name, 'year' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "year" IS NULL) AS null_count FROM vehicle
  UNION ALL
  SELECT 'vehicle_data' AS table_name, 'fuel_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "fuel_type" IS NULL) AS null_count FROM vehicle
  UNION ALL
  SELECT 'gps_data' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count FROM gps
  UNION ALL
  SELECT 'gps_data' AS table_name, 'device_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "device_id" IS NULL) AS null_count FROM gps
  UNION ALL
  SELECT 'gps_data' AS table_name, 'timestamp' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count FROM gps
  UNION ALL
  SELECT 'gps_data' AS table_name, 'speed' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "speed" IS NULL) AS null_count FROM gps
  UNION ALL
  SELECT 'gps_data' AS table_name, 'direction' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "direction" IS NULL) AS null_count FROM gps
  UNION ALL
  SELECT 'gps_data' AS table_name, 'vehicle_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "vehicle_type" IS NULL) AS null_count FROM gps
  UNION ALL
  SELECT 'traffic_data' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count FROM traffic
  UNION ALL
  SELECT 'traffic_data' AS table_name, 'device_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "device_id" IS NULL) AS null_count FROM traffic
  UNION ALL
  SELECT 'traffic_data' AS table_name, 'timestamp' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count FROM traffic
  UNION ALL
  SELECT 'traffic_data' AS table_name, 'location' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "location" IS NULL) AS null_count FROM traffic
  UNION ALL
  SELECT 'traffic_data' AS table_name, 'camera_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "camera_id" IS NULL) AS null_count FROM traffic
  UNION ALL
  SELECT 'traffic_data' AS table_name, 'snapshot' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "snapshot" IS NULL) AS null_count FROM traffic
  UNION ALL
  SELECT 'weather_data' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count FROM weather
  UNION ALL
  SELECT 'weather_data' AS table_name, 'device_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "device_id" IS NULL) AS null_count FROM weather
  UNION ALL
  SELECT 'weather_data' AS table_name, 'timestamp' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count FROM weather
  UNION ALL
  SELECT 'weather_data' AS table_name, 'location' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "location" IS NULL) AS null_count FROM weather
  UNION ALL
  SELECT 'weather_data' AS table_name, 'temperature_celsius' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "temperature_celsius" IS NULL) AS null_count FROM weather
  UNION ALL
  SELECT 'weather_data' AS table_name, 'humidity_percent' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "humidity_percent" IS NULL) AS null_count FROM weather
  UNION ALL
  SELECT 'weather_data' AS table_name, 'condition' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "condition" IS NULL) AS null_count FROM weather
  UNION ALL
  SELECT 'weather_data' AS table_name, 'precipitation_mm' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "precipitation_mm" IS NULL) AS null_count FROM weather
  UNION ALL
  SELECT 'weather_data' AS table_name, 'wind_speed_kph' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "wind_speed_kph" IS NULL) AS null_count FROM weather
  UNION ALL
  SELECT 'weather_data' AS table_name, 'air_quality_index' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "air_quality_index" IS NULL) AS null_count FROM weather
  UNION ALL
  SELECT 'emergency_data' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count FROM emergency
  UNION ALL
  SELECT 'emergency_data' AS table_name, 'device_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "device_id" IS NULL) AS null_count FROM emergency
  UNION ALL
  SELECT 'emergency_data' AS table_name, 'timestamp' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count FROM emergency
  UNION ALL
  SELECT 'emergency_data' AS table_name, 'type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "type" IS NULL) AS null_count FROM emergency
  UNION ALL
  SELECT 'emergency_data' AS table_name, 'location' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "location" IS NULL) AS null_count FROM emergency
  UNION ALL
  SELECT 'emergency_data' AS table_name, 'severity' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "severity" IS NULL) AS null_count FROM emergency
)
SELECT table_name, column_name, row_count, null_count,
       CASE WHEN row_count = 0 THEN 0.0 ELSE null_count / row_count END AS null_fraction
FROM profile
