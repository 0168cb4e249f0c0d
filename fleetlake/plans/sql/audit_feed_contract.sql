-- Every feed message checked against its producer's record contract: expected keys
-- present and non-null, no unknown keys, and each value of the expected JSON type.
WITH raw AS (
  SELECT topic, "partition", "offset", value IS NULL OR octet_length(value) = 0 AS no_value,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS t
  FROM feed_messages
), m AS (
  SELECT topic, "partition", "offset", no_value,
         CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j
  FROM raw
), audited AS (
  SELECT topic, "partition", "offset", no_value, j,
    list_filter([
      CASE WHEN json_type(j, '$."id"') IS NULL OR json_type(j, '$."id"') = 'NULL' THEN 'missing:id'
           WHEN NOT json_type(j, '$."id"') = 'VARCHAR' THEN 'type:id' END,
      CASE WHEN json_type(j, '$."device_id"') IS NULL OR json_type(j, '$."device_id"') = 'NULL' THEN 'missing:device_id'
           WHEN NOT json_type(j, '$."device_id"') = 'VARCHAR' THEN 'type:device_id' END,
      CASE WHEN json_type(j, '$."timestamp"') IS NULL OR json_type(j, '$."timestamp"') = 'NULL' THEN 'missing:timestamp'
           WHEN NOT (json_type(j, '$."timestamp"') IN ('BIGINT', 'UBIGINT')
      OR (json_type(j, '$."timestamp"') = 'VARCHAR'
          AND regexp_matches(j->>'$."timestamp"', '^\d{4}-\d{2}-\d{2}T? ?\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
          AND try(make_timestamp(TRY_CAST(substr(j->>'$."timestamp"', 1, 4) AS BIGINT), TRY_CAST(substr(j->>'$."timestamp"', 6, 2) AS BIGINT),
                                 CAST(substr(j->>'$."timestamp"', 9, 2) AS BIGINT), 0, 0, 0)) IS NOT NULL
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '(\d{2}):\d{2}:\d{2}', 1) AS INTEGER) < 24
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '\d{2}:(\d{2}):\d{2}', 1) AS INTEGER) < 60
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '\d{2}:\d{2}:(\d{2})', 1) AS INTEGER) < 60)) THEN 'type:timestamp' END,
      CASE WHEN json_type(j, '$."location"') IS NULL OR json_type(j, '$."location"') = 'NULL' THEN 'missing:location'
           WHEN NOT (json_type(j, '$."location"') = 'ARRAY' AND json_array_length(j, '$."location"') = 2 AND json_type(j, '$."location"[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(j, '$."location"[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type:location' END,
      CASE WHEN json_type(j, '$."speed"') IS NULL OR json_type(j, '$."speed"') = 'NULL' THEN 'missing:speed'
           WHEN NOT json_type(j, '$."speed"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type:speed' END,
      CASE WHEN json_type(j, '$."direction"') IS NULL OR json_type(j, '$."direction"') = 'NULL' THEN 'missing:direction'
           WHEN NOT json_type(j, '$."direction"') = 'VARCHAR' THEN 'type:direction' END,
      CASE WHEN json_type(j, '$."make"') IS NULL OR json_type(j, '$."make"') = 'NULL' THEN 'missing:make'
           WHEN NOT json_type(j, '$."make"') = 'VARCHAR' THEN 'type:make' END,
      CASE WHEN json_type(j, '$."model"') IS NULL OR json_type(j, '$."model"') = 'NULL' THEN 'missing:model'
           WHEN NOT json_type(j, '$."model"') = 'VARCHAR' THEN 'type:model' END,
      CASE WHEN json_type(j, '$."year"') IS NULL OR json_type(j, '$."year"') = 'NULL' THEN 'missing:year'
           WHEN NOT json_type(j, '$."year"') IN ('BIGINT', 'UBIGINT') THEN 'type:year' END,
      CASE WHEN json_type(j, '$."fuel_type"') IS NULL OR json_type(j, '$."fuel_type"') = 'NULL' THEN 'missing:fuel_type'
           WHEN NOT json_type(j, '$."fuel_type"') = 'VARCHAR' THEN 'type:fuel_type' END
    ], lambda x: x IS NOT NULL)
    || list_transform(list_filter(json_keys(j), lambda k: NOT list_contains(['id', 'device_id', 'timestamp', 'location', 'speed', 'direction', 'make', 'model', 'year', 'fuel_type'], k)),
                      lambda k: 'unknown:' || k) AS found
  FROM m WHERE topic = 'vehicle_topic'
  UNION ALL
  SELECT topic, "partition", "offset", no_value, j,
    list_filter([
      CASE WHEN json_type(j, '$."id"') IS NULL OR json_type(j, '$."id"') = 'NULL' THEN 'missing:id'
           WHEN NOT json_type(j, '$."id"') = 'VARCHAR' THEN 'type:id' END,
      CASE WHEN json_type(j, '$."device_id"') IS NULL OR json_type(j, '$."device_id"') = 'NULL' THEN 'missing:device_id'
           WHEN NOT json_type(j, '$."device_id"') = 'VARCHAR' THEN 'type:device_id' END,
      CASE WHEN json_type(j, '$."timestamp"') IS NULL OR json_type(j, '$."timestamp"') = 'NULL' THEN 'missing:timestamp'
           WHEN NOT (json_type(j, '$."timestamp"') IN ('BIGINT', 'UBIGINT')
      OR (json_type(j, '$."timestamp"') = 'VARCHAR'
          AND regexp_matches(j->>'$."timestamp"', '^\d{4}-\d{2}-\d{2}T? ?\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
          AND try(make_timestamp(TRY_CAST(substr(j->>'$."timestamp"', 1, 4) AS BIGINT), TRY_CAST(substr(j->>'$."timestamp"', 6, 2) AS BIGINT),
                                 CAST(substr(j->>'$."timestamp"', 9, 2) AS BIGINT), 0, 0, 0)) IS NOT NULL
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '(\d{2}):\d{2}:\d{2}', 1) AS INTEGER) < 24
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '\d{2}:(\d{2}):\d{2}', 1) AS INTEGER) < 60
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '\d{2}:\d{2}:(\d{2})', 1) AS INTEGER) < 60)) THEN 'type:timestamp' END,
      CASE WHEN json_type(j, '$."speed"') IS NULL OR json_type(j, '$."speed"') = 'NULL' THEN 'missing:speed'
           WHEN NOT json_type(j, '$."speed"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type:speed' END,
      CASE WHEN json_type(j, '$."direction"') IS NULL OR json_type(j, '$."direction"') = 'NULL' THEN 'missing:direction'
           WHEN NOT json_type(j, '$."direction"') = 'VARCHAR' THEN 'type:direction' END,
      CASE WHEN json_type(j, '$."vehicle_type"') IS NULL OR json_type(j, '$."vehicle_type"') = 'NULL' THEN 'missing:vehicle_type'
           WHEN NOT json_type(j, '$."vehicle_type"') = 'VARCHAR' THEN 'type:vehicle_type' END
    ], lambda x: x IS NOT NULL)
    || list_transform(list_filter(json_keys(j), lambda k: NOT list_contains(['id', 'device_id', 'timestamp', 'speed', 'direction', 'vehicle_type'], k)),
                      lambda k: 'unknown:' || k) AS found
  FROM m WHERE topic = 'gps_topic'
  UNION ALL
  SELECT topic, "partition", "offset", no_value, j,
    list_filter([
      CASE WHEN json_type(j, '$."id"') IS NULL OR json_type(j, '$."id"') = 'NULL' THEN 'missing:id'
           WHEN NOT json_type(j, '$."id"') = 'VARCHAR' THEN 'type:id' END,
      CASE WHEN json_type(j, '$."device_id"') IS NULL OR json_type(j, '$."device_id"') = 'NULL' THEN 'missing:device_id'
           WHEN NOT json_type(j, '$."device_id"') = 'VARCHAR' THEN 'type:device_id' END,
      CASE WHEN json_type(j, '$."camera_id"') IS NULL OR json_type(j, '$."camera_id"') = 'NULL' THEN 'missing:camera_id'
           WHEN NOT json_type(j, '$."camera_id"') = 'VARCHAR' THEN 'type:camera_id' END,
      CASE WHEN json_type(j, '$."location"') IS NULL OR json_type(j, '$."location"') = 'NULL' THEN 'missing:location'
           WHEN NOT (json_type(j, '$."location"') = 'ARRAY' AND json_array_length(j, '$."location"') = 2 AND json_type(j, '$."location"[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(j, '$."location"[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type:location' END,
      CASE WHEN json_type(j, '$."timestamp"') IS NULL OR json_type(j, '$."timestamp"') = 'NULL' THEN 'missing:timestamp'
           WHEN NOT (json_type(j, '$."timestamp"') IN ('BIGINT', 'UBIGINT')
      OR (json_type(j, '$."timestamp"') = 'VARCHAR'
          AND regexp_matches(j->>'$."timestamp"', '^\d{4}-\d{2}-\d{2}T? ?\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
          AND try(make_timestamp(TRY_CAST(substr(j->>'$."timestamp"', 1, 4) AS BIGINT), TRY_CAST(substr(j->>'$."timestamp"', 6, 2) AS BIGINT),
                                 CAST(substr(j->>'$."timestamp"', 9, 2) AS BIGINT), 0, 0, 0)) IS NOT NULL
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '(\d{2}):\d{2}:\d{2}', 1) AS INTEGER) < 24
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '\d{2}:(\d{2}):\d{2}', 1) AS INTEGER) < 60
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '\d{2}:\d{2}:(\d{2})', 1) AS INTEGER) < 60)) THEN 'type:timestamp' END,
      CASE WHEN json_type(j, '$."snapshot"') IS NULL OR json_type(j, '$."snapshot"') = 'NULL' THEN 'missing:snapshot'
           WHEN NOT json_type(j, '$."snapshot"') = 'VARCHAR' THEN 'type:snapshot' END
    ], lambda x: x IS NOT NULL)
    || list_transform(list_filter(json_keys(j), lambda k: NOT list_contains(['id', 'device_id', 'camera_id', 'location', 'timestamp', 'snapshot'], k)),
                      lambda k: 'unknown:' || k) AS found
  FROM m WHERE topic = 'traffic_topic'
  UNION ALL
  SELECT topic, "partition", "offset", no_value, j,
    list_filter([
      CASE WHEN json_type(j, '$."id"') IS NULL OR json_type(j, '$."id"') = 'NULL' THEN 'missing:id'
           WHEN NOT json_type(j, '$."id"') = 'VARCHAR' THEN 'type:id' END,
      CASE WHEN json_type(j, '$."device_id"') IS NULL OR json_type(j, '$."device_id"') = 'NULL' THEN 'missing:device_id'
           WHEN NOT json_type(j, '$."device_id"') = 'VARCHAR' THEN 'type:device_id' END,
      CASE WHEN json_type(j, '$."timestamp"') IS NULL OR json_type(j, '$."timestamp"') = 'NULL' THEN 'missing:timestamp'
           WHEN NOT (json_type(j, '$."timestamp"') IN ('BIGINT', 'UBIGINT')
      OR (json_type(j, '$."timestamp"') = 'VARCHAR'
          AND regexp_matches(j->>'$."timestamp"', '^\d{4}-\d{2}-\d{2}T? ?\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
          AND try(make_timestamp(TRY_CAST(substr(j->>'$."timestamp"', 1, 4) AS BIGINT), TRY_CAST(substr(j->>'$."timestamp"', 6, 2) AS BIGINT),
                                 CAST(substr(j->>'$."timestamp"', 9, 2) AS BIGINT), 0, 0, 0)) IS NOT NULL
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '(\d{2}):\d{2}:\d{2}', 1) AS INTEGER) < 24
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '\d{2}:(\d{2}):\d{2}', 1) AS INTEGER) < 60
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '\d{2}:\d{2}:(\d{2})', 1) AS INTEGER) < 60)) THEN 'type:timestamp' END,
      CASE WHEN json_type(j, '$."location"') IS NULL OR json_type(j, '$."location"') = 'NULL' THEN 'missing:location'
           WHEN NOT (json_type(j, '$."location"') = 'ARRAY' AND json_array_length(j, '$."location"') = 2 AND json_type(j, '$."location"[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(j, '$."location"[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type:location' END,
      CASE WHEN json_type(j, '$."temperature_celsius"') IS NULL OR json_type(j, '$."temperature_celsius"') = 'NULL' THEN 'missing:temperature_celsius'
           WHEN NOT json_type(j, '$."temperature_celsius"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type:temperature_celsius' END,
      CASE WHEN json_type(j, '$."humidity_percent"') IS NULL OR json_type(j, '$."humidity_percent"') = 'NULL' THEN 'missing:humidity_percent'
           WHEN NOT json_type(j, '$."humidity_percent"') IN ('BIGINT', 'UBIGINT') THEN 'type:humidity_percent' END,
      CASE WHEN json_type(j, '$."condition"') IS NULL OR json_type(j, '$."condition"') = 'NULL' THEN 'missing:condition'
           WHEN NOT json_type(j, '$."condition"') = 'VARCHAR' THEN 'type:condition' END,
      CASE WHEN json_type(j, '$."precipitation_mm"') IS NULL OR json_type(j, '$."precipitation_mm"') = 'NULL' THEN 'missing:precipitation_mm'
           WHEN NOT json_type(j, '$."precipitation_mm"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type:precipitation_mm' END,
      CASE WHEN json_type(j, '$."wind_speed_kmh"') IS NULL OR json_type(j, '$."wind_speed_kmh"') = 'NULL' THEN 'missing:wind_speed_kmh'
           WHEN NOT json_type(j, '$."wind_speed_kmh"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type:wind_speed_kmh' END,
      CASE WHEN json_type(j, '$."air_quality_index"') IS NULL OR json_type(j, '$."air_quality_index"') = 'NULL' THEN 'missing:air_quality_index'
           WHEN NOT json_type(j, '$."air_quality_index"') IN ('BIGINT', 'UBIGINT') THEN 'type:air_quality_index' END
    ], lambda x: x IS NOT NULL)
    || list_transform(list_filter(json_keys(j), lambda k: NOT list_contains(['id', 'device_id', 'timestamp', 'location', 'temperature_celsius', 'humidity_percent', 'condition', 'precipitation_mm', 'wind_speed_kmh', 'air_quality_index'], k)),
                      lambda k: 'unknown:' || k) AS found
  FROM m WHERE topic = 'weather_topic'
  UNION ALL
  SELECT topic, "partition", "offset", no_value, j,
    list_filter([
      CASE WHEN json_type(j, '$."id"') IS NULL OR json_type(j, '$."id"') = 'NULL' THEN 'missing:id'
           WHEN NOT json_type(j, '$."id"') = 'VARCHAR' THEN 'type:id' END,
      CASE WHEN json_type(j, '$."device_id"') IS NULL OR json_type(j, '$."device_id"') = 'NULL' THEN 'missing:device_id'
           WHEN NOT json_type(j, '$."device_id"') = 'VARCHAR' THEN 'type:device_id' END,
      CASE WHEN json_type(j, '$."type"') IS NULL OR json_type(j, '$."type"') = 'NULL' THEN 'missing:type'
           WHEN NOT json_type(j, '$."type"') = 'VARCHAR' THEN 'type:type' END,
      CASE WHEN json_type(j, '$."severity"') IS NULL OR json_type(j, '$."severity"') = 'NULL' THEN 'missing:severity'
           WHEN NOT json_type(j, '$."severity"') = 'VARCHAR' THEN 'type:severity' END,
      CASE WHEN json_type(j, '$."timestamp"') IS NULL OR json_type(j, '$."timestamp"') = 'NULL' THEN 'missing:timestamp'
           WHEN NOT (json_type(j, '$."timestamp"') IN ('BIGINT', 'UBIGINT')
      OR (json_type(j, '$."timestamp"') = 'VARCHAR'
          AND regexp_matches(j->>'$."timestamp"', '^\d{4}-\d{2}-\d{2}T? ?\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
          AND try(make_timestamp(TRY_CAST(substr(j->>'$."timestamp"', 1, 4) AS BIGINT), TRY_CAST(substr(j->>'$."timestamp"', 6, 2) AS BIGINT),
                                 CAST(substr(j->>'$."timestamp"', 9, 2) AS BIGINT), 0, 0, 0)) IS NOT NULL
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '(\d{2}):\d{2}:\d{2}', 1) AS INTEGER) < 24
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '\d{2}:(\d{2}):\d{2}', 1) AS INTEGER) < 60
          AND TRY_CAST(regexp_extract(j->>'$."timestamp"', '\d{2}:\d{2}:(\d{2})', 1) AS INTEGER) < 60)) THEN 'type:timestamp' END,
      CASE WHEN json_type(j, '$."location"') IS NULL OR json_type(j, '$."location"') = 'NULL' THEN 'missing:location'
           WHEN NOT (json_type(j, '$."location"') = 'ARRAY' AND json_array_length(j, '$."location"') = 2 AND json_type(j, '$."location"[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(j, '$."location"[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type:location' END,
      CASE WHEN json_type(j, '$."status"') IS NULL OR json_type(j, '$."status"') = 'NULL' THEN 'missing:status'
           WHEN NOT json_type(j, '$."status"') = 'VARCHAR' THEN 'type:status' END,
      CASE WHEN json_type(j, '$."description"') IS NULL OR json_type(j, '$."description"') = 'NULL' THEN 'missing:description'
           WHEN NOT json_type(j, '$."description"') = 'VARCHAR' THEN 'type:description' END
    ], lambda x: x IS NOT NULL)
    || list_transform(list_filter(json_keys(j), lambda k: NOT list_contains(['id', 'device_id', 'type', 'severity', 'timestamp', 'location', 'status', 'description'], k)),
                      lambda k: 'unknown:' || k) AS found
  FROM m WHERE topic = 'emergency_topic'
)
SELECT topic, "partition", "offset",
       CASE WHEN no_value THEN 'no_value' WHEN j IS NULL THEN 'unparseable'
            WHEN len(found) = 0 THEN 'valid' ELSE 'invalid' END AS status,
       CASE WHEN no_value OR j IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_sort(list_distinct(found)) END AS problems
FROM audited
