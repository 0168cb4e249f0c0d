-- Per route: pings, first arrival under the quadrant rule, pings before it.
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
pings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, "timestamp"
                                 ORDER BY id ASC NULLS LAST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM vehicle WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL
  ) WHERE rn = 1
),
flagged AS (
  SELECT p.device_id, p."timestamp",
         coalesce(CASE WHEN r.dest_lat >= r.origin_lat THEN p.latitude >= r.dest_lat ELSE p.latitude <= r.dest_lat END
                  AND CASE WHEN r.dest_lon >= r.origin_lon THEN p.longitude >= r.dest_lon ELSE p.longitude <= r.dest_lon END,
                  false) AS arrived
  FROM pings p JOIN routes r ON p.device_id = r.device_id
), firsts AS (
  SELECT device_id, count(*) AS pings, min("timestamp") FILTER (WHERE arrived) AS first_arrival_time
  FROM flagged GROUP BY device_id
), before AS (
  SELECT f.device_id, count(*) FILTER (WHERE a.first_arrival_time IS NULL OR f."timestamp" < a.first_arrival_time) AS n
  FROM flagged f JOIN firsts a ON f.device_id = a.device_id GROUP BY f.device_id
)
SELECT r.device_id, r.departed_at, coalesce(a.pings, 0) AS pings, a.first_arrival_time IS NOT NULL AS arrived,
       a.first_arrival_time, coalesce(b.n, 0) AS pings_before_arrival
FROM routes r LEFT JOIN firsts a ON r.device_id = a.device_id LEFT JOIN before b ON r.device_id = b.device_id
