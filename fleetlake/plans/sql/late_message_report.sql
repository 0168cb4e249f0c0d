-- Messages behind a running two-minute watermark on event time, per topic.
WITH m AS (
  SELECT topic, epoch_us("timestamp") AS bt,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS t
  FROM feed_messages WHERE topic IN ('vehicle_topic', 'gps_topic', 'traffic_topic', 'weather_topic', 'emergency_topic')
), j AS (
  SELECT topic, bt, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j
  FROM m
), e AS (
  SELECT topic, bt, epoch_us(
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
    END) AS et
  FROM j
), w AS (
  SELECT topic, et,
         max(et) OVER (PARTITION BY topic ORDER BY bt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 120000000 AS wm
  FROM e WHERE et IS NOT NULL
)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE et < wm) AS late_messages,
       max(wm - et) FILTER (WHERE et < wm) / 1e6 AS max_late_seconds
FROM w GROUP BY topic
