-- Dead-reckoned ticks flagged when at or beyond the destination in both axes.
WITH steps AS (
  SELECT device_id, origin_lat, origin_lon, dest_lat, dest_lon,
         CASE WHEN coalesce(steps, 100) > 0 THEN (dest_lat - origin_lat) / coalesce(steps, 100) END AS step_lat,
         CASE WHEN coalesce(steps, 100) > 0 THEN (dest_lon - origin_lon) / coalesce(steps, 100) END AS step_lon
  FROM routes
), track AS (
  SELECT t.tick_id, t.device_id, t.seq, s.origin_lat, s.origin_lon, s.dest_lat, s.dest_lon,
         s.origin_lat + count(*) OVER w * s.step_lat + sum(t.jitter_lat) OVER w AS latitude,
         s.origin_lon + count(*) OVER w * s.step_lon + sum(t.jitter_lon) OVER w AS longitude,
         s.step_lat
  FROM journey_ticks t JOIN steps s ON t.device_id = s.device_id
  WINDOW w AS (PARTITION BY t.device_id ORDER BY t.seq
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT tick_id, device_id, seq, latitude, longitude,
       coalesce(CASE WHEN dest_lat >= origin_lat THEN latitude >= dest_lat ELSE latitude <= dest_lat END
                AND CASE WHEN dest_lon >= origin_lon THEN longitude >= dest_lon ELSE longitude <= dest_lon END,
                false) AS arrived
FROM track WHERE step_lat IS NOT NULL
