-- Five feed records per kept tick; gps carries no position.
WITH steps AS (
  SELECT device_id, departed_at, origin_lat, origin_lon, dest_lat, dest_lon,
         CASE WHEN coalesce(steps, 100) > 0 THEN (dest_lat - origin_lat) / coalesce(steps, 100) END AS step_lat,
         CASE WHEN coalesce(steps, 100) > 0 THEN (dest_lon - origin_lon) / coalesce(steps, 100) END AS step_lon
  FROM routes
), track AS (
  SELECT t.tick_id, t.device_id, t.seq, s.origin_lat, s.origin_lon, s.dest_lat, s.dest_lon,
         s.departed_at + to_seconds(CAST(sum(t.gap_s) OVER w AS BIGINT)) AS event_time,
         s.origin_lat + count(*) OVER w * s.step_lat + sum(t.jitter_lat) OVER w AS latitude,
         s.origin_lon + count(*) OVER w * s.step_lon + sum(t.jitter_lon) OVER w AS longitude,
         s.step_lat
  FROM journey_ticks t JOIN steps s ON t.device_id = s.device_id
  WINDOW w AS (PARTITION BY t.device_id ORDER BY t.seq
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), flagged AS (
  SELECT *, coalesce(CASE WHEN dest_lat >= origin_lat THEN latitude >= dest_lat ELSE latitude <= dest_lat END
                     AND CASE WHEN dest_lon >= origin_lon THEN longitude >= dest_lon ELSE longitude <= dest_lon END,
                     false) AS arrived
  FROM track WHERE step_lat IS NOT NULL
), firsts AS (
  SELECT device_id, min(seq) AS arrival_seq FROM flagged WHERE arrived GROUP BY device_id
), kept AS (
  SELECT f.tick_id, f.device_id, f.event_time, f.latitude, f.longitude
  FROM flagged f LEFT JOIN firsts a ON f.device_id = a.device_id
  WHERE a.arrival_seq IS NULL OR f.seq < a.arrival_seq
)
SELECT n.feed || '_topic' AS topic, md5(n.feed || ':' || CAST(k.tick_id AS VARCHAR)) AS record_id,
       k.tick_id, k.device_id, k.event_time,
       CASE WHEN n.feed <> 'gps' THEN k.latitude END AS latitude,
       CASE WHEN n.feed <> 'gps' THEN k.longitude END AS longitude
FROM kept k
CROSS JOIN (VALUES ('vehicle'), ('gps'), ('traffic'), ('weather'), ('emergency')) AS n(feed)
