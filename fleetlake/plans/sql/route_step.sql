-- Per-tick step of every route; NULL when the step count is not positive.
SELECT device_id, CAST(coalesce(steps, 100) AS INTEGER) AS steps_used,
       CASE WHEN coalesce(steps, 100) > 0 THEN (dest_lat - origin_lat) / coalesce(steps, 100) END AS step_lat,
       CASE WHEN coalesce(steps, 100) > 0 THEN (dest_lon - origin_lon) / coalesce(steps, 100) END AS step_lon
FROM routes
