-- Five stable record ids per tick: md5 of '<feed>:<tick_id>'.
SELECT t.tick_id, f.feed, md5(f.feed || ':' || CAST(t.tick_id AS VARCHAR)) AS record_id
FROM journey_ticks t
CROSS JOIN (VALUES ('vehicle'), ('gps'), ('traffic'), ('weather'), ('emergency')) AS f(feed)
