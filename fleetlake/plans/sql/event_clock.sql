-- Departure plus the gaps of all ticks up to and including this one.
SELECT t.tick_id, t.device_id, t.seq,
       r.departed_at + to_seconds(CAST(sum(t.gap_s) OVER (
           PARTITION BY t.device_id ORDER BY t.seq
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)) AS event_time
FROM journey_ticks t JOIN routes r ON t.device_id = r.device_id
