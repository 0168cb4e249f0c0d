-- First copy (broker time, partition, offset) of each (topic, key, value) group, with
-- the group size; messages without a key are all kept.
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY topic, key, value) AS copies,
         row_number() OVER (PARTITION BY topic, key, value
                            ORDER BY "timestamp", "partition", "offset") AS rn
  FROM feed_messages WHERE key IS NOT NULL
)
SELECT topic, "partition", "offset", "timestamp", key, value, copies FROM ranked WHERE rn = 1
UNION ALL
SELECT topic, "partition", "offset", "timestamp", key, value, 1 AS copies
FROM feed_messages WHERE key IS NULL
