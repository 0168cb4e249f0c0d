-- Messages, offset range, broker time range and empty values per topic and partition.
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS null_values
FROM feed_messages
GROUP BY topic, "partition"
