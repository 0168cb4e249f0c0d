-- Messages, payload bytes and distinct keys per topic and broker hour (UTC).
SELECT topic, date_trunc('hour', "timestamp") AS hour_start, count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       count(DISTINCT key) AS distinct_keys
FROM feed_messages
GROUP BY topic, date_trunc('hour', "timestamp")
