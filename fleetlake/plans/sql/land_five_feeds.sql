-- Rows each feed's lake table holds after landing: one per message of its topic.
SELECT replace(topic, '_topic', '') AS feed, count(*) AS landed_rows
FROM feed_messages WHERE topic IN ('vehicle_topic', 'gps_topic', 'traffic_topic', 'weather_topic', 'emergency_topic') GROUP BY topic
