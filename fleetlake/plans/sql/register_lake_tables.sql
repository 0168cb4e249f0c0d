-- Rows visible by name in each registered feed table.
SELECT 'vehicle_lake' AS database_name, replace(topic, '_topic', '_data') AS table_name, count(*) AS row_count
FROM feed_messages WHERE topic IN ('vehicle_topic', 'gps_topic', 'traffic_topic', 'weather_topic', 'emergency_topic') GROUP BY topic
