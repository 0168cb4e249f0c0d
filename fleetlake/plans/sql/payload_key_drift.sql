-- Per topic, every JSON key sent, how often, and whether each profile reads it.
WITH m AS (
  SELECT topic, CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS t
  FROM feed_messages
), k AS (
  SELECT topic, unnest(list_distinct(json_keys(t::JSON))) AS json_key
  FROM m WHERE t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
), seen AS (
  SELECT topic, json_key, count(*) AS messages FROM k GROUP BY topic, json_key
), known(topic, json_key, in_declared, in_complete) AS (
  VALUES ('vehicle_topic', 'device_id', true, true), ('vehicle_topic', 'direction', true, true), ('vehicle_topic', 'fuel_type', true, true), ('vehicle_topic', 'id', true, true), ('vehicle_topic', 'location', true, true), ('vehicle_topic', 'make', true, true), ('vehicle_topic', 'model', true, true), ('vehicle_topic', 'speed', true, true), ('vehicle_topic', 'timestamp', true, true), ('vehicle_topic', 'year', true, true), ('gps_topic', 'device_id', true, true), ('gps_topic', 'direction', true, true), ('gps_topic', 'id', true, true), ('gps_topic', 'speed', true, true), ('gps_topic', 'timestamp', true, true), ('gps_topic', 'vehicle_type', true, true), ('traffic_topic', 'camera_id', true, true), ('traffic_topic', 'device_id', true, true), ('traffic_topic', 'id', true, true), ('traffic_topic', 'location', true, true), ('traffic_topic', 'snapshot', true, true), ('traffic_topic', 'timestamp', true, true), ('weather_topic', 'air_quality_index', true, true), ('weather_topic', 'condition', true, true), ('weather_topic', 'device_id', true, true), ('weather_topic', 'humidity_percent', true, true), ('weather_topic', 'id', true, true), ('weather_topic', 'location', true, true), ('weather_topic', 'precipitation_mm', true, true), ('weather_topic', 'temperature_celsius', true, true), ('weather_topic', 'timestamp', true, true), ('weather_topic', 'wind_speed_kmh', false, true), ('weather_topic', 'wind_speed_kph', true, false), ('emergency_topic', 'description', false, true), ('emergency_topic', 'device_id', true, true), ('emergency_topic', 'id', true, true), ('emergency_topic', 'location', true, true), ('emergency_topic', 'severity', true, true), ('emergency_topic', 'status', false, true), ('emergency_topic', 'timestamp', true, true), ('emergency_topic', 'type', true, true)
)
SELECT coalesce(s.topic, n.topic) AS topic, coalesce(s.json_key, n.json_key) AS json_key,
       coalesce(s.messages, 0) AS messages, coalesce(n.in_declared, false) AS in_declared,
       coalesce(n.in_complete, false) AS in_complete
FROM seen s FULL OUTER JOIN known n ON s.topic = n.topic AND s.json_key = n.json_key
WHERE s.messages IS NOT NULL OR n.in_declared
