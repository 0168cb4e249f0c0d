-- Every message of vehicle_topic with its full envelope.
SELECT topic, "partition", "offset", "timestamp", key, value FROM feed_messages WHERE topic = 'vehicle_topic'
