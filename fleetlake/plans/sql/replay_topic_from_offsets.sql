-- vehicle_topic replayed with every partition from its earliest offset.
SELECT topic, "partition", "offset", "timestamp", key, value FROM feed_messages WHERE topic = 'vehicle_topic'
