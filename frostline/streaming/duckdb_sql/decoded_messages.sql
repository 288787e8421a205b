SELECT reading_id, sensor_id, timestamp, value, unit FROM messages
