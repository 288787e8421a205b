SELECT DISTINCT reading_id, sensor_id, timestamp, value, unit FROM messages WHERE reading_id <> ''
