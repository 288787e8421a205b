SELECT sensor_id, reading_id, timestamp, value, unit, location, sensor_type
FROM readings JOIN sensors USING (sensor_id)
