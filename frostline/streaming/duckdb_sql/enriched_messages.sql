SELECT sensor_id, reading_id, timestamp, value, unit, location, sensor_type
FROM messages JOIN sensors USING (sensor_id)
