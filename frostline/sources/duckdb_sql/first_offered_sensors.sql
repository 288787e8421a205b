SELECT sensor_id, location, sensor_type FROM sensors
