SELECT location, max(value) AS max_temperature
FROM messages JOIN sensors USING (sensor_id)
WHERE sensor_type = 'temperature'
GROUP BY location
