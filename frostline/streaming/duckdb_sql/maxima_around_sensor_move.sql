SELECT 1 AS run_no, location, max(value) AS max_temperature
FROM messages JOIN sensors USING (sensor_id)
WHERE sensor_type = 'temperature' AND msg_time < TIMESTAMP '2025-04-01 03:00:00'
GROUP BY location
UNION ALL
SELECT 2 AS run_no, location, max(value) AS max_temperature
FROM messages JOIN sensors_next USING (sensor_id)
WHERE sensor_type = 'temperature'
GROUP BY location
