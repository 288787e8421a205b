WITH unexpired AS (SELECT * FROM messages WHERE msg_time >= TIMESTAMP '2025-04-01 03:00:00')
SELECT location, max(value) AS max_temperature,
       (SELECT count(*) FROM unexpired) AS fact_rows
FROM unexpired JOIN sensors USING (sensor_id)
WHERE sensor_type = 'temperature'
GROUP BY location
