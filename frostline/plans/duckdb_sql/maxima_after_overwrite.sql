SELECT 1 AS run_no, location, max(value) AS max_temperature,
       (SELECT count(*) FROM sensors) AS dim_rows,
       (SELECT count(*) FROM readings) AS fact_rows
FROM readings JOIN sensors USING (sensor_id)
WHERE sensor_type = 'temperature'
GROUP BY location
UNION ALL
SELECT 2 AS run_no, location, max(value) AS max_temperature,
       (SELECT count(*) FROM sensors_next) AS dim_rows,
       (SELECT count(*) FROM readings_next) AS fact_rows
FROM readings_next JOIN sensors_next USING (sensor_id)
WHERE sensor_type = 'temperature'
GROUP BY location
