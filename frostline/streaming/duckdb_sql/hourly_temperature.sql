SELECT location, date_trunc('hour', instant) AS hour_start, count(*) AS reading_count,
       min(value) AS min_temperature, avg(value) AS mean_temperature, max(value) AS max_temperature
FROM dated_messages JOIN placements USING (sensor_id)
WHERE unit = '°C' AND isfinite(value) AND instant IS NOT NULL
GROUP BY location, hour_start
