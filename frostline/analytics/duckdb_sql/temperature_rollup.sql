SELECT ['location_day', 'location', 'day', 'all'][grouping(location, day) + 1] AS level,
       location, day, count(*) AS reading_count, min(value) AS min_temperature,
       avg(value) AS mean_temperature, max(value) AS max_temperature
FROM (SELECT *, instant::DATE AS day FROM temperatures) JOIN placements USING (sensor_id)
GROUP BY CUBE (location, day)
HAVING count(*) > 0
