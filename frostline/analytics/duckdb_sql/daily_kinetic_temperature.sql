SELECT location, instant::DATE AS day, count(*) AS reading_count, avg(value) AS mean_temperature,
       -10000 / ln(avg(exp(-10000 / (value + 273.15)))) - 273.15 AS kinetic_temperature
FROM temperatures JOIN placements USING (sensor_id)
WHERE value BETWEEN -100 AND 100
GROUP BY location, day
