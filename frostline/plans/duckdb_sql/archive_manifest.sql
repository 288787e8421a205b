SELECT instant::DATE AS day, count(*) AS row_count, count(DISTINCT sensor_id) AS sensor_count,
       min(instant) AS first_at, max(instant) AS last_at
FROM dated_readings
GROUP BY ALL
