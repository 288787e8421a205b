SELECT location, sensor_type, count(DISTINCT sensor_id) AS sensor_count, count(*) AS reading_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       median(value) AS median_value, stddev_samp(value) AS stddev_value
FROM readings JOIN typed_placements USING (sensor_id, unit)
WHERE isfinite(value)
GROUP BY location, sensor_type
