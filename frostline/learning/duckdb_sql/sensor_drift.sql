WITH means AS (
    SELECT location, sensor_id, floor(epoch(instant) / 3600) AS hour, avg(value) AS mean
    FROM temperatures JOIN placements USING (sensor_id)
    WHERE location IS NOT NULL
    GROUP BY ALL
),
deviations AS (
    SELECT *, mean - median(mean) OVER (PARTITION BY location, hour) AS deviation
    FROM means
    QUALIFY count(*) OVER (PARTITION BY location, hour) >= 3
)
SELECT location, sensor_id, count(*) AS hour_count, avg(deviation) AS mean_deviation,
       regr_slope(deviation, hour) * 24 AS drift_per_day
FROM deviations
GROUP BY location, sensor_id
HAVING hour_count >= 12
