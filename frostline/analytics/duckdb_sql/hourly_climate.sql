WITH means AS (
    SELECT location, date_trunc('hour', instant) AS hour_start,
           avg(value) FILTER (unit = '°C') AS t, avg(value) FILTER (unit = '%RH') AS h
    FROM dated_readings JOIN typed_placements USING (sensor_id, unit)
    WHERE isfinite(value) AND instant IS NOT NULL AND location IS NOT NULL
    GROUP BY location, hour_start
)
SELECT location, hour_start, t AS mean_temperature, h AS mean_humidity,
       243.12 * g / (17.62 - g) AS dew_point
FROM (
    SELECT *, CASE WHEN t BETWEEN -45 AND 60 AND h > 0 AND h <= 100
                   THEN ln(h / 100) + 17.62 * t / (243.12 + t) END AS g
    FROM means
)
