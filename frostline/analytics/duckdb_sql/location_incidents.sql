WITH warm AS (
    SELECT *, coalesce(instant > lag(instant) OVER (PARTITION BY location ORDER BY instant)
                                 + INTERVAL 15 MINUTE, true) AS starts
    FROM temperatures JOIN placements USING (sensor_id)
    WHERE value > 10 AND location IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY location ORDER BY instant) AS incident
    FROM warm
)
SELECT location, min(instant) AS started_at, max(instant) AS last_at,
       count(DISTINCT sensor_id) AS sensor_count, max(value) AS max_temperature
FROM numbered
GROUP BY location, incident
