WITH points AS (
    SELECT sensor_id, instant, max(value) AS value
    FROM dated_readings
    WHERE isfinite(value) AND instant IS NOT NULL AND sensor_id IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY instant)
                  - row_number() OVER (PARTITION BY sensor_id, value ORDER BY instant) AS run
    FROM points
)
SELECT sensor_id, min(instant) AS started_at, max(instant) AS last_at, count(*) AS point_count,
       value AS stuck_value
FROM numbered
GROUP BY sensor_id, value, run
HAVING point_count >= 6 AND last_at >= started_at + INTERVAL 60 MINUTE
