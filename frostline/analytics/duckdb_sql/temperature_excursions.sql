WITH judged AS (
    SELECT *, CASE WHEN value > 10 THEN 'above' WHEN value < -5 THEN 'below' END AS direction
    FROM temperature_points
),
numbered AS (
    SELECT *, lead(instant) OVER (PARTITION BY sensor_id ORDER BY instant) AS next_instant,
           row_number() OVER (PARTITION BY sensor_id ORDER BY instant)
               - row_number() OVER (PARTITION BY sensor_id, direction ORDER BY instant) AS run
    FROM judged
)
SELECT sensor_id, min(instant) AS started_at, max(instant) AS last_at,
       arg_max_null(next_instant, instant) AS ended_at, direction, count(*) AS point_count,
       if(direction = 'above', max(value), min(value)) AS extreme
FROM numbered
WHERE direction IS NOT NULL
GROUP BY sensor_id, direction, run
