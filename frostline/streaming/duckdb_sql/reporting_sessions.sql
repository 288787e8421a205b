WITH marked AS (
    SELECT sensor_id, instant,
           coalesce(instant > lag(instant) OVER (PARTITION BY sensor_id ORDER BY instant)
                              + INTERVAL 15 MINUTE, true) AS starts
    FROM dated_messages
    WHERE sensor_id IS NOT NULL AND instant IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensor_id ORDER BY instant) AS session
    FROM marked
)
SELECT sensor_id, min(instant) AS started_at, max(instant) AS last_at, count(*) AS message_count
FROM numbered
GROUP BY sensor_id, session
