WITH grid AS (
    SELECT sensor_id,
           unnest(range(TIMESTAMP '2025-03-25', TIMESTAMP '2025-04-01', INTERVAL 10 MINUTE)) AS slot
    FROM (SELECT DISTINCT sensor_id FROM sensors WHERE sensor_id IS NOT NULL)
),
counts AS (
    SELECT sensor_id, time_bucket(INTERVAL 10 MINUTE, instant) AS slot, count(*) AS readings
    FROM dated_readings
    GROUP BY ALL
)
SELECT sensor_id, strftime(slot, '%Y-%m-%dT%H:%M:%SZ') AS tick,
       coalesce(readings, 0) AS reading_count
FROM grid LEFT JOIN counts USING (sensor_id, slot)
