WITH latest AS (
    SELECT sensor_id, instant, value
    FROM dated_readings
    WHERE instant < TIMESTAMP '2025-04-01'
    QUALIFY row_number()
        OVER (PARTITION BY sensor_id ORDER BY instant DESC, value DESC NULLS LAST) = 1
)
SELECT sensor_id, instant AS last_seen, value AS last_value,
       coalesce(instant < TIMESTAMP '2025-03-31 23:30:00', true) AS silent
FROM (SELECT DISTINCT sensor_id FROM sensors WHERE sensor_id IS NOT NULL)
LEFT JOIN latest USING (sensor_id)
