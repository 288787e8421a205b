WITH suspect AS (
    SELECT * FROM temperatures
    WHERE reading_id IS NOT NULL
    ORDER BY value DESC, instant, sensor_id, reading_id
    LIMIT 1
)
SELECT 'sensor' AS lookup, * FROM readings WHERE sensor_id = (SELECT sensor_id FROM suspect)
UNION ALL
SELECT 'hour', * EXCLUDE (instant) FROM dated_readings
WHERE date_trunc('hour', instant) = (SELECT date_trunc('hour', instant) FROM suspect)
UNION ALL
SELECT 'reading', * FROM readings WHERE reading_id = (SELECT reading_id FROM suspect)
