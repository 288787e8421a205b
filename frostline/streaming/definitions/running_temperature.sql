-- The stored maxima, raised by the new readings alone. Seeing a reading twice does no harm.
WITH peaks AS (
    SELECT sensor_id, max(value) AS peak
    FROM {new_readings}
    GROUP BY sensor_id
),
candidates AS (
    SELECT location, peak AS max_temperature
    FROM peaks
    JOIN {sensors} USING (sensor_id)
    WHERE sensor_type = 'temperature'
    UNION ALL
    SELECT location, max_temperature
    FROM {stored_maxima}
)
SELECT location, max(max_temperature) AS max_temperature
FROM candidates
GROUP BY location
