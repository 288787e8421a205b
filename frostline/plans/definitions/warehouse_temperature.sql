-- Each sensor's peak comes first, so that a sensor that floods the table adds one row to the join.
WITH peaks AS (
    SELECT sensor_id, max(value) AS peak
    FROM {readings}
    GROUP BY sensor_id
)
SELECT location, max(peak) AS max_temperature
FROM peaks
JOIN {sensors} USING (sensor_id)
WHERE sensor_type = 'temperature'
GROUP BY location
