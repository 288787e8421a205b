WITH effective AS (
    SELECT * FROM sensor_changes
    QUALIFY row_number() OVER (PARTITION BY sensor_id, changed_at ORDER BY change_id DESC) = 1
),
matched AS (
    SELECT r.sensor_id, r.value, c.change_type, c.location, c.sensor_type
    FROM (SELECT * FROM dated_readings WHERE instant IS NOT NULL AND sensor_id IS NOT NULL) AS r
    ASOF LEFT JOIN effective AS c ON r.sensor_id = c.sensor_id AND r.instant >= c.changed_at
),
placed AS (
    SELECT location, value FROM matched
    WHERE change_type <> 'delete' AND sensor_type = 'temperature'
    UNION ALL
    SELECT placements.location, value FROM matched JOIN placements USING (sensor_id)
    WHERE change_type IS NULL
)
SELECT location, count(*) AS reading_count, max(value) AS max_temperature
FROM placed
GROUP BY location
