WITH pooled AS (
    SELECT *, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS instant
    FROM (SELECT 1 AS rank, sensor_id, timestamp, value, unit FROM readings_next
          UNION ALL SELECT 2, sensor_id, timestamp, value, unit FROM readings
          UNION ALL SELECT 3, sensor_id, timestamp, value, unit FROM messages)
),
points AS (
    SELECT sensor_id, instant, first(value ORDER BY rank, value DESC) AS value
    FROM pooled
    WHERE sensor_id IS NOT NULL AND unit = '°C' AND isfinite(value)
      AND year(instant) > 0 AND strftime(instant, '%Y-%m-%dT%H:%M:%SZ') = timestamp
    GROUP BY ALL
),
logged AS (
    SELECT p.*, c.change_type, c.location, c.sensor_type
    FROM points p LEFT JOIN sensor_changes c ON c.sensor_id = p.sensor_id AND changed_at <= instant
    QUALIFY row_number() OVER (PARTITION BY p.sensor_id, instant
                               ORDER BY changed_at DESC, change_id DESC) = 1
),
placed AS (
    SELECT location, instant, value FROM logged
    WHERE change_type <> 'delete' AND sensor_type = 'temperature'
    UNION ALL
    SELECT placements.location, instant, value FROM logged JOIN placements USING (sensor_id)
    WHERE change_type IS NULL
)
SELECT location, instant::DATE AS day, count(*) AS point_count,
       min(value) AS min_temperature, max(value) AS max_temperature,
       count(DISTINCT slot) AS covered_slots,
       count(DISTINCT slot) FILTER (value < -5 OR value > 10) AS breach_slots,
       CASE WHEN breach_slots > 0 THEN 'breach' WHEN covered_slots < 144 THEN 'incomplete'
            ELSE 'compliant' END AS verdict
FROM (SELECT *, 6 * hour(instant) + minute(instant) // 10 AS slot FROM placed)
GROUP BY location, day
