WITH RECURSIVE hourly AS (
    SELECT location, sensor_id, date_trunc('hour', instant) AS hour, max(value) AS value
    FROM temperatures JOIN placements USING (sensor_id)
    WHERE location IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT location, a.sensor_id AS one, b.sensor_id AS other
    FROM hourly AS a JOIN hourly AS b USING (location, hour)
    GROUP BY ALL
    HAVING count(*) >= 6 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
       AND corr(a.value, b.value) >= 0.9
),
reach AS (
    SELECT DISTINCT location, sensor_id, sensor_id AS reached FROM hourly
    UNION
    SELECT reach.location, sensor_id, other
    FROM reach JOIN links ON reach.location = links.location AND reached = one
)
SELECT location, sensor_id, min(reached) AS zone_id, count(*) AS zone_size
FROM reach
GROUP BY location, sensor_id
