WITH placed AS (
    SELECT * FROM dated_readings JOIN typed_placements USING (sensor_id, unit)
    WHERE isfinite(value) AND instant IS NOT NULL AND location IS NOT NULL
),
humidity AS (
    SELECT location, instant, max(value) AS value FROM placed WHERE unit = '%RH' GROUP BY ALL
)
SELECT t.location, t.reading_id, t.sensor_id, t.instant AS measured_at, t.value AS temperature,
       CASE WHEN t.instant <= h.instant + INTERVAL 30 MINUTE THEN h.instant END AS humidity_at,
       CASE WHEN t.instant <= h.instant + INTERVAL 30 MINUTE THEN h.value END AS humidity
FROM (SELECT * FROM placed WHERE unit = '°C') AS t
ASOF LEFT JOIN humidity AS h ON t.location = h.location AND t.instant >= h.instant
