WITH RECURSIVE warm AS (
    SELECT DISTINCT location, sensor_id, time_bucket(INTERVAL 10 MINUTE, instant) AS onset_at
    FROM temperatures JOIN placements USING (sensor_id)
    WHERE value > 10 AND location IS NOT NULL
),
onsets AS MATERIALIZED (
    SELECT * FROM warm
    EXCEPT
    SELECT location, sensor_id, onset_at + INTERVAL 10 MINUTE FROM warm
),
-- Chains from every onset. The earliest that reaches one is an origin, or another would precede it.
reached AS (
    SELECT *, sensor_id AS origin_sensor_id, onset_at AS origin_at, 0 AS hops FROM onsets
    UNION
    SELECT later.*, origin_sensor_id, origin_at, hops + 1
    FROM reached JOIN onsets AS later
      ON later.location = reached.location AND later.sensor_id != reached.sensor_id
     AND date_diff('minute', reached.onset_at, later.onset_at) BETWEEN 10 AND 30
)
SELECT * FROM reached
QUALIFY row_number() OVER (
    PARTITION BY location, sensor_id, onset_at ORDER BY origin_at, origin_sensor_id, hops) = 1
