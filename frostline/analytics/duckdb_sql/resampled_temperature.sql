WITH pairs AS (
    SELECT sensor_id, epoch(instant)::BIGINT AS t0, value AS v0,
           lead(epoch(instant)::BIGINT) OVER by_time AS t1, lead(value) OVER by_time AS v1
    FROM temperature_points
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY instant)
),
inner_ticks AS (
    SELECT *, unnest(range((floor(t0 / 600)::BIGINT + 1) * 600, t1, 600)) AS t
    FROM pairs
    WHERE t1 - t0 <= 3600
)
SELECT sensor_id, make_timestamp(t0 * 1000000) AS tick, v0 AS temperature, false AS interpolated
FROM pairs
WHERE t0 % 600 = 0
UNION ALL
SELECT sensor_id, make_timestamp(t * 1000000), v0 + (v1 - v0) * (t - t0) / (t1 - t0), true
FROM inner_ticks
