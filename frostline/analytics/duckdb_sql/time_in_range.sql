WITH held AS (
    SELECT sensor_id, value, instant AS since, instant::DATE + INTERVAL 1 DAY AS midnight,
           least(lead(instant) OVER (PARTITION BY sensor_id ORDER BY instant),
                 instant + INTERVAL 10 MINUTE) AS until
    FROM temperature_points
),
pieces AS (
    SELECT sensor_id, value, since::DATE AS day,
           date_diff('second', since, least(until, midnight)) AS seconds
    FROM held
    UNION ALL
    SELECT sensor_id, value, midnight::DATE, date_diff('second', midnight, until)
    FROM held
    WHERE until > midnight
)
SELECT sensor_id, day, sum(if(value < -5, seconds, 0))::BIGINT AS seconds_below,
       sum(if(value BETWEEN -5 AND 10, seconds, 0))::BIGINT AS seconds_within,
       sum(if(value > 10, seconds, 0))::BIGINT AS seconds_above
FROM pieces
GROUP BY sensor_id, day
