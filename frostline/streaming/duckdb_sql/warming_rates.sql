WITH judged AS (
    SELECT location, value, instant < msg_time - INTERVAL 60 MINUTE AS is_late,
           time_bucket(INTERVAL 10 MINUTE, if(is_late, msg_time, instant)) AS slot_start
    FROM dated_messages JOIN placements USING (sensor_id)
    WHERE location IS NOT NULL AND unit = '°C' AND isfinite(value) AND instant <= msg_time
),
slots AS (
    SELECT location, slot_start, count(*) FILTER (NOT is_late) AS timely,
           count(*) FILTER (is_late) AS late, avg(value) FILTER (NOT is_late) AS mean
    FROM judged
    GROUP BY ALL
)
SELECT location, date_trunc('hour', slot_start) AS hour_start,
       sum(timely)::BIGINT AS timely_count, sum(late)::BIGINT AS late_count,
       count(mean) AS slot_count,
       CASE WHEN slot_count > 1 THEN regr_slope(mean, minute(slot_start) / 60) END AS rate_per_hour
FROM slots
GROUP BY location, hour_start
