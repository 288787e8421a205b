WITH arrivals AS (
    SELECT sensor_id, instant, (epoch_us(msg_time) - epoch_us(instant)) / 1e6 AS lag_seconds,
           max(instant) OVER (
               PARTITION BY sensor_id ORDER BY epoch_us(msg_time)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM dated_messages
    WHERE sensor_id IS NOT NULL AND instant IS NOT NULL
)
SELECT sensor_id, count(*) AS message_count, count(*) FILTER (lag_seconds > 600) AS late_count,
       count(*) FILTER (lag_seconds < 0) AS early_count, max(lag_seconds) AS max_lag_seconds,
       count(*) FILTER (instant < newest_before) AS out_of_order_count
FROM arrivals
GROUP BY sensor_id
