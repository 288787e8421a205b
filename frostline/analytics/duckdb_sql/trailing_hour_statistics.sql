SELECT sensor_id, instant AS measured_at, value AS temperature,
       count(*) OVER last_hour AS point_count, avg(value) OVER last_hour AS rolling_mean,
       max(value) OVER last_hour AS rolling_max,
       value - lag(value) OVER (PARTITION BY sensor_id ORDER BY instant) AS delta
FROM temperature_points
WINDOW last_hour AS (
    PARTITION BY sensor_id ORDER BY instant
    RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW
)
