WITH timely AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, instant) - to_minutes(unnest(range(0, 60, 10)))
                  AS window_start
    FROM dated_messages JOIN placements USING (sensor_id)
    WHERE unit = '°C' AND isfinite(value)
      AND abs(epoch_us(msg_time) - epoch_us(instant)) <= 3600000000
)
SELECT location, window_start, count(*) AS reading_count, max(value) AS max_temperature
FROM timely
GROUP BY location, window_start
