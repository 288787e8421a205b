SELECT sensor_id, lag(instant) OVER (PARTITION BY sensor_id ORDER BY instant) AS gap_start,
       instant AS gap_end, date_diff('second', gap_start, instant) AS gap_seconds
FROM dated_readings
WHERE sensor_id IS NOT NULL AND instant IS NOT NULL
QUALIFY gap_seconds > 900
