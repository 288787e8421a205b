WITH peaks AS (
    SELECT sensor_id, value AS peak_temperature, instant AS peak_at
    FROM temperatures
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY value DESC, instant) = 1
)
SELECT location,
       row_number() OVER (PARTITION BY location ORDER BY peak_temperature DESC, sensor_id)::INTEGER
           AS rank_no,
       sensor_id, peak_temperature, peak_at
FROM peaks JOIN placements USING (sensor_id)
QUALIFY rank_no <= 3
