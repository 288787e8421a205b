WITH expected AS (
    SELECT sensor_id, bool_or(coalesce(sensor_type = 'temperature', false)) AS celsius
    FROM sensors
    GROUP BY sensor_id
)
SELECT reading_id, sensor_id, timestamp, value, unit,
       CASE WHEN coalesce(reading_id, '') = '' THEN 'missing_id'
            WHEN celsius IS NULL THEN 'unknown_sensor'
            WHEN instant IS NULL THEN 'bad_timestamp'
            WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value'
            WHEN unit IS DISTINCT FROM if(celsius, '°C', '%RH') THEN 'wrong_unit'
            WHEN value NOT BETWEEN if(celsius, -5, 30) AND if(celsius, 10, 70) THEN 'out_of_range'
            ELSE 'ok' END AS verdict
FROM dated_readings LEFT JOIN expected USING (sensor_id)
