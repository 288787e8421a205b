WITH usable AS MATERIALIZED (
    SELECT * FROM messages WHERE sensor_id IS NOT NULL AND unit = '°C' AND isfinite(value)
)
SELECT msg_partition, msg_offset, msg_time, sensor_id, value,
       if(value > 10, 'above', 'below') AS direction, msg_time + INTERVAL 30 MINUTE AS escalated_at
FROM usable AS breach
WHERE value NOT BETWEEN -5 AND 10 AND NOT EXISTS (
    SELECT 1
    FROM usable
    WHERE sensor_id = breach.sensor_id AND value BETWEEN -5 AND 10
      AND msg_time > breach.msg_time AND msg_time <= breach.msg_time + INTERVAL 30 MINUTE
)
