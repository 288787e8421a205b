WITH judged AS (
    SELECT *, CASE WHEN value > 10 THEN 'above' WHEN value < -5 THEN 'below' ELSE 'normal' END
                  AS new_state
    FROM messages
    WHERE sensor_id IS NOT NULL AND unit = '°C' AND isfinite(value)
)
SELECT msg_partition, msg_offset, msg_time, sensor_id, value,
       lag(new_state, 1, 'normal') OVER (
           PARTITION BY sensor_id ORDER BY msg_time, msg_partition, msg_offset
       ) AS old_state,
       new_state
FROM judged
QUALIFY old_state <> new_state
