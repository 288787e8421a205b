SELECT sensor_id, instant AS measured_at, value, unit, msg_time
FROM dated_messages
WHERE sensor_id IS NOT NULL AND isfinite(value) AND instant <= msg_time
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY instant DESC, msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
