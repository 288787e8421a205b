SELECT reading_id, sensor_id, timestamp, value, unit,
       CASE WHEN is_later AND json_type(object, '$.battery') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(object ->> '$.battery' AS DOUBLE) END AS battery,
       CASE WHEN is_later THEN object ->> '$.firmware' END AS firmware
FROM messages
JOIN (SELECT *, msg_time >= TIMESTAMP '2025-04-01 03:00:00' AS is_later FROM payloads)
USING (msg_partition, msg_offset)
