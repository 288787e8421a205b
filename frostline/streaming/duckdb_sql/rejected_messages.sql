SELECT msg_partition, msg_offset, payloads.msg_time,
       CASE WHEN object IS NULL THEN 'unreadable'
            WHEN reading_id IS NULL OR sensor_id IS NULL OR timestamp IS NULL OR unit IS NULL
                 OR coalesce(json_type(object, '$.value'), 'NULL') = 'NULL' THEN 'missing_field'
            WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value'
            WHEN instant IS NULL THEN 'bad_timestamp' END AS reason,
       payload
FROM payloads JOIN dated_messages USING (msg_partition, msg_offset)
WHERE reason IS NOT NULL
