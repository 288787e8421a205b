WITH fields AS (
    SELECT msg_time, field.key AS field_name,
           CASE field.type WHEN 'VARCHAR' THEN 'string'
                WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                ELSE lower(field.type) END AS json_type
    FROM payloads, json_each(object) AS field
    UNION ALL
    SELECT msg_time, NULL, 'unreadable' FROM payloads WHERE object IS NULL
)
SELECT field_name, json_type, count(*) AS message_count,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       coalesce(field_name IN ('reading_id', 'sensor_id', 'timestamp', 'value', 'unit'), false)
           AS in_schema
FROM fields
GROUP BY field_name, json_type
