WITH registered AS (SELECT DISTINCT sensor_id FROM sensors WHERE sensor_id IS NOT NULL),
signs AS (
    SELECT sensor_id, msg_time, true AS heard FROM messages JOIN registered USING (sensor_id)
    UNION ALL
    SELECT sensor_id, (SELECT min(msg_time) FROM messages), false FROM registered
)
SELECT sensor_id, CASE WHEN heard THEN msg_time END AS last_heard_at,
       msg_time + INTERVAL 30 MINUTE AS alert_at
FROM signs
QUALIFY alert_at < coalesce(lead(msg_time) OVER (PARTITION BY sensor_id ORDER BY heard, msg_time),
                            (SELECT max(msg_time) + INTERVAL 1 HOUR FROM messages))
