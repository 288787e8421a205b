SELECT reading_id, count(*) FILTER (filed) AS file_rows, count(*) FILTER (NOT filed) AS topic_rows,
       CASE WHEN topic_rows = 0 THEN 'file_only' WHEN file_rows = 0 THEN 'topic_only'
            WHEN count(DISTINCT (sensor_id, timestamp, value, unit)) = 1 THEN 'same'
            ELSE 'differs' END AS status
FROM (
    SELECT reading_id, sensor_id, timestamp, value, unit, true AS filed FROM readings
    UNION ALL
    SELECT reading_id, sensor_id, timestamp, value, unit, false FROM messages
)
WHERE reading_id <> ''
GROUP BY reading_id
