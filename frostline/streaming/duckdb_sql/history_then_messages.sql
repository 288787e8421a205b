SELECT *, 'file' AS source FROM readings
UNION ALL
SELECT reading_id, sensor_id, timestamp, value, unit, 'topic'
FROM messages ANTI JOIN (SELECT reading_id FROM readings WHERE reading_id <> '') USING (reading_id)
