WITH incoming AS (
    SELECT reading_id, sensor_id, timestamp, value FROM readings_next
    WHERE reading_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY reading_id
        ORDER BY timestamp DESC NULLS LAST, value DESC NULLS LAST, sensor_id DESC NULLS LAST) = 1
),
ingested AS (
    SELECT reading_id, sensor_id, timestamp, value FROM messages
    WHERE msg_time < TIMESTAMP '2025-04-01 03:00:00'
),
merged AS (
    SELECT sensor_id, value, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS parsed,
           (year(parsed) > 0 AND strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = timestamp
            AND parsed < TIMESTAMP '2025-04-01') IS TRUE AS is_old
    FROM (FROM ingested ANTI JOIN incoming USING (reading_id) UNION ALL FROM incoming)
),
staged AS (
    SELECT unnest(['ingested', 'compacted']) AS stage, sensor_id, value, false AS retired
    FROM ingested
    UNION ALL
    SELECT 'merged', sensor_id, value, false FROM merged
    UNION ALL
    SELECT unnest(['retired', 'resumed']), sensor_id, value, is_old FROM merged
    UNION ALL
    SELECT 'resumed', sensor_id, value, false FROM messages
    WHERE msg_time >= TIMESTAMP '2025-04-01 03:00:00'
),
sizes AS (
    SELECT stage, count(*) FILTER (NOT retired) AS raw_rows,
           count(*) FILTER (retired) AS retired_rows
    FROM staged
    GROUP BY stage
)
SELECT stage, location, max(value) AS max_temperature, raw_rows, retired_rows
FROM staged JOIN placements USING (sensor_id) JOIN sizes USING (stage)
GROUP BY ALL
