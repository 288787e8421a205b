-- Views that the DuckDB statements of all jobs share. Only those that a statement uses are read.
WITH payloads AS (
    SELECT msg_partition, msg_offset, msg_time, value AS payload,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
    FROM (SELECT *, decode(value, 'replace') AS text FROM reading_messages)
),
messages AS (
    SELECT msg_partition, msg_offset, msg_time,
           object ->> '$.reading_id' AS reading_id,
           object ->> '$.sensor_id' AS sensor_id,
           object ->> '$.timestamp' AS timestamp,
           CASE WHEN json_type(object, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(object ->> '$.value' AS DOUBLE) END AS value,
           object ->> '$.unit' AS unit
    FROM payloads
),
-- A timestamp is valid if writing the instant out again gives the same text.
dated_readings AS (
    SELECT * EXCLUDE (parsed),
           CASE WHEN year(parsed) > 0 AND strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = timestamp
                THEN parsed END AS instant
    FROM (SELECT *, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS parsed FROM readings)
),
dated_messages AS (
    SELECT * EXCLUDE (parsed),
           CASE WHEN year(parsed) > 0 AND strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = timestamp
                THEN parsed END AS instant
    FROM (SELECT *, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS parsed FROM messages)
),
temperatures AS (
    SELECT * FROM dated_readings
    WHERE unit = '°C' AND isfinite(value) AND instant IS NOT NULL AND sensor_id IS NOT NULL
),
temperature_points AS (
    SELECT sensor_id, instant, max(value) AS value FROM temperatures GROUP BY ALL
),
typed_placements AS (
    SELECT DISTINCT sensor_id, location, sensor_type,
           CASE sensor_type WHEN 'temperature' THEN '°C' ELSE '%RH' END AS unit
    FROM sensors
    WHERE sensor_type IN ('temperature', 'humidity')
),
placements AS (
    SELECT sensor_id, location FROM typed_placements WHERE sensor_type = 'temperature'
)
