WITH stored AS (
    SELECT run_no, messages.*
    FROM messages
    JOIN (VALUES (1), (2), (3)) AS runs (run_no)
        ON run_no = 3 OR msg_time < TIMESTAMP '2025-04-01 03:00:00'
),
sizes AS (SELECT run_no, count(*) AS fact_rows FROM stored GROUP BY run_no)
SELECT run_no, location, max(value) AS max_temperature, fact_rows
FROM stored JOIN placements USING (sensor_id) JOIN sizes USING (run_no)
GROUP BY run_no, location, fact_rows
