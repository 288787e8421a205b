WITH runs(run_no) AS (VALUES (1), (2)),
stored AS (
    SELECT run_no, sensor_id FROM runs JOIN messages
    ON run_no = 2 OR msg_time < TIMESTAMP '2025-04-01 03:00:00'
)
SELECT run_no, 'dim_sensors' AS table_name, 'Sensors dimensional table' AS table_comment,
       (SELECT count(*) FROM sensors) AS row_count
FROM runs
UNION ALL
SELECT run_no, 'fact_readings', 'Fact table with sensors readings',
       (SELECT count(*) FROM stored WHERE stored.run_no = runs.run_no)
FROM runs
UNION ALL
SELECT run_no, 'fact_warehouse_temperature', 'Fact table of temperature statistics per location',
       (SELECT count(DISTINCT [location]) FROM stored JOIN placements USING (sensor_id)
        WHERE stored.run_no = runs.run_no)
FROM runs
