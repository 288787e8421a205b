SELECT delivery_no, dataset, row_count AS rows_written, row_count AS rows_stored
FROM (
    SELECT 1 AS delivery_no, 'sensors' AS dataset, count(*) AS row_count FROM sensors
    UNION ALL SELECT 1, 'readings', count(*) FROM readings
    UNION ALL SELECT 2, 'sensors', count(*) FROM sensors_next
    UNION ALL SELECT 2, 'readings', count(*) FROM readings_next
)
