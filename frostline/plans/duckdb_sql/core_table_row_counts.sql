SELECT 'dim_sensors' AS table_name, 'Sensors dimensional table' AS table_comment,
       count(*) AS row_count
FROM sensors
UNION ALL
SELECT 'fact_readings', 'Fact table with sensors readings', count(*) FROM readings
UNION ALL
SELECT 'fact_warehouse_temperature', 'Fact table of temperature statistics per location', count(*)
FROM (SELECT DISTINCT location FROM placements JOIN readings USING (sensor_id))
