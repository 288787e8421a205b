CREATE MATERIALIZED VIEW dim_sensors
COMMENT 'Sensors dimensional table'
AS FROM parquet.`${frostline.sensors}`;

-- Each sensor's peak comes first, so that the join sees one row per sensor.
CREATE MATERIALIZED VIEW fact_warehouse_temperature
COMMENT 'Fact table of temperature statistics per location'
AS WITH peaks AS (SELECT sensor_id, max(value) AS peak FROM fact_readings GROUP BY sensor_id)
SELECT location, max(peak) AS max_temperature
FROM peaks JOIN dim_sensors USING (sensor_id)
WHERE sensor_type = 'temperature'
GROUP BY location;
