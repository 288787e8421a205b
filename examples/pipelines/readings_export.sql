CREATE MATERIALIZED VIEW fact_readings
COMMENT 'Fact table with sensors readings'
AS FROM parquet.`${frostline.readings}`;
