SELECT 'reading_id' AS column_name, count(*) AS row_count,
       count(*) - count(reading_id) AS null_count, count(DISTINCT reading_id) AS distinct_count,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count(reading_id) AS n FROM readings GROUP BY reading_id)) AS top_count,
       max(length(reading_id)) AS max_length
FROM readings
UNION ALL
SELECT 'sensor_id' AS column_name, count(*) AS row_count,
       count(*) - count(sensor_id) AS null_count, count(DISTINCT sensor_id) AS distinct_count,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count(sensor_id) AS n FROM readings GROUP BY sensor_id)) AS top_count,
       max(length(sensor_id)) AS max_length
FROM readings
UNION ALL
SELECT 'timestamp' AS column_name, count(*) AS row_count,
       count(*) - count(timestamp) AS null_count, count(DISTINCT timestamp) AS distinct_count,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count(timestamp) AS n FROM readings GROUP BY timestamp)) AS top_count,
       max(length(timestamp)) AS max_length
FROM readings
UNION ALL
SELECT 'value' AS column_name, count(*) AS row_count,
       count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count(value) AS n FROM readings GROUP BY value)) AS top_count,
       NULL AS max_length
FROM readings
UNION ALL
SELECT 'unit' AS column_name, count(*) AS row_count,
       count(*) - count(unit) AS null_count, count(DISTINCT unit) AS distinct_count,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count(unit) AS n FROM readings GROUP BY unit)) AS top_count,
       max(length(unit)) AS max_length
FROM readings
