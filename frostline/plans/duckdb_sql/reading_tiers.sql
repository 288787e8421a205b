WITH dated AS (
    SELECT *, CASE WHEN year(parsed) > 0 AND strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = timestamp
                   THEN parsed END AS instant,
           CASE WHEN isfinite(value) THEN value END AS finite
    FROM (SELECT *, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS parsed
          FROM (FROM readings UNION ALL FROM readings_next))
)
SELECT CASE WHEN instant < TIMESTAMP '2025-03-31' THEN 'summary' ELSE 'raw' END AS tier,
       sensor_id, unit, date_trunc('hour', instant) AS hour_start,
       count(*) AS row_count, count(finite) AS finite_count, min(finite) AS min_value,
       avg(finite) AS mean_value, max(value) AS max_value
FROM dated
GROUP BY ALL
