SELECT location, parsed::DATE AS day, max(value) AS max_temperature
FROM (
    SELECT *, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS parsed
    FROM (SELECT * FROM readings UNION ALL SELECT * FROM readings_next)
)
JOIN placements USING (sensor_id)
WHERE year(parsed) > 0 AND strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = timestamp
GROUP BY ALL
