WITH week(instant) AS (VALUES (TIMESTAMP '2025-03-25'), (TIMESTAMP '2025-04-01')),
watched AS (
    SELECT location, instant FROM temperatures JOIN placements USING (sensor_id)
    WHERE instant BETWEEN (SELECT min(instant) FROM week) AND (SELECT max(instant) FROM week)
    UNION
    SELECT location, unnest((SELECT list(instant) FROM week)) FROM placements
)
SELECT location, lag(instant) OVER (PARTITION BY location ORDER BY instant) AS blind_from,
       instant AS blind_until, date_diff('second', blind_from, instant) AS blind_seconds
FROM watched
WHERE location IS NOT NULL
QUALIFY blind_seconds > 900
