WITH unlisted AS (
    SELECT sensor_id, count(*) AS reading_count,
           nullif(regexp_extract(sensor_id, '^ *[Ss][Ee][Nn][Ss][Oo][Rr][-_]?([0-9]+) *$', 1), '')
               AS digits
    FROM readings ANTI JOIN sensors USING (sensor_id)
    WHERE sensor_id IS NOT NULL
    GROUP BY sensor_id
),
repaired AS (
    SELECT sensor_id, reading_count,
           'sensor-' || repeat('0', 3 - length(ltrim(digits, '0'))) || ltrim(digits, '0')
               AS repaired_id
    FROM unlisted
)
SELECT *, EXISTS (SELECT 1 FROM sensors WHERE sensors.sensor_id = repaired_id) AS registered
FROM repaired
