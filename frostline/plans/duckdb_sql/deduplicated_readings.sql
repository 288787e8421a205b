SELECT *, count(*) OVER (PARTITION BY reading_id) AS copies
FROM readings
WHERE reading_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY reading_id
    ORDER BY timestamp DESC NULLS LAST, value DESC NULLS LAST,
             sensor_id DESC NULLS LAST, unit DESC NULLS LAST
) = 1
UNION ALL
SELECT *, 1 FROM readings WHERE coalesce(reading_id, '') = ''
