SELECT * FROM readings_next
WHERE reading_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY reading_id
    ORDER BY timestamp DESC NULLS LAST, value DESC NULLS LAST,
             sensor_id DESC NULLS LAST, unit DESC NULLS LAST
) = 1
UNION ALL
SELECT * FROM readings AS stored
WHERE NOT EXISTS (
    SELECT 1 FROM readings_next WHERE reading_id = stored.reading_id AND reading_id <> ''
)
