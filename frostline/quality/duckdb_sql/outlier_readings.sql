WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY sensor_id, unit) AS median
    FROM readings
    WHERE isfinite(value) AND sensor_id IS NOT NULL AND unit IS NOT NULL
),
scaled AS (
    SELECT *, median(abs(value - median)) OVER (PARTITION BY sensor_id, unit) AS mad FROM centred
)
SELECT *, 0.6745 * (value - median) / mad AS score
FROM scaled
WHERE mad > 0 AND abs(score) > 3.5
