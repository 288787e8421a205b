WITH judged AS (
    SELECT location, sensor_id, value,
           CASE WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value'
                WHEN unit IS DISTINCT FROM '°C' THEN 'wrong_unit'
                WHEN value IN (-127, 85, 327.67) OR abs(value) > 100 THEN 'error_code' END AS flaw
    FROM readings JOIN placements USING (sensor_id)
)
SELECT location, max(value) AS max_temperature,
       max(value) FILTER (flaw IS NULL) AS trusted_max, count(flaw) AS flawed_count,
       CASE WHEN max_temperature IS DISTINCT FROM trusted_max
            THEN first(flaw ORDER BY value DESC, flaw DESC) END AS distorted_by,
       CASE WHEN max_temperature IS DISTINCT FROM trusted_max
            THEN first(sensor_id ORDER BY value DESC, flaw DESC, sensor_id DESC) END AS culprit
FROM judged
GROUP BY location
