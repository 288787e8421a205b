WITH judged AS (
    SELECT *, CASE WHEN value > 10 THEN 'above' WHEN value < -5 THEN 'below' END AS direction
    FROM temperature_points
),
numbered AS (
    SELECT *,
           lead(instant, 1, instant + INTERVAL 10 MINUTE) OVER series AS until,
           row_number() OVER series
               - row_number() OVER (PARTITION BY sensor_id, direction ORDER BY instant) AS run
    FROM judged
    WINDOW series AS (PARTITION BY sensor_id ORDER BY instant)
),
excursions AS (
    SELECT location, sensor_id, min(instant) AS excursion_start, max(until) AS excursion_end
    FROM numbered JOIN placements USING (sensor_id)
    WHERE direction IS NOT NULL
    GROUP BY location, sensor_id, direction, run
),
outages AS (
    SELECT location, sensor_id AS neighbour_id,
           lag(instant) OVER (PARTITION BY location, sensor_id ORDER BY instant) AS outage_start,
           instant AS outage_end
    FROM dated_readings JOIN placements USING (sensor_id)
    WHERE instant IS NOT NULL
    QUALIFY outage_end > outage_start + INTERVAL 15 MINUTE
)
SELECT *, date_diff('second', greatest(excursion_start, outage_start),
                    least(excursion_end, outage_end)) AS overlap_seconds
FROM excursions JOIN outages USING (location)
WHERE sensor_id != neighbour_id AND overlap_seconds > 0
