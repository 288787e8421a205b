WITH listings AS (
    SELECT sensor_id, count(*) AS registry_rows,
           list(DISTINCT location) AS locations, list(DISTINCT sensor_type) AS types
    FROM sensors
    WHERE sensor_id IS NOT NULL
    GROUP BY sensor_id
),
counted AS (
    SELECT listings.*, count(readings.sensor_id) AS reading_count,
           count(*) FILTER (unit = '°C') AS celsius_count,
           count(*) FILTER (unit = '%RH') AS humidity_count
    FROM listings LEFT JOIN readings ON listings.sensor_id = readings.sensor_id
    GROUP BY ALL
)
SELECT sensor_id, registry_rows, len(locations) AS location_count, len(types) AS type_count,
       reading_count, celsius_count, humidity_count,
       (list_contains(types, 'temperature') AND humidity_count > 0)
           OR (list_contains(types, 'humidity') AND celsius_count > 0) AS contradicted
FROM counted
