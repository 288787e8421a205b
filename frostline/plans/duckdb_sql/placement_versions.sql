WITH effective AS (
    SELECT *, CASE WHEN change_type <> 'delete' THEN to_json([location, sensor_type]) END AS state
    FROM sensor_changes
    QUALIFY row_number() OVER (PARTITION BY sensor_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM effective
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sensor_id ORDER BY changed_at)
)
SELECT sensor_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY sensor_id ORDER BY changed_at) AS valid_to,
       location, sensor_type
FROM turns
QUALIFY state IS NOT NULL
