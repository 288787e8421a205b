SELECT sensor_id, location, sensor_type
FROM sensor_changes
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
UNION ALL
SELECT * FROM sensors ANTI JOIN sensor_changes USING (sensor_id)
