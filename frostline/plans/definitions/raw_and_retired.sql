-- Every value that can be a maximum: the raw readings, and the greatest of each retired hour.
SELECT sensor_id, value FROM {raw}
UNION ALL
SELECT sensor_id, max_value FROM {retired}
