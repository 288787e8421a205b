WITH before AS (
    SELECT sensor_id, list_sort(list(DISTINCT location)) AS locations,
           list_sort(list(DISTINCT sensor_type)) AS types
    FROM sensors WHERE sensor_id IS NOT NULL GROUP BY sensor_id
),
after AS (
    SELECT sensor_id, list_sort(list(DISTINCT location)) AS locations,
           list_sort(list(DISTINCT sensor_type)) AS types
    FROM sensors_next WHERE sensor_id IS NOT NULL GROUP BY sensor_id
),
compared AS (
    SELECT sensor_id, before.types IS NULL AS added, after.types IS NULL AS removed,
           before.locations IS DISTINCT FROM after.locations AS moved,
           before.types IS DISTINCT FROM after.types AS retyped
    FROM before FULL JOIN after USING (sensor_id)
)
SELECT sensor_id,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed'
            WHEN moved AND retyped THEN 'moved_and_retyped'
            WHEN moved THEN 'moved' ELSE 'retyped' END AS status
FROM compared
WHERE moved OR retyped
