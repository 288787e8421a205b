WITH RECURSIVE slots AS MATERIALIZED (
    SELECT sensor_id, time_bucket(INTERVAL 10 MINUTE, instant) AS slot_start,
           max(value) AS temperature,
           row_number() OVER (PARTITION BY sensor_id ORDER BY slot_start) AS slot_no
    FROM dated_messages
    WHERE sensor_id IS NOT NULL AND unit = '°C' AND isfinite(value)
      AND instant BETWEEN msg_time - INTERVAL 60 MINUTE AND msg_time
    GROUP BY sensor_id, slot_start
),
-- The sums after each slot. After a shift they stand for a new segment of that slot alone.
walk AS (
    SELECT *, NULL::DOUBLE AS baseline, NULL::VARCHAR AS direction, NULL::DOUBLE AS evidence,
           1 AS size, temperature AS total, 0::DOUBLE AS up, 0::DOUBLE AS down
    FROM slots
    WHERE slot_no = 1
    UNION ALL
    SELECT sensor_id, slot_start, temperature, slot_no, mean,
           CASE WHEN shifts THEN if(rise > fall, 'up', 'down') END, greatest(rise, fall),
           if(restarts, 1, size + 1), if(restarts, temperature, total + temperature),
           if(restarts, 0, rise), if(restarts, 0, fall)
    FROM (
        SELECT slots.*, size, total, total / size AS mean,
               greatest(0, up + slots.temperature - mean - 0.5) AS rise,
               greatest(0, down + mean - slots.temperature - 0.5) AS fall,
               slots.slot_start > walk.slot_start + INTERVAL 60 MINUTE AS paused,
               NOT paused AND greatest(rise, fall) > 5.000000001 AS shifts,
               paused OR shifts AS restarts
        FROM walk JOIN slots
          ON slots.sensor_id = walk.sensor_id AND slots.slot_no = walk.slot_no + 1
    )
)
SELECT sensor_id, slot_start, direction, temperature, baseline, evidence
FROM walk
WHERE direction IS NOT NULL
