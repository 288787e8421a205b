WITH waved AS (
    SELECT msg_partition, msg_offset,
           1 + (msg_time >= min(msg_time) OVER ()
                + (max(msg_time) OVER () - min(msg_time) OVER ()) / 2)::INT AS wave
    FROM reading_messages
),
gaps AS (
    SELECT msg_partition, wave,
           lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1 AS first_missing,
           msg_offset - first_missing AS lost
    FROM waved
    QUALIFY lost > 0
),
stop AS (SELECT coalesce(min(wave), 3) AS wave FROM gaps),
stored AS (
    SELECT msg_partition, count(*) AS stored_count FROM waved
    WHERE wave < (FROM stop) GROUP BY ALL
),
losses AS (
    SELECT msg_partition, min(first_missing) AS stopped_at_offset, sum(lost)::BIGINT AS lost_count
    FROM gaps WHERE wave = (FROM stop) GROUP BY ALL
)
SELECT msg_partition, coalesce(stored_count, 0) AS stored_count, lost_count IS NOT NULL AS stopped,
       stopped_at_offset, coalesce(lost_count, 0) AS lost_count
FROM stored FULL JOIN losses USING (msg_partition)
