SELECT msg_partition,
       lag(msg_offset) OVER by_offset + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER by_offset - 1 AS missing_count,
       lag(msg_time) OVER by_offset AS before_time, msg_time AS after_time
FROM reading_messages
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
