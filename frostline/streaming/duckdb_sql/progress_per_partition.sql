-- All of the audit but the size of the state, which only Spark knows.
WITH runs AS (
    SELECT *, run_no = 2 OR msg_time < TIMESTAMP '2025-04-01 03:00:00' AS consumed
    FROM (SELECT *, unnest([1, 2]) AS run_no FROM messages)
),
tracked AS (
    SELECT run_no, count(*) AS locations
    FROM (SELECT DISTINCT run_no, location
          FROM runs JOIN placements USING (sensor_id) WHERE consumed)
    GROUP BY run_no
)
SELECT run_no, msg_partition,
       count(*) FILTER (consumed) AS consumed_count,
       count(*) FILTER (NOT consumed) AS pending_count,
       max(msg_offset) FILTER (consumed) AS last_offset,
       coalesce(date_diff('microsecond', min(msg_time) FILTER (NOT consumed),
                          (SELECT max(msg_time) FROM messages)) / 1e6, 0) AS lag_seconds,
       coalesce(any_value(locations), 0) AS tracked_locations
FROM runs LEFT JOIN tracked USING (run_no)
GROUP BY run_no, msg_partition
