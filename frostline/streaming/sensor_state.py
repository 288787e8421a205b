"""Per-sensor state tables: the latest reading and the reporting sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.analytics.availability import compute_reporting_spans
from frostline.functions.instants import (
    DAY,
    MICROS,
    as_timestamp,
    epoch_micros,
    floor_to,
    micros_as_timestamp,
)
from frostline.model import MAX_SILENCE_SECONDS
from frostline.operators.ordered import with_session_start
from frostline.operators.selection import (
    decode_messages,
    select_measurements,
    select_timestamped_readings,
)
from frostline.sources.database import Table, is_in_partitions, collect_partition_values
from frostline.streaming.feed import BATCH_ID, Feed
from frostline.streaming.replay import Replay
from frostline.streaming.sinks import (
    batched_table,
    commit_batch,
    reused,
    with_batch_id,
    read_state_before_batch,
)

LATEST_READINGS = Table(
    "latest_readings",
    "Each sensor's newest reading, with the message that it came in",
    "sensor_id STRING, measured_at TIMESTAMP_NTZ, msg_time TIMESTAMP_NTZ, msg_partition BIGINT, "
    "msg_offset BIGINT, value DOUBLE, unit STRING",
)
REPORTING_SESSIONS = batched_table(
    "reporting_sessions",
    "Each sensor's stretches of unbroken reporting, by the day on which they end",
    "sensor_id STRING, started_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, message_count BIGINT, "
    "day DATE",
    "day",
)


def track_latest_readings(feed: Feed) -> StreamingQuery:
    """Maintains one row per sensor with its latest finite reading.

    A late message never replaces a newer reading. Readings timestamped after their arrival are
    ignored, since clock skew could otherwise block updates for years. The upsert takes the maximum
    over existing and new rows, so it is idempotent and independent of batch order.
    """
    ordering_columns = (
        "measured_at",
        "msg_time",
        "msg_partition",
        "msg_offset",
        "value",
        "unit",
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        latest = (
            batch.unionByName(feed.database.read(LATEST_READINGS))
            .groupBy("sensor_id")
            .agg(F.max(F.struct(*ordering_columns)).alias("latest"))
        )
        feed.database.replace(LATEST_READINGS, latest.select("sensor_id", "latest.*"))

    candidates = (
        select_timestamped_readings(
            select_measurements(decode_messages(feed.messages()))
        )
        .withColumn("measured_at", as_timestamp(F.col("second")))
        .filter(F.col("measured_at") <= F.col("msg_time"))
        .select("sensor_id", *ordering_columns)
    )
    return feed.for_each_batch(
        candidates, feed.open_tables(LATEST_READINGS), process_batch
    )


def extend_sessions(sessions: DataFrame, spans: DataFrame, gap: int) -> DataFrame:
    """Merges new reporting ``spans`` into ``sessions``, creating, extending or combining them."""
    existing_spans = sessions.select(
        "sensor_id",
        epoch_micros(F.col("started_at")).alias("first_at"),
        epoch_micros(F.col("last_at")).alias("last_at"),
        F.col("message_count").alias("row_count"),
    )
    new_spans = spans.withColumns(
        {name: F.col(name) * MICROS for name in ("first_at", "last_at")}
    )
    return (
        with_session_start(
            new_spans.unionByName(existing_spans), ["sensor_id"], gap * MICROS
        )
        .groupBy(
            "sensor_id", micros_as_timestamp(F.col("session_start")).alias("started_at")
        )
        .agg(
            micros_as_timestamp(F.max("last_at")).alias("last_at"),
            F.sum("row_count").alias("message_count"),
        )
        .withColumn("day", F.col("last_at").cast("date"))
    )


def _is_near_span_days(spans: DataFrame, gap: int) -> Column:
    """Builds a predicate for sessions within ``gap`` of any day in ``spans``. It allows partition
    pruning and Parquet data skipping. The collect is bounded by the number of calendar days.
    """
    endpoints = F.explode(F.array("first_at", "last_at")).alias("second")
    days = (
        spans.select(endpoints)
        .select(floor_to(F.col("second"), DAY))
        .distinct()
        .collect()
    )
    day_ranges = []
    for (day_start,) in sorted(days):
        if day_ranges and day_ranges[-1][1] == day_start:
            day_ranges[-1][1] += DAY
        else:
            day_ranges.append([day_start, day_start + DAY])
    predicates = [F.lit(False)]
    for start, end in day_ranges:
        earliest = as_timestamp(F.lit(start - gap))
        latest = as_timestamp(F.lit(end + gap))
        predicates.append(
            (F.col("day") >= earliest.cast("date")) & (F.col("started_at") <= latest)
        )
    # Build a balanced OR tree, since a long chain would overflow the optimizer's stack.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


def track_sessions(feed: Feed, gap: int = MAX_SILENCE_SECONDS) -> StreamingQuery:
    """Sessionizes each sensor's readings, allowing up to ``gap`` seconds between readings.

    Buffered readings may arrive days late and bridge an old gap. Spark's session windows would
    drop them at the watermark, and cannot retract a superseded session. Each batch merges only the
    sessions near its messages, and rewrites only the day partitions in which those sessions end.
    """
    database = feed.database
    table = REPORTING_SESSIONS

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = read_state_before_batch(database, table, batch_id)
        if state is None:
            return
        with reused(compute_reporting_spans(batch, gap)) as spans:
            batch_sensors = spans.select("sensor_id").distinct()
            affected = state.filter(_is_near_span_days(spans, gap)).join(
                batch_sensors, "sensor_id", "left_semi"
            )
            with reused(affected), reused(
                extend_sessions(affected, spans, gap)
            ) as merged:
                days = collect_partition_values(affected.union(merged), table)
                unchanged = state.filter(is_in_partitions(table, days)).join(
                    affected, ["sensor_id", "started_at"], "left_anti"
                )
                rows = with_batch_id(unchanged.unionByName(merged), batch_id)
                commit_batch(
                    database, batch_id, database.stage_partitions(table, rows, days)
                )

    readings = decode_messages(feed.messages()).select("sensor_id", "timestamp")
    return feed.for_each_batch(
        readings, feed.open_tables(REPORTING_SESSIONS), process_batch
    )


def stream_latest_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the topic and returns the latest reading for each sensor."""
    latest = Replay(spark, data_dir).run(track_latest_readings).read(LATEST_READINGS)
    return latest.select("sensor_id", "measured_at", "value", "unit", "msg_time")


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the topic and returns the reporting sessions for each sensor."""
    database = Replay(spark, data_dir).run(track_sessions)
    return database.read(REPORTING_SESSIONS).drop(BATCH_ID, "day")
