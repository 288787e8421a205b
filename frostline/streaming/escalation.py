"""Escalation of out-of-range temperatures that are not followed by a normal reading in time.

This is a stream-stream left outer self-join. A breach stays in Spark's state until the watermark
passes its deadline, and is emitted with nulls if unmatched. Three measures keep a high-volume
sensor from making the join quadratic or skewing it onto one task. Normal readings are
pre-aggregated to the earliest and latest of each short window, which gives the same result. The
join key includes a time bucket, so a breach is only compared with readings close in time. And the
sensor's breaches are salted across several buckets (the ``lane`` column).
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.instants import MICROS, MINUTE, floor_to
from frostline.functions.values import NORMAL, range_state
from frostline.operators.selection import decode_messages
from frostline.sources.database import Table
from frostline.sources.scratch import get_shuffle_partitions
from frostline.streaming.clock import (
    EVENT_TIME,
    append_finalized_rows,
    broker_time,
    with_broker_watermark,
    with_temperature_columns,
)
from frostline.streaming.feed import Feed
from frostline.streaming.replay import Replay

UNRECOVERED_BREACHES = Table(
    "unrecovered_breaches",
    "Out-of-range temperature messages that no normal one followed in time",
    "msg_partition BIGINT, msg_offset BIGINT, msg_time TIMESTAMP_NTZ, sensor_id STRING, "
    "value DOUBLE, direction STRING, escalated_at TIMESTAMP_NTZ",
)

SAMPLE_FRACTION = 0.01

_SALT_COUNTS_PROPERTY = "frostline.lanes"
_BURST_SECONDS = 10


def escalate_breaches(
    feed: Feed, patience: int = 30 * MINUTE, lanes: Mapping[str, int] | None = None
) -> StreamingQuery:
    """Append each breach that did not recover in time to ``unrecovered_breaches``, exactly once.

    A breach recovers if a normal temperature from the same sensor reaches the broker strictly later
    and within ``patience`` seconds. Otherwise it is written at most 11 seconds of broker time after
    that deadline.

    The first run estimates which sensors need salting. ``lanes`` maps sensor IDs to minimum salt
    counts, for sensors that have since become hot keys. Salting affects only how work is spread.
    """
    if patience < 1:
        raise ValueError("a breach must be given some time to recover")
    checkpoint = feed.open_tables(UNRECOVERED_BREACHES)
    feed.require_unchanged(UNRECOVERED_BREACHES, "patience", patience)
    salt_counts = F.from_json(
        F.lit(json.dumps(_resolve_salt_counts(feed, lanes or {}))), "MAP<STRING, INT>"
    )
    salt_count = F.coalesce(salt_counts[F.col("sensor_id")], F.lit(1))
    # Add a second: rows at the watermark are dropped, and new messages may share the latest time.
    watermark_delay = 1 + feed.max_disorder

    def build_escalations(messages: DataFrame) -> DataFrame:
        state = F.when(
            F.col("temperature").isNotNull(), range_state(F.col("temperature"))
        )
        classified = (
            with_temperature_columns(messages)
            .drop("second", "age")
            .withColumn("direction", state)
        )
        is_normal = F.col("direction") == NORMAL
        breaches, normal_readings = (
            with_broker_watermark(
                classified, F.when(condition, broker_time()), watermark_delay
            )
            for condition in (~is_normal, is_normal)
        )
        return _find_unrecovered_breaches(
            breaches, normal_readings, patience, salt_count
        ).select(
            *("msg_partition", "msg_offset", "msg_time", "sensor_id"),
            F.col("temperature").alias("value"),
            "direction",
            F.timestamp_add("SECOND", F.lit(patience), "msg_time").alias(
                "escalated_at"
            ),
        )

    return append_finalized_rows(
        feed, feed.messages(), build_escalations, UNRECOVERED_BREACHES, checkpoint
    )


def _find_unrecovered_breaches(
    breaches: DataFrame, normal_readings: DataFrame, patience: int, salt_count: Column
) -> DataFrame:
    """Return the breaches not followed by a normal reading within ``patience`` seconds.

    Normal readings are aggregated in windows no longer than the recovery period. If any reading in
    a window falls within a recovery period, then so does the window's first or last reading.
    """
    window_seconds = min(_BURST_SECONDS, patience)
    timeout = patience * MICROS
    event_micros = F.unix_micros(EVENT_TIME)
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    salt = F.pmod(F.hash("msg_partition", "msg_offset"), salt_count)
    salted_breaches = breaches.withColumns(
        {"stretch": floor_to(event_micros, timeout), "lane": salt}
    )

    time_buckets = F.sequence(
        floor_to(first_at - timeout, timeout),
        floor_to(last_at, timeout),
        F.lit(timeout),
    )
    recoveries = (
        normal_readings.groupBy(
            "sensor_id", F.window(EVENT_TIME, f"{window_seconds} seconds")
        )
        .agg(
            F.min(event_micros).alias("first_at"), F.max(event_micros).alias("last_at")
        )
        .withColumn("answer_stretch", F.explode(time_buckets))
        .select(
            F.col("sensor_id").alias("answer_sensor_id"),
            "answer_stretch",
            F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("answer_lane"),
            F.window_time("window").alias("burst_end"),
            first_at,
            last_at,
        )
    )
    join_conditions = [
        F.col(key) == F.col(f"answer_{key}") for key in ("sensor_id", "stretch", "lane")
    ]
    # Spark uses the two event-time bounds to decide when to evict state on either side.
    join_conditions += [
        F.col("burst_end") > F.col(EVENT_TIME),
        F.col("burst_end")
        < F.col(EVENT_TIME) + F.expr(f"INTERVAL {patience + window_seconds} SECONDS"),
        (first_at - event_micros).between(1, timeout)
        | (last_at - event_micros).between(1, timeout),
    ]
    return salted_breaches.join(recoveries, join_conditions, "left").filter(
        first_at.isNull()
    )


def _resolve_salt_counts(feed: Feed, requested: Mapping[str, int]) -> dict[str, int]:
    """Resolve and persist the salt count of each high-volume sensor.

    Counts never decrease, because breaches already in the join state are keyed by their salt.
    """
    saved_json = feed.database.properties(UNRECOVERED_BREACHES).get(
        _SALT_COUNTS_PROPERTY
    )
    salt_counts = json.loads(saved_json) if saved_json else _estimate_salt_counts(feed)
    salt_counts |= {
        sensor: max(count, salt_counts.get(sensor, 1))
        for sensor, count in requested.items()
    }
    if json.dumps(salt_counts) != saved_json:
        feed.database.set_property(
            UNRECOVERED_BREACHES, _SALT_COUNTS_PROPERTY, json.dumps(salt_counts)
        )
    return salt_counts


def _estimate_salt_counts(feed: Feed) -> dict[str, int]:
    """Estimate salt counts for high-volume sensors from a sample of the topic.

    A sensor gets one salt value per shuffle partition's worth of messages that it sends, so the
    collected result has fewer entries than there are shuffle partitions.
    """
    sample = feed.topic.read(feed.spark).select("value").sample(SAMPLE_FRACTION, seed=0)
    counts = decode_messages(sample).groupBy("sensor_id").count()
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    salt_counts = counts.select(
        "sensor_id", F.ceil(share * get_shuffle_partitions(feed.spark)).alias("lanes")
    )
    return dict(salt_counts.filter("lanes > 1 AND sensor_id IS NOT NULL").collect())


def stream_unrecovered_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the breaches that did not recover within 30 minutes."""
    return (
        Replay(spark, data_dir).run_to_end(escalate_breaches).read(UNRECOVERED_BREACHES)
    )
