"""Alerts emitted once per state change: a sensor goes out of range or stops sending messages.

Each job keeps one state row per sensor in a table. ``applyInPandasWithState`` is avoided because
it would send all messages of a high-volume sensor to a single Python call.
"""

import json
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.analytics.availability import (
    SILENCE_THRESHOLD_SECONDS,
    get_registered_sensor_ids,
)
from frostline.functions.instants import (
    MICROS,
    epoch_micros,
    floor_to,
    micros_as_timestamp,
    datetime_to_epoch_seconds,
)
from frostline.functions.values import NORMAL, range_state
from frostline.model import TEMPERATURE
from frostline.operators.ordered import with_previous
from frostline.operators.selection import decode_messages, select_measurements
from frostline.streaming.feed import BATCH_ID, Feed, Registry
from frostline.streaming.replay import Replay
from frostline.streaming.sinks import (
    append_batch,
    batched_table,
    commit_batch,
    reused,
    save_state,
    with_batch_id,
    read_state_before_batch,
)

RANGE_ALERTS = batched_table(
    "range_alerts",
    "The messages with which a sensor left or re-entered the normal temperature range",
    "msg_partition BIGINT, msg_offset BIGINT, msg_time TIMESTAMP_NTZ, sensor_id STRING, "
    "value DOUBLE, old_state STRING, new_state STRING",
    BATCH_ID,
)
RANGE_STATES = batched_table(
    "range_states",
    "Whether each sensor that has raised an alert is now above, below or in the normal range",
    "sensor_id STRING, state STRING",
)
BUFFERED_MESSAGES = batched_table(
    "held_range_messages",
    "Temperatures that wait for earlier messages of other partitions, by arrival in microseconds",
    "sensor_id STRING, arrived BIGINT, msg_partition BIGINT, msg_offset BIGINT, value DOUBLE, "
    "state STRING",
    family=RANGE_STATES.name,
)
SILENCE_ALERTS = batched_table(
    "silence_alerts",
    "The moments at which a registered sensor had sent nothing for too long",
    "sensor_id STRING, last_heard_at TIMESTAMP_NTZ, alert_at TIMESTAMP_NTZ",
    BATCH_ID,
)
SILENCE_STATES = batched_table(
    "silence_states",
    "Since when each registered sensor has been quiet, in microseconds, and if that was reported",
    "sensor_id STRING, last_at BIGINT, heard BOOLEAN, alerted BOOLEAN",
)

# Maximum time span of one sensor's messages that a single task has to sort.
_ARRIVAL_BUCKET_MICROS = 10 * MICROS
# Sentinel bounds for message times, in epoch microseconds: the years 1 and 9999.
_BEFORE_ANY_MESSAGE = -62_135_596_800 * MICROS
_AFTER_ANY_MESSAGE = 253_402_300_799 * MICROS
_READ_POSITION_KEY = "frostline.read_position"


def raise_range_alerts(feed: Feed) -> StreamingQuery:
    """Append an alert whenever a sensor's temperature changes between above, below and normal.

    Every sensor starts as normal. Messages are processed in broker arrival order, so a late reading
    is evaluated when it arrives. A batch may read ahead in some partitions; messages at or after
    the time of the topic's earliest unread message are buffered until that message is read.
    """
    database = feed.database
    order_cols = ["arrived", "msg_partition", "msg_offset"]
    arrived = F.col("arrived")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_state = read_state_before_batch(database, RANGE_STATES, batch_id)
        if prev_state is None:
            return
        prev_state = prev_state.withColumn("arrived", F.lit(_BEFORE_ANY_MESSAGE))
        watermark, position = _get_watermark_and_position(feed, batch)
        classified = select_measurements(decode_messages(batch), TEMPERATURE).select(
            "sensor_id",
            epoch_micros(F.col("msg_time")).alias("arrived"),
            "msg_partition",
            "msg_offset",
            "value",
            range_state(F.col("value")).alias("state"),
        )
        with reused(
            classified.union(database.read(BUFFERED_MESSAGES).drop(BATCH_ID))
        ) as pending:
            ready = pending.where(arrived < watermark).unionByName(
                prev_state, allowMissingColumns=True
            )
            alerts = (
                with_previous(
                    ready,
                    ["sensor_id"],
                    order_cols,
                    floor_to(arrived, _ARRIVAL_BUCKET_MICROS),
                )
                .withColumn("old_state", F.coalesce("previous.state", F.lit(NORMAL)))
                .withColumnRenamed("state", "new_state")
                .where(
                    F.col("msg_offset").isNotNull()
                    & (F.col("old_state") != F.col("new_state"))
                )
                .withColumn("msg_time", micros_as_timestamp(arrived))
            )
            append_batch(database, RANGE_ALERTS, batch_id, alerts)
            buffered = with_batch_id(pending.where(arrived >= watermark), batch_id)
            staged_buffer = database.stage(BUFFERED_MESSAGES, buffered)
        # Every state change has an alert, so reading the alerts avoids rescanning the batch.
        changes = (
            database.read(RANGE_ALERTS)
            .where(F.col(BATCH_ID) == batch_id)
            .withColumns(
                {
                    "state": F.col("new_state"),
                    "arrived": epoch_micros(F.col("msg_time")),
                }
            )
        )
        new_state = (
            changes.unionByName(prev_state, allowMissingColumns=True)
            .groupBy("sensor_id")
            .agg(F.max_by("state", F.struct(*order_cols)).alias("state"))
        )
        staged_state = database.stage(RANGE_STATES, with_batch_id(new_state, batch_id))
        commit_batch(
            database,
            batch_id,
            staged_state,
            staged_buffer,
            properties={_READ_POSITION_KEY: position},
        )

    checkpoint = feed.open_tables(RANGE_ALERTS, RANGE_STATES, BUFFERED_MESSAGES)
    return feed.for_each_batch(feed.messages(), checkpoint, process_batch)


def _get_watermark_and_position(feed: Feed, batch: DataFrame) -> tuple[int, str]:
    """Return the watermark and the JSON read position after ``batch``.

    The watermark is the arrival time of the earliest unread message, or ``_AFTER_ANY_MESSAGE`` if
    all unread messages are later than those read. The position holds each partition's offset and
    the time bounds of the buffered messages.
    """
    saved_position = feed.database.properties(RANGE_STATES).get(_READ_POSITION_KEY)
    offsets, start, end = (
        json.loads(saved_position)
        if saved_position
        else ({}, *[_BEFORE_ANY_MESSAGE] * 2)
    )
    arrived = epoch_micros(F.col("msg_time"))
    partition_ends = batch.groupBy("msg_partition").agg(
        F.max("msg_offset"), F.max(arrived)
    )
    for partition, offset, latest_arrival in partition_ends.collect():
        offsets[str(partition)] = max(offset, offsets.get(str(partition), -1))
        end = max(end, latest_arrival)
    offset_map = F.from_json(F.lit(json.dumps(offsets)), "MAP<STRING, BIGINT>")
    is_read = F.col("msg_offset") <= offset_map[F.col("msg_partition").cast("string")]
    unread = feed.topic.between(feed.spark, start, end).where(~is_read.eqNullSafe(True))
    earliest_unread = unread.agg(F.min(arrived)).first()[0]
    position = json.dumps(
        [offsets, end if earliest_unread is None else earliest_unread, end]
    )
    return _AFTER_ANY_MESSAGE if earliest_unread is None else earliest_unread, position


def raise_silence_alerts(
    feed: Feed, sensors: Registry, limit_seconds: int = SILENCE_THRESHOLD_SECONDS
) -> StreamingQuery:
    """Append one alert each time a registered sensor is silent for more than ``limit_seconds``.

    A sensor that has never reported counts as silent since monitoring began. While messages are
    arriving, their ``msg_time`` is the current time, so a backlog causes no false alerts. A
    heartbeat triggers a batch even when the topic is idle, in which case the feed's clock is used.
    """
    limit_micros = limit_seconds * MICROS

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_state = read_state_before_batch(feed.database, SILENCE_STATES, batch_id)
        if prev_state is None:
            return
        with reused(batch):
            start, now = batch.agg(F.min("arrived"), F.max("arrived")).first()
            if now is None:
                start = now = datetime_to_epoch_seconds(feed.clock()) * MICROS
            silences = _find_silence_intervals(
                prev_state, batch, feed.registry(sensors), start, now, limit_micros
            )
            with reused(silences) as intervals:
                append_batch(
                    feed.database,
                    SILENCE_ALERTS,
                    batch_id,
                    _select_new_alerts(intervals, limit_micros),
                )
                save_state(
                    feed.database,
                    SILENCE_STATES,
                    batch_id,
                    _select_open_intervals(intervals),
                )

    arrived = epoch_micros(F.col("msg_time")).alias("arrived")
    heartbeat = feed.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    arrivals = decode_messages(feed.messages()).select("sensor_id", arrived)
    arrivals = arrivals.union(heartbeat.select(F.lit(None), F.lit(None)))
    return feed.for_each_batch(
        arrivals, feed.open_tables(SILENCE_ALERTS, SILENCE_STATES), process_batch
    )


def _find_silence_intervals(
    states: DataFrame,
    arrivals: DataFrame,
    sensors: DataFrame,
    start: int,
    now: int,
    limit_micros: int,
) -> DataFrame:
    """Return each sensor's intervals without messages, starting at ``last_at``. An interval is
    flagged ``silent`` if it exceeds ``limit_micros`` and ``ongoing`` if still open at ``now``.
    """
    monitored = (
        get_registered_sensor_ids(sensors)
        .join(states, "sensor_id", "left")
        .fillna({"last_at": start, "heard": False, "alerted": False})
    )
    active_spans = (
        arrivals.groupBy("sensor_id", floor_to(F.col("arrived"), limit_micros))
        .agg(F.min("arrived").alias("first_at"), F.max("arrived").alias("last_at"))
        .join(
            monitored.select("sensor_id", F.col("last_at").alias("known"), "heard"),
            "sensor_id",
        )
        .where((F.col("last_at") > F.col("known")) | ~F.col("heard"))
        .select("sensor_id", "first_at", "last_at")
        .withColumns({"heard": F.lit(True), "alerted": F.lit(False)})
    )
    next_arrival = F.lead("first_at").over(
        Window.partitionBy("sensor_id").orderBy("heard", "last_at")
    )
    return monitored.unionByName(active_spans, allowMissingColumns=True).withColumns(
        {
            "silent": F.coalesce(next_arrival, F.lit(now)) - F.col("last_at")
            > limit_micros,
            "ongoing": next_arrival.isNull(),
        }
    )


def _select_new_alerts(intervals: DataFrame, limit_micros: int) -> DataFrame:
    last_at = F.col("last_at")
    return intervals.where(F.col("silent") & ~F.col("alerted")).select(
        "sensor_id",
        F.when(F.col("heard"), micros_as_timestamp(last_at)).alias("last_heard_at"),
        micros_as_timestamp(last_at + limit_micros).alias("alert_at"),
    )


def _select_open_intervals(intervals: DataFrame) -> DataFrame:
    alerted = F.col("alerted") | F.col("silent")
    return intervals.where("ongoing").select(
        "sensor_id", "last_at", "heard", alerted.alias("alerted")
    )


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return an alert for each time a sensor left or re-entered its range."""
    return (
        Replay(spark, data_dir)
        .run(raise_range_alerts)
        .read(RANGE_ALERTS)
        .drop(BATCH_ID)
    )


def stream_live_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic plus one idle hour and return an alert for each silence over 30 minutes."""
    replay = Replay(spark, data_dir)
    registry = replay.exports.path("sensors")
    min_time, max_time = replay.exports.messages.agg(
        F.min("msg_time"), F.max("msg_time")
    ).first()
    # An empty replay wave must not advance the clock, and an empty export has no timestamps.
    for _ in replay.waves():
        raise_silence_alerts(
            replace(replay.feed, clock=lambda: min_time or datetime.min), registry
        )
    if max_time is not None:
        raise_silence_alerts(
            replace(replay.feed, clock=lambda: max_time + timedelta(hours=1)), registry
        )
    return replay.database.read(SILENCE_ALERTS).drop(BATCH_ID)
