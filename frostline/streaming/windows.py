"""Incrementally maintained temperature aggregates per location and time window.

Each batch is pre-aggregated per sensor before the registry join, then merged into the affected day
partitions of the table. Unlike a watermark, which would drop late messages, this makes the result
independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.instants import (
    HOUR,
    MICROS,
    MINUTE,
    as_day,
    as_timestamp,
    epoch_micros,
    floor_to,
)
from frostline.functions.values import is_finite
from frostline.model import READING_SCHEMA, TEMPERATURE
from frostline.operators.selection import (
    decode_messages,
    select_sensor_locations,
    select_temperatures,
    with_hour,
    with_epoch_second,
)
from frostline.streaming.feed import BATCH_ID, Feed, Registry
from frostline.streaming.replay import Replay
from frostline.streaming.sinks import append_batch, batched_table, merge_by_day, reused

WINDOW_SECONDS = HOUR
SLIDE_SECONDS = 10 * MINUTE
TIMELY_SECONDS = HOUR

HOURLY_TEMPERATURE = batched_table(
    "hourly_temperature",
    "Temperature statistics per location and UTC clock hour",
    "location STRING, hour_start TIMESTAMP_NTZ, reading_count BIGINT, min_temperature DOUBLE, "
    "mean_temperature DOUBLE, max_temperature DOUBLE, day DATE",
    "day",
)
SLIDING_MAXIMUM = batched_table(
    "sliding_max_temperature",
    "Maximum of the timely temperature readings per location and sliding hour",
    "location STRING, window_start TIMESTAMP_NTZ, reading_count BIGINT, max_temperature DOUBLE, "
    "day DATE",
    "day",
)
UNTIMELY_READINGS = batched_table(
    "untimely_readings",
    "Temperature readings that reached the topic too long after, or before, their timestamp",
    f"msg_partition BIGINT, msg_offset BIGINT, msg_time TIMESTAMP_NTZ, {READING_SCHEMA}",
    BATCH_ID,
)


def _merge_hourly_aggregates(partials: DataFrame) -> DataFrame:
    count = F.col("reading_count")
    return partials.groupBy("location", "hour_start", "day").agg(
        F.sum(count).alias("reading_count"),
        F.min("min_temperature").alias("min_temperature"),
        (F.sum(F.col("mean_temperature") * count) / F.sum(count)).alias(
            "mean_temperature"
        ),
        F.max("max_temperature").alias("max_temperature"),
    )


def track_hourly_temperature(feed: Feed, sensors: Registry) -> StreamingQuery:
    """Maintains temperature statistics per location and hour, including all late messages."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        per_sensor = (
            batch.groupBy("sensor_id", "hour")
            .agg(
                F.count("*").alias("reading_count"),
                F.min("value").alias("min_temperature"),
                F.avg("value").alias("mean_temperature"),
                F.max("value").alias("max_temperature"),
            )
            .withColumns(
                {
                    "hour_start": as_timestamp(F.col("hour")),
                    "day": as_day(F.col("hour")),
                }
            )
        )
        partials = _merge_hourly_aggregates(
            per_sensor.join(
                select_sensor_locations(feed.registry(sensors)), "sensor_id"
            )
        )
        merge_by_day(
            feed.database,
            HOURLY_TEMPERATURE,
            batch_id,
            partials,
            _merge_hourly_aggregates,
        )

    readings = with_hour(select_temperatures(decode_messages(feed.messages()))).select(
        "sensor_id", "hour", "value"
    )
    return feed.for_each_batch(
        readings, feed.open_tables(HOURLY_TEMPERATURE), process_batch
    )


def _merge_window_aggregates(partials: DataFrame) -> DataFrame:
    return partials.groupBy("location", "window_start", "day").agg(
        F.sum("reading_count").alias("reading_count"),
        F.max("max_temperature").alias("max_temperature"),
    )


def _compute_window_partials(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Computes the count and maximum per location and window. Pre-aggregates per slide interval,
    so that only the aggregates, not the raw readings, are exploded into overlapping windows.
    """
    slot, start = F.col("slot"), F.col("start")
    window_starts = F.sequence(
        slot - WINDOW_SECONDS + SLIDE_SECONDS, slot, F.lit(SLIDE_SECONDS)
    )
    per_slot = (
        readings.groupBy(
            "sensor_id", floor_to(F.col("second"), SLIDE_SECONDS).alias("slot")
        )
        .agg(
            F.count("*").alias("reading_count"), F.max("value").alias("max_temperature")
        )
        .join(select_sensor_locations(sensors), "sensor_id")
    )
    return _merge_window_aggregates(
        per_slot.withColumn("start", F.explode(window_starts)).withColumns(
            {"window_start": as_timestamp(start), "day": as_day(start)}
        )
    )


def track_sliding_maximum(feed: Feed, sensors: Registry) -> StreamingQuery:
    """Maintains each location's maximum over a one-hour sliding window, from timely messages only.

    A message is timely if it was stored within an hour of its timestamp. Other messages would
    change windows that users have already acted on, so they are routed to ``untimely_readings``.
    """
    delay_micros = epoch_micros(F.col("msg_time")) - F.col("second") * MICROS
    is_timely = F.abs(delay_micros) <= TIMELY_SECONDS * MICROS

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with reused(batch):
            append_batch(
                feed.database, UNTIMELY_READINGS, batch_id, batch.filter(~is_timely)
            )
            partials = _compute_window_partials(
                batch.filter(is_timely), feed.registry(sensors)
            )
            merge_by_day(
                feed.database,
                SLIDING_MAXIMUM,
                batch_id,
                partials,
                _merge_window_aggregates,
            )

    is_temperature = (F.col("unit") == TEMPERATURE.unit) & is_finite(F.col("value"))
    readings = with_epoch_second(
        decode_messages(feed.messages()).filter(is_temperature)
    )
    checkpoint = feed.open_tables(SLIDING_MAXIMUM, UNTIMELY_READINGS)
    return feed.for_each_batch(readings, checkpoint, process_batch)


def stream_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the topic and returns hourly temperature statistics per location."""
    replay = Replay(spark, data_dir)
    database = replay.run(track_hourly_temperature, replay.exports.path("sensors"))
    return database.read(HOURLY_TEMPERATURE).drop(BATCH_ID, "day")


def stream_sliding_maximum_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the topic and returns each location's maximum over a one-hour sliding window."""
    replay = Replay(spark, data_dir)
    database = replay.run(track_sliding_maximum, replay.exports.path("sensors"))
    return database.read(SLIDING_MAXIMUM).drop(BATCH_ID, "day")
