"""Computes each warehouse's hourly rate of temperature change into an append-only table.

One query chains three aggregations: by sensor and slot, by location and slot, and by location and
hour. Each emits a window and evicts its state once the watermark passes it. The registry is joined
after the first aggregation, when even a high-volume sensor has only one row per slot.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.instants import HOUR, session_timestamp_to_utc
from frostline.model import REPORTING_INTERVAL_SECONDS
from frostline.operators.selection import (
    select_sensors_with_location,
    select_sensor_locations,
)
from frostline.sources.database import Table
from frostline.streaming.clock import (
    EVENT_TIME,
    append_finalized_rows,
    broker_time,
    with_broker_watermark,
    with_temperature_columns,
)
from frostline.streaming.feed import Feed, Registry
from frostline.streaming.replay import Replay

WARMING_RATES = Table(
    "warming_rates",
    "Degrees per hour by which each location warmed, and how many messages came too late for that",
    "location STRING, hour_start TIMESTAMP_NTZ, timely_count BIGINT, late_count BIGINT, "
    "slot_count BIGINT, rate_per_hour DOUBLE",
)

_COUNT_COLUMNS = ("timely_count", "late_count")


def publish_warming_rates(
    feed: Feed, sensors: Registry, max_age: int = HOUR
) -> StreamingQuery:
    """Appends finalized hourly rows for each named location to ``warming_rates``.

    The rate is the least-squares slope of the hour's ten-minute means, or null with fewer than
    two. A reading that is over ``max_age`` seconds old when the broker stores it only adds to
    ``late_count`` for its arrival hour. Future-dated readings are ignored. The registry is read
    once per run.
    """
    is_late = F.col("age") > max_age
    effective_time = F.when(is_late, broker_time()).otherwise(
        F.timestamp_seconds("second")
    )
    event_time = F.when(
        F.col("temperature").isNotNull() & (F.col("age") >= 0), effective_time
    )
    hour_fraction = F.pmod(F.unix_seconds("window.start"), F.lit(HOUR)) / HOUR

    def compute_hourly_rates(
        sensor_locations: DataFrame, messages: DataFrame
    ) -> DataFrame:
        return (
            with_broker_watermark(
                with_temperature_columns(messages),
                event_time,
                max_age + feed.max_disorder,
            )
            .groupBy(
                "sensor_id",
                F.window(EVENT_TIME, f"{REPORTING_INTERVAL_SECONDS} seconds"),
            )
            .agg(
                F.count_if(~is_late).alias("timely_count"),
                F.count_if(is_late).alias("late_count"),
                F.sum(F.when(~is_late, F.col("temperature"))).alias("total"),
            )
            .join(sensor_locations, "sensor_id")
            .groupBy("location", "window")
            .agg(*(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "total")))
            .withColumns(
                {
                    "mean": F.try_divide("total", "timely_count"),
                    "hours_in": hour_fraction,
                }
            )
            .groupBy("location", F.window("window", "1 hour"))
            .agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                F.count("mean").alias("slot_count"),
                F.regr_slope("mean", "hours_in").alias("rate_per_hour"),
            )
            .withColumn("hour_start", session_timestamp_to_utc(F.col("window.start")))
            .select(
                "location", "hour_start", *_COUNT_COLUMNS, "slot_count", "rate_per_hour"
            )
        )

    checkpoint = feed.open_tables(WARMING_RATES)
    feed.require_unchanged(WARMING_RATES, "max_age", max_age)
    with feed.static(
        select_sensor_locations(select_sensors_with_location(feed.registry(sensors)))
    ) as sensor_locations:
        transform = partial(compute_hourly_rates, sensor_locations)
        return append_finalized_rows(
            feed, feed.messages(), transform, WARMING_RATES, checkpoint
        )


def stream_warming_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the topic and returns the rate of temperature change per location and hour."""
    replay = Replay(spark, data_dir)
    database = replay.run_to_end(publish_warming_rates, replay.exports.path("sensors"))
    return database.read(WARMING_RATES)
