"""Detects level shifts in a sensor's temperature, even within the normal range.

Two queries are chained, since Spark does not allow custom stateful operators after an aggregation.
The first aggregates messages to one row per sensor and finalized ten-minute slot. This reduces a
high-volume sensor's messages before the shuffle, and reorders out-of-order messages. The second
reads those rows and maintains the CUSUM state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import (
    HOUR,
    as_timestamp,
    epoch_second,
    session_timestamp_to_utc,
)
from frostline.model import REPORTING_INTERVAL_SECONDS
from frostline.sources.database import Table
from frostline.sources.scratch import get_shuffle_partitions
from frostline.streaming.clock import (
    EVENT_TIME,
    QueryChain,
    append_finalized_rows,
    with_broker_watermark,
    with_temperature_columns,
)
from frostline.streaming.cusum import Cusum
from frostline.streaming.feed import Feed
from frostline.streaming.replay import Replay

CLOSED_SLOTS = Table(
    "closed_temperature_slots",
    "Each sensor's greatest timely temperature per ten minutes, once no message can change it",
    "sensor_id STRING, slot_start TIMESTAMP_NTZ, temperature DOUBLE",
)
TEMPERATURE_SHIFTS = Table(
    "temperature_shifts",
    "Lasting changes in a sensor's temperature level",
    "sensor_id STRING, slot_start TIMESTAMP_NTZ, direction STRING, "
    "temperature DOUBLE, baseline DOUBLE, evidence DOUBLE",
)

_GROUPS_PER_TASK = 16


def detect_shifts(feed: Feed, test: Cusum = Cusum(), max_age: int = HOUR) -> QueryChain:
    """Appends each shift in a sensor's temperature level to ``temperature_shifts`` exactly once.

    A message is included if it is 0 to ``max_age`` seconds old when the broker stores it, so a
    shift is detected that long after the end of its slot.
    """
    watermark_delay = max_age + feed.max_disorder

    def aggregate_slots(messages: DataFrame) -> DataFrame:
        is_eligible = F.col("temperature").isNotNull() & F.col("age").between(
            0, max_age
        )
        measured_at = F.when(is_eligible, F.timestamp_seconds("second"))
        return (
            with_broker_watermark(
                with_temperature_columns(messages), measured_at, watermark_delay
            )
            .groupBy(
                "sensor_id",
                F.window(EVENT_TIME, f"{REPORTING_INTERVAL_SECONDS} seconds"),
            )
            .agg(F.max("temperature").alias("temperature"))
            .select(
                "sensor_id",
                session_timestamp_to_utc(F.col("window.start")).alias("slot_start"),
                "temperature",
            )
        )

    # An emitted slot implies that broker time is at least this far past the slot's start.
    finalization_delay = REPORTING_INTERVAL_SECONDS + watermark_delay

    def find_shifts(slots: DataFrame) -> DataFrame:
        num_groups = _GROUPS_PER_TASK * get_shuffle_partitions(feed.spark)
        num_groups = feed.as_first_run(TEMPERATURE_SHIFTS, "state_groups", num_groups)
        points = with_broker_watermark(
            slots, F.timestamp_seconds("second"), finalization_delay
        ).drop("msg_time")
        return test.detect(points, "sensor_id", int(num_groups)).select(
            "sensor_id",
            as_timestamp(F.col("second")).alias("slot_start"),
            "direction",
            F.col("value").alias("temperature"),
            "baseline",
            "evidence",
        )

    slots_checkpoint = feed.open_tables(CLOSED_SLOTS)
    shifts_checkpoint = feed.open_tables(TEMPERATURE_SHIFTS, upstream=[CLOSED_SLOTS])
    feed.require_unchanged(CLOSED_SLOTS, "max_age", max_age)
    slots_query = append_finalized_rows(
        feed, feed.messages(), aggregate_slots, CLOSED_SLOTS, slots_checkpoint
    )
    slot_start = epoch_second(F.col("slot_start"))
    slots = feed.spark.readStream.table(feed.database.qualified(CLOSED_SLOTS)).select(
        "sensor_id",
        slot_start.alias("second"),
        F.col("temperature").alias("value"),
        as_timestamp(slot_start + finalization_delay).alias("msg_time"),
    )
    shifts_query = append_finalized_rows(
        feed, slots, find_shifts, TEMPERATURE_SHIFTS, shifts_checkpoint
    )
    return QueryChain([slots_query, shifts_query])


def stream_temperature_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the topic and returns every sustained shift in a sensor's temperature."""
    return Replay(spark, data_dir).run_to_end(detect_shifts).read(TEMPERATURE_SHIFTS)
