"""Trace how warm-ups propagate between sensors in a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import as_timestamp
from frostline.model import REPORTING_INTERVAL_SECONDS, TEMPERATURE
from frostline.operators.chains import trace_chains
from frostline.operators.selection import (
    select_sensors_with_location,
    select_sensor_locations,
    select_temperatures,
)
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize


def find_warm_up_onsets(readings: DataFrame) -> DataFrame:
    """Return each ten-minute ``slot``, indexed from the Unix epoch, in which a sensor exceeds the
    upper temperature limit but did not in the previous slot."""
    slot = F.floor(F.col("second") / REPORTING_INTERVAL_SECONDS).alias("slot")
    above_limit = select_temperatures(
        readings.filter(F.col("value") > TEMPERATURE.high)
    )
    above_limit = materialize(
        above_limit.select("sensor_id", slot).distinct(), "warm-slots"
    )
    return above_limit.subtract(above_limit.withColumn("slot", F.col("slot") + 1))


def trace_warm_ups(
    readings: DataFrame, sensors: DataFrame, max_gap_slots: int = 3
) -> DataFrame:
    """Return the origin and hop count of every warm-up onset with a known location.

    An onset links to any onset of another sensor in the same location up to ``max_gap_slots``
    later. The origin is the earliest onset from which the current one is reachable, and points to
    the likely cause, such as an open door. An origin references itself, with zero hops.
    """
    onsets = find_warm_up_onsets(readings).join(
        select_sensor_locations(select_sensors_with_location(sensors)), "sensor_id"
    )
    return trace_chains(
        onsets, ["location"], "slot", "sensor_id", max_gap_slots
    ).select(
        "location",
        "sensor_id",
        as_timestamp(F.col("slot") * REPORTING_INTERVAL_SECONDS).alias("onset_at"),
        F.col("origin_source").alias("origin_sensor_id"),
        as_timestamp(F.col("origin_step") * REPORTING_INTERVAL_SECONDS).alias(
            "origin_at"
        ),
        "hops",
    )


def warm_up_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the origin of each warm-up in a warehouse and the hop count to each affected sensor."""
    exports = Exports(spark, data_dir)
    return trace_warm_ups(exports.readings, exports.sensors)
