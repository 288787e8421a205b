"""Detection of abnormal episodes: temperature excursions, stuck sensors and location incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import DAY, HOUR, as_timestamp, floor_to
from frostline.functions.values import ABOVE, NORMAL, range_state
from frostline.model import MAX_SILENCE_SECONDS, TEMPERATURE
from frostline.operators.ordered import find_runs, with_session_start
from frostline.operators.selection import (
    select_sensors_with_location,
    select_measurements,
    select_sensor_locations,
    deduplicate_per_second,
    select_temperatures,
    select_timestamped_readings,
)
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize


def find_excursions(readings: DataFrame) -> DataFrame:
    """Find each sensor's runs of consecutive points above, or below, the normal temperature range.

    ``ended_at`` is the time of the first point after the run, or null if the run is ongoing.
    ``extreme`` is the value furthest out of range. A reporting gap does not end a run, because it
    is no evidence that the temperature recovered.
    """
    runs = find_runs(
        deduplicate_per_second(select_temperatures(readings)),
        keys=["sensor_id"],
        at="second",
        bucket=floor_to(F.col("second"), DAY),
        state=range_state(F.col("value")),
        value=F.col("value"),
        keep=F.col("state") != NORMAL,
    )
    extreme = F.when(F.col("state") == ABOVE, F.col("greatest")).otherwise(
        F.col("least")
    )
    return runs.select(
        "sensor_id",
        as_timestamp(F.col("first_at")).alias("started_at"),
        as_timestamp(F.col("last_at")).alias("last_at"),
        as_timestamp(F.col("next_at")).alias("ended_at"),
        F.col("state").alias("direction"),
        F.col("row_count").alias("point_count"),
        extreme.alias("extreme"),
    )


def stuck_runs(
    readings: DataFrame, min_points: int = 6, min_seconds: int = HOUR
) -> DataFrame:
    """Find constant-value runs, in any unit, that are long enough to indicate a stuck sensor."""
    runs = find_runs(
        deduplicate_per_second(
            select_timestamped_readings(select_measurements(readings))
        ),
        keys=["sensor_id"],
        at="second",
        bucket=floor_to(F.col("second"), DAY),
        state=F.col("value"),
        keep=(F.col("row_count") >= min_points)
        & (F.col("last_at") - F.col("first_at") >= min_seconds),
    )
    return runs.select(
        "sensor_id",
        as_timestamp(F.col("first_at")).alias("started_at"),
        as_timestamp(F.col("last_at")).alias("last_at"),
        F.col("row_count").alias("point_count"),
        F.col("state").alias("stuck_value"),
    )


def sessionize_incidents(
    readings: DataFrame, sensors: DataFrame, session_gap: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Sessionize above-range temperatures into incidents per named location, across its sensors.

    An incident continues while these readings are at most ``session_gap`` seconds apart, so an
    event such as an open door is reported once rather than once per sensor.
    """
    per_sensor = (
        select_temperatures(readings)
        .filter(F.col("value") > TEMPERATURE.high)
        .groupBy("sensor_id", floor_to(F.col("second"), session_gap).alias("slot"))
        .agg(
            F.min("second").alias("first_at"),
            F.max("second").alias("last_at"),
            F.max("value").alias("peak"),
        )
        .join(
            select_sensor_locations(select_sensors_with_location(sensors)), "sensor_id"
        )
    )
    per_sensor = materialize(per_sensor, "warm-slots")
    location_slots = per_sensor.groupBy("location", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    session_starts = with_session_start(location_slots, ["location"], session_gap).drop(
        "first_at", "last_at"
    )
    return (
        per_sensor.join(session_starts, ["location", "slot"])
        .groupBy("location", as_timestamp(F.col("session_start")).alias("started_at"))
        .agg(
            as_timestamp(F.max("last_at")).alias("last_at"),
            F.count_distinct("sensor_id").alias("sensor_count"),
            F.max("peak").alias("max_temperature"),
        )
    )


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every episode in which a sensor stayed outside the normal temperature range."""
    return find_excursions(Exports(spark, data_dir).readings)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intervals of an hour or more in which a sensor was stuck on one value."""
    return stuck_runs(Exports(spark, data_dir).readings)


def location_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse's above-range temperature readings, grouped into incidents."""
    exports = Exports(spark, data_dir)
    return sessionize_incidents(exports.readings, exports.sensors)
