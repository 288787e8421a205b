"""Resample temperatures to hourly series for comparing sensors within a location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.operators.joins import join_lookup
from frostline.operators.selection import (
    select_sensors_with_location,
    select_sensor_locations,
    select_temperatures,
    with_hour,
)
from frostline.sources.scratch import materialize


def aggregate_sensor_hours(readings: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate temperatures into ``value`` by ``sensor_id`` and UTC ``hour``."""
    by_hour = with_hour(select_temperatures(readings)).groupBy("sensor_id", "hour")
    return by_hour.agg(agg_expr.alias("value"))


def build_overlapping_series(
    readings: DataFrame, sensors: DataFrame, agg_expr: Column
) -> DataFrame:
    """Build one hourly series row per named location and temperature sensor with readings.

    The parallel arrays ``hours``, ``values`` and ``company`` cover the hours shared with other
    sensors at the location; ``company`` is the number of sensors reporting in each hour. Hours
    with no overlap (e.g. due to clock skew) allow no comparison, so they are excluded from the
    arrays but still included in ``hour_count``.
    """
    sensor_hours = materialize(
        aggregate_sensor_hours(readings, agg_expr).join(
            select_sensor_locations(select_sensors_with_location(sensors)), "sensor_id"
        ),
        "sensor-hours",
    )
    sensor_counts = sensor_hours.groupBy("location", "hour").agg(
        F.count("*").alias("company")
    )
    overlapping_entry = F.when(
        F.col("company") > 1, F.struct("hour", "value", "company")
    )
    return (
        join_lookup(sensor_hours, sensor_counts, ["location", "hour"])
        .groupBy("location", "sensor_id")
        .agg(
            F.count("*").alias("hour_count"),
            F.sort_array(F.collect_list(overlapping_entry)).alias("series"),
        )
        .select(
            "location",
            "sensor_id",
            "hour_count",
            F.col("series.hour").alias("hours"),
            F.col("series.value").alias("values"),
            F.col("series.company").alias("company"),
        )
    )


def with_block(series: DataFrame, block_size: int) -> DataFrame:
    """Hash each location's sensors into blocks of about ``block_size``, adding the location's
    block count (``blocks``) and the row's block index (``block``)."""
    block_counts = series.groupBy("location").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block = F.pmod(F.xxhash64("sensor_id"), "blocks")
    return join_lookup(series, block_counts, ["location"]).withColumn("block", block)
