"""Approximate aggregations that use fixed-size sketches to trade exactness for one cheap pass."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.instants import as_day, parse_instant
from frostline.model import TEMPERATURE
from frostline.operators.joins import join_lookup
from frostline.operators.ordered import running_frame
from frostline.operators.selection import select_measurements, select_sensor_locations
from frostline.sources.database import Database, Table
from frostline.sources.exports import Exports

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
# 2**14 registers take 8 kB and give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
HEAVY_HITTER_FRACTION = 0.005

DAILY_SKETCHES = Table(
    "daily_id_sketches",
    "Per UTC day, the row count and HyperLogLog sketches of both ids",
)


def estimate_temperature_percentiles(
    readings: DataFrame,
    sensors: DataFrame,
    percentiles: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Estimate temperature percentiles per location, which are robust to a single outlier."""
    estimates = F.percentile_approx(
        "value", list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return (
        join_lookup(
            select_measurements(readings, TEMPERATURE),
            select_sensor_locations(sensors),
            ["sensor_id"],
        )
        .groupBy("location")
        .agg(F.count("*").alias("reading_count"), estimates.alias("estimates"))
        .select(
            "location",
            "reading_count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(percentiles)
            ),
        )
    )


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of reading and sensor IDs per UTC day."""

    def build_sketch(col_name: str) -> Column:
        # Hash first because the sketch would otherwise ignore empty strings.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_agg(hashed, HLL_LOG_REGISTERS)

    return (
        readings.groupBy(as_day(parse_instant(F.col("timestamp"))).alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            build_sketch("reading_id").alias("reading_ids"),
            build_sketch("sensor_id").alias("sensor_ids"),
        )
        .filter(F.col("day").isNotNull())
    )


def estimate_distinct_counts_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct reading and sensor counts from the daily sketches.

    The running union reads one small row per calendar day, regardless of the number of sensors.
    """

    def cumulative_union(col_name: str) -> Column:
        return F.hll_union_agg(col_name).over(running_frame(Window.orderBy("day")))

    return sketches.select(
        "day",
        "row_count",
        F.hll_sketch_estimate("reading_ids").alias("distinct_readings"),
        F.hll_sketch_estimate("sensor_ids").alias("distinct_sensors"),
        F.hll_sketch_estimate(cumulative_union("reading_ids")).alias(
            "readings_to_date"
        ),
        F.hll_sketch_estimate(cumulative_union("sensor_ids")).alias("sensors_to_date"),
    )


def estimate_distinct_counts_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row of estimated distinct reading and sensor counts for an inclusive date range."""
    return sketches.filter(F.col("day").between(first_day, last_day)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("reading_ids")).alias(
            "distinct_readings"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sensor_ids")).alias("distinct_sensors"),
    )


def find_heavy_hitter_sensors(
    readings: DataFrame, fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return every sensor with at least ``fraction`` of the rows, and none below half of that.

    A frequent-items sketch with ``m`` counters has a count error of at most ``3.5 / m`` of all
    rows. It is sized for an error of ``fraction / 4``, with the threshold at ``0.75 * fraction``.
    Each task shuffles only its sketch rather than a count for every sensor.
    """
    num_counters = math.ceil(16 / fraction)
    top_k = F.call_function(
        "approx_top_k", "sensor_id", F.lit(math.ceil(2 / fraction)), F.lit(num_counters)
    )
    return (
        readings.filter(F.col("sensor_id").isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("sensor_id", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * fraction * 0.75)
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th, 95th and 99th temperature percentiles for each location."""
    exports = Exports(spark, data_dir)
    return estimate_temperature_percentiles(exports.readings, exports.sensors)


def approx_daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate daily and cumulative distinct readings and sensors."""
    database = Database.scratch(spark)
    database.replace(
        DAILY_SKETCHES, build_daily_sketches(Exports(spark, data_dir).readings)
    )
    return estimate_distinct_counts_by_day(database.read(DAILY_SKETCHES))


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter sensors in the readings table, with approximate row counts."""
    return find_heavy_hitter_sensors(Exports(spark, data_dir).readings)
