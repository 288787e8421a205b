"""Failure curve matching and periodicity detection on each sensor's temperature series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.instants import DAY, HOUR, as_timestamp, floor_to
from frostline.model import REPORTING_INTERVAL_SECONDS
from frostline.operators.joins import join_lookup
from frostline.operators.periodogram import (
    compute_periodogram,
    compute_harmonic_moments,
)
from frostline.operators.selection import (
    deduplicate_per_second,
    select_temperatures,
    with_hour,
)
from frostline.operators.warping import (
    TIE_TOLERANCE,
    Pattern,
    find_nearest_subsequences,
)
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize

# Degrees above baseline, at ten-minute intervals, during a cooler failure and restart.
COOLER_FAILURE_CURVE = (0, 1, 2, 4, 6, 8, 9, 9, 7, 4, 2, 0)


def match_curve(
    readings: DataFrame, curve: Sequence[float], max_shift: int, matches: int
) -> DataFrame:
    """Find the ``matches`` sensors closest to ``curve``, with each match's start time and distance.

    The curve has one value per ten-minute slot and is compared with each sensor's maximum
    temperature per slot. Matching ignores constant offsets and allows time warping of up to
    ``max_shift`` slots in either direction.
    """
    step = REPORTING_INTERVAL_SECONDS
    slots = deduplicate_per_second(
        select_temperatures(readings).withColumn(
            "second", floor_to(F.col("second"), step)
        )
    )
    pattern = Pattern(curve, max_shift)
    best_matches = find_nearest_subsequences(
        slots, ["sensor_id"], "second", step, pattern, matches
    )
    started_at = as_timestamp(F.col("second")).alias("started_at")
    return best_matches.select("rank_no", "sensor_id", started_at, "distance")


def detect_cycles(
    readings: DataFrame, period_hours: Sequence[int] = range(2, 37), min_hours: int = 24
) -> DataFrame:
    """Compute the fraction of each sensor's temperature variance explained by each period.

    ``strongest`` flags each sensor's dominant period, with ties going to the shortest. Sensors with
    a constant value, or with readings in fewer than ``min_hours`` clock hours, are excluded.
    """
    series = materialize(
        deduplicate_per_second(select_temperatures(readings)), "points"
    )
    is_eligible = (F.count_distinct("hour") >= min_hours) & (
        F.min("value") < F.max("value")
    )
    eligibility = (
        with_hour(series).groupBy("sensor_id").agg(is_eligible.alias("is_telling"))
    )
    eligible_sensors = materialize(
        eligibility.filter("is_telling").select("sensor_id"), "sensors"
    )
    series = join_lookup(series, eligible_sensors, ["sensor_id"], "left_semi")
    periods = [hours * HOUR for hours in period_hours]
    day = floor_to(F.col("second"), DAY)
    moments = compute_harmonic_moments(
        series, ["sensor_id"], "second", periods, part=day
    )
    sensor_window = Window.partitionBy("sensor_id")
    power = F.col("power")
    return (
        compute_periodogram(moments, ["sensor_id"])
        .withColumn(
            "leading",
            F.when(
                power >= F.max(power).over(sensor_window) - TIE_TOLERANCE,
                F.col("period"),
            ),
        )
        .select(
            "sensor_id",
            (F.col("period") / HOUR).cast("int").alias("period_hours"),
            "point_count",
            power,
            (F.col("period") == F.min("leading").over(sensor_window)).alias(
                "strongest"
            ),
        )
    )


def match_failure_curve(
    spark: SparkSession,
    data_dir: str,
    curve: Sequence[float] = COOLER_FAILURE_CURVE,
    max_shift: int = 2,
    matches: int = 100,
) -> DataFrame:
    """Report the sensors whose temperature best matched a curve, such as a cooler failure."""
    return match_curve(Exports(spark, data_dir).readings, curve, max_shift, matches)


def temperature_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the strength of each sensor's temperature cycles for periods of 2 to 36 hours."""
    return detect_cycles(Exports(spark, data_dir).readings)
