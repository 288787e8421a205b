"""Estimate expected readings from a sensor's median, daily seasonality and neighbouring sensors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.instants import DAY, HOUR, floor_to, parse_instant
from frostline.functions.values import is_finite
from frostline.model import READING_COLUMNS
from frostline.operators.joins import join_lookup
from frostline.operators.selection import (
    select_sensors_with_location,
    select_measurements,
    select_timestamped_readings,
    with_hour,
)
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize

# Lower bound on the error scale. Values have two decimals, so anything smaller is not meaningful.
MIN_SCATTER = 0.05
# Ratio of the median absolute deviation (MAD) to the standard deviation for normal data.
_MEDIAN_TO_DEVIATION = 0.6745
_SKETCH_ACCURACY = 1_000


def compute_hourly_baselines(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the observed ``level`` and ``expected`` value per ``sensor_id``, ``unit`` and
    ``hour``, along with the within-hour standard deviation (``wobble``), the comparison ``site``,
    and the site's typical ``trend`` per second at that time of day.

    The expected value is the sensor's median plus the site deviation: a weighted average of the
    neighbours' deviation in that hour and the seasonal deviation for that time of day, which has
    the weight of one sensor. The site is the sensor's first location by name, or the sensor
    itself if it has no location.
    """
    hourly_deviations = materialize(
        _compute_hourly_deviations(readings, sensors), "sensor-hours"
    )
    join_keys = ["site", "unit", "hour"]
    site_deviations = materialize(
        _compute_site_deviations(hourly_deviations), "site-swings"
    )
    expected = (F.col("usual") + F.col("site_swing")).alias("expected")
    return join_lookup(hourly_deviations, site_deviations, join_keys).select(
        "sensor_id", *join_keys, "level", "wobble", "trend", expected
    )


def _compute_hourly_deviations(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the ``level`` per sensor, unit and hour, and its deviation (``swing``) from the
    sensor's median level (``usual``)."""
    count, total = F.count("*"), F.sum("value")
    # Drop the min and max so that a single spike does not skew the hourly mean.
    trimmed_mean = F.when(
        count > 2, (total - F.min("value") - F.max("value")) / (count - 2)
    )
    primary_locations = (
        select_sensors_with_location(sensors)
        .groupBy("sensor_id")
        .agg(F.min("location").alias("location"))
    )
    fallback_site_key = F.when(F.col("location").isNull(), F.col("sensor_id")).alias(
        "alone"
    )
    return (
        with_hour(
            select_timestamped_readings(
                select_measurements(readings).filter(F.col("unit").isNotNull())
            )
        )
        .groupBy("sensor_id", "unit", "hour")
        .agg(
            F.coalesce(trimmed_mean, total / count).alias("level"),
            F.stddev("value").alias("wobble"),
        )
        .join(primary_locations, "sensor_id", "left")
        .withColumn("site", F.struct("location", fallback_site_key))
        .withColumn(
            "usual", F.median("level").over(Window.partitionBy("sensor_id", "unit"))
        )
        .withColumn("swing", F.col("level") - F.col("usual"))
        .drop("location")
    )


def _compute_site_deviations(hourly_deviations: DataFrame) -> DataFrame:
    """Compute the expected deviation (``site_swing``) and ``trend`` per site, unit and hour."""
    seasonal = F.col("cycle")
    hour_of_day_window = Window.partitionBy("site", "unit", F.pmod("hour", F.lit(DAY)))
    site_window = Window.partitionBy("site", "unit").orderBy("hour")
    backward_slope = seasonal - F.max(seasonal).over(
        site_window.rangeBetween(-HOUR, -HOUR)
    )
    forward_slope = (
        F.max(seasonal).over(site_window.rangeBetween(HOUR, HOUR)) - seasonal
    )
    # Use the smaller slope (minmod) so that a step change does not distort adjacent hours.
    slope = F.signum(backward_slope) * F.least(
        F.abs(backward_slope), F.abs(forward_slope)
    )
    # With fewer than three sensors, the median may come from a faulty one.
    neighbour_weight = F.when(
        F.col("reporting") >= 3, F.col("reporting") - 1
    ).otherwise(0)
    return (
        hourly_deviations.groupBy("site", "unit", "hour")
        # Use the median for all neighbours so that one faulty sensor cannot skew other baselines.
        .agg(
            _approx_median(F.col("swing")).alias("shared"),
            F.count("*").alias("reporting"),
        )
        .repartition("site", "unit")
        .withColumn("cycle", F.median("shared").over(hour_of_day_window))
        .select(
            "site",
            "unit",
            "hour",
            (
                (neighbour_weight * F.col("shared") + seasonal) / (neighbour_weight + 1)
            ).alias("site_swing"),
            F.when(backward_slope * forward_slope > 0, slope / HOUR)
            .otherwise(0.0)
            .alias("trend"),
        )
    )


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, _SKETCH_ACCURACY)


def with_anomaly_score(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add an ``expected`` value and an ``anomaly_score`` to each reading. The score is the
    absolute residual divided by the site's typical error; scores above 6 warrant investigation.

    A site-wide change, such as an open door warming every sensor, therefore scores lower than a
    change in one sensor. The score is null if the reading lacks a sensor, a unit, a valid
    timestamp or a finite value.
    """
    baselines = materialize(compute_hourly_baselines(readings, sensors), "baselines")
    median_abs_error = _approx_median(F.abs(F.col("level") - F.col("expected")))
    within_hour_stddev = F.coalesce(_approx_median(F.col("wobble")), F.lit(0.0))
    error_scale = F.greatest(
        F.hypot(median_abs_error / _MEDIAN_TO_DEVIATION, within_hour_stddev),
        F.lit(MIN_SCATTER),
    )
    site_error_scales = materialize(
        baselines.groupBy("site", "unit").agg(error_scale.alias("scatter")), "scatters"
    )
    join_keys = ["sensor_id", "unit", "hour"]
    lookup = materialize(
        join_lookup(baselines, site_error_scales, ["site", "unit"]).select(
            *join_keys, "expected", "trend", "scatter"
        ),
        "expectations",
    )
    value = F.col("value")
    epoch_seconds = F.col("second")
    readings_with_hour = readings.withColumn(
        "second", parse_instant(F.col("timestamp"))
    ).withColumn("hour", floor_to(epoch_seconds, HOUR))
    expected = F.col("expected") + F.col("trend") * (
        epoch_seconds - F.col("hour") - HOUR / 2
    )
    score = F.when(is_finite(value), F.abs(value - expected) / F.col("scatter"))
    return join_lookup(readings_with_hour, lookup, join_keys, "left").select(
        *READING_COLUMNS, expected.alias("expected"), score.alias("anomaly_score")
    )


def score_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each reading is given its sensor, time of day and neighbours."""
    exports = Exports(spark, data_dir)
    return with_anomaly_score(exports.readings, exports.sensors)
