"""Estimate each temperature sensor's bias and drift relative to the others in its warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import DAY, HOUR
from frostline.functions.values import is_finite
from frostline.learning.hourly import (
    aggregate_sensor_hours,
    build_overlapping_series,
    with_block,
)
from frostline.learning.kernels import solve_block
from frostline.operators.joins import join_lookup
from frostline.operators.quantiles import exact_median
from frostline.operators.selection import (
    select_sensors_with_location,
    select_sensor_locations,
)
from frostline.sources.database import Database, Table
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize

SENSORS_PER_BLOCK = 1_000
BIAS_TOLERANCE = 1e-3

_SENSOR_KEYS = ["location", "sensor_id"]
# Locations with larger sums are rescaled so that squaring cannot overflow.
_MAX_SUM = 1e9
# Above this scale factor a double cannot represent a bias within the tolerance, so it is relaxed.
_MAX_EXACT_UNIT = 1e5
_MAX_STEPS = 1_000
_SOLVER_STATE = Table(
    "solver_state", "The vectors of the current step, one row per sensor"
)


def estimate_drift(
    readings: DataFrame, sensors: DataFrame, min_sensors: int = 3, min_hours: int = 12
) -> DataFrame:
    """Compute each sensor's mean deviation from its location's hourly median, and the trend of
    that deviation in degrees per day.

    An hour needs at least ``min_sensors`` reporting, since with only two there is no way to tell
    which is wrong. A sensor needs at least ``min_hours`` such hours to be included.
    """
    hourly_means = materialize(
        aggregate_sensor_hours(readings, F.avg("value")).join(
            select_sensor_locations(select_sensors_with_location(sensors)), "sensor_id"
        ),
        "sensor-hours",
    )
    medians = exact_median(hourly_means, ["location", "hour"], "value")
    valid_medians = materialize(
        medians.where(F.col("value_count") >= min_sensors), "hourly-medians"
    )
    deviation = F.col("value") - F.col("median")
    return (
        join_lookup(hourly_means, valid_medians, ["location", "hour"])
        .groupBy(*_SENSOR_KEYS)
        .agg(
            F.count("*").alias("hour_count"),
            F.avg(deviation).alias("mean_deviation"),
            (F.regr_slope(deviation, F.col("hour") / HOUR) * (DAY / HOUR)).alias(
                "drift_per_day"
            ),
        )
        .where(F.col("hour_count") >= min_hours)
    )


def estimate_biases(
    readings: DataFrame, sensors: DataFrame, block_size: int = SENSORS_PER_BLOCK
) -> DataFrame:
    """Fit each sensor's constant bias jointly with its location's true hourly temperature.

    Minimizes the squared error of the hourly means plus an L2 penalty on the biases. The penalty
    makes the solution unique: a location's biases sum to 0. Comparing raw means instead would
    confound a sensor's bias with the hours in which it happened to report.

    Uses the conjugate gradient method, preconditioned by an exact solve of each block of about
    ``block_size`` sensors; if every location is one block, it converges in one iteration. No
    eigenvalue of the system is below 1, so the residual norm bounds the error of every bias, and
    iteration continues until that norm is within ``BIAS_TOLERANCE``. The hourly series are
    materialized once, the solver vectors are columns of a table with one row per sensor, and only
    scalar sums are collected to the driver.
    """
    series = materialize(
        build_overlapping_series(readings, sensors, F.avg("value")), "hourly-series"
    )
    bias = F.col("bias")
    residual = F.col("residual")
    direction = F.col("direction")
    correction = F.col("correction")
    matvec = F.col("pull") + direction
    scratch_db = Database.scratch(readings.sparkSession)

    def checkpoint_state(state: DataFrame) -> DataFrame:
        scratch_db.replace(_SOLVER_STATE, state)
        return scratch_db.read(_SOLVER_STATE)

    def collect_sum(state: DataFrame, term: Column) -> float:
        return state.agg(F.sum(term)).first()[0] or 0.0

    deviation_sums = _with_summed_deviations(series, F.col("values"), "residual")
    deviation_sums = checkpoint_state(
        deviation_sums.select(*_SENSOR_KEYS, "hour_count", residual)
    )
    scale_factors = deviation_sums.groupBy("location").agg(
        F.greatest(F.max(F.abs(residual)) / _MAX_SUM, F.lit(1.0)).alias("unit")
    )
    scaled_residual = F.when(
        is_finite(F.col("unit")), residual / F.col("unit")
    ).otherwise(0.0)
    state = join_lookup(
        with_block(deviation_sums, block_size).drop("blocks"),
        scale_factors,
        ["location"],
    )
    state = checkpoint_state(
        state.withColumns(
            {"residual": scaled_residual, "bias": F.lit(0.0), "direction": F.lit(0.0)}
        )
    )

    unscaled_residual = residual * F.least("unit", F.lit(_MAX_EXACT_UNIT))
    previous_rho, iteration = float("inf"), 0
    while collect_sum(state, unscaled_residual * unscaled_residual) > BIAS_TOLERANCE**2:
        if (iteration := iteration + 1) > _MAX_STEPS:
            raise RuntimeError(f"the biases have not settled after {_MAX_STEPS} steps")
        blocks = state.join(
            series.select(*_SENSOR_KEYS, "hours", "company"), _SENSOR_KEYS
        )
        schema = state.withColumn("correction", residual).schema
        state = checkpoint_state(
            blocks.groupBy("location", "block").applyInPandas(solve_block, schema)
        )
        rho = collect_sum(state, residual * correction)
        state = state.withColumn(
            "direction", correction + rho / previous_rho * direction
        )
        state_with_hours = state.join(
            series.select(*_SENSOR_KEYS, "hours"), _SENSOR_KEYS
        )
        hourly_direction = F.array_repeat(direction, F.size("hours"))
        state = checkpoint_state(
            _with_summed_deviations(state_with_hours, hourly_direction, "pull").drop(
                "hours"
            )
        )
        step_size = rho / collect_sum(state, direction * matvec)
        state = state.withColumns(
            {
                "bias": bias + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).drop("correction", "pull")
        previous_rho = rho
    return state.select(
        *_SENSOR_KEYS, "hour_count", (bias * F.col("unit")).alias("bias")
    )


def _with_summed_deviations(
    series: DataFrame, values: Column, output_col: str
) -> DataFrame:
    """Add each sensor's deviation from its location's hourly mean, summed over its ``hours``."""
    hour_value_pairs = F.inline(F.arrays_zip("hours", values.alias("values"))).alias(
        "hour", "value"
    )
    sensor_hours = series.select(*_SENSOR_KEYS, hour_value_pairs)
    location_means = sensor_hours.groupBy("location", "hour").agg(
        F.avg("value").alias("level")
    )
    deviation_sums = (
        sensor_hours.join(location_means, ["location", "hour"])
        .groupBy(*_SENSOR_KEYS)
        .agg(F.sum(F.col("value") - F.col("level")).alias(output_col))
    )
    return series.join(deviation_sums, _SENSOR_KEYS, "left").withColumn(
        output_col, F.coalesce(output_col, F.lit(0.0))
    )


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far and how fast each temperature sensor drifts from others in its warehouse."""
    exports = Exports(spark, data_dir)
    return estimate_drift(exports.readings, exports.sensors)


def calibrate_sensor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each temperature sensor's constant bias, allowing for different reporting times."""
    exports = Exports(spark, data_dir)
    return estimate_biases(exports.readings, exports.sensors)
