"""Forecast each warehouse's temperature six hours ahead.

One linear model per lead time, shared by all locations, predicts the change from the last hour.
The features measure that hour's deviation from recent rolling medians and from the seasonal
baseline at the target time of day, so the model captures both daily seasonality and the rate of
mean reversion after a disturbance such as an open door.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.instants import (
    DAY,
    HOUR,
    as_timestamp,
    datetime_to_epoch_seconds,
)
from frostline.operators.joins import join_lookup
from frostline.operators.quantiles import exact_median
from frostline.operators.selection import (
    select_sensors_with_location,
    select_sensor_locations,
    select_temperatures,
    with_hour,
)
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize

log = logging.getLogger(__name__)

# Default start time for the forecast job.
CUTOFF = datetime(2025, 3, 31, 18)
HORIZON_HOURS = 6

_FEATURES = ("to_last_3", "to_last_8", "to_last_24", "to_usual", "usual_change")
_SEASON_DAYS = 3
_REWEIGHTING_STEPS = 5
# Errors below this floor, in degrees, get equal weight. With little data, the ridge penalty
# shrinks the model towards a persistence forecast (repeating the last temperature).
_ERROR_FLOOR = 0.1
_RIDGE_PENALTY = 10.0
# Clip differences to this many degrees so that a corrupt value cannot overflow the sums.
_MAX_DIFFERENCE = 10_000.0


@dataclass(frozen=True)
class Forecast:
    """Forecast results, joined with the ``actual`` temperature where available."""

    compared: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The ``last_temperature`` and ``forecast`` for each location and ``hour_start``."""
        return self.compared.drop("actual")

    def held_out_error(self) -> Row:
        """Return the mean absolute error of the model and of the persistence baseline."""
        actual = F.col("actual")
        return self.compared.agg(
            F.count(actual).alias("hours"),
            F.avg(F.abs(F.col("forecast") - actual)).alias("model_error"),
            F.avg(F.abs(F.col("last_temperature") - actual)).alias("repeat_error"),
        ).first()


def compute_hourly_temperatures(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the median ``temperature`` for each named location and UTC ``hour``."""
    sensor_locations = select_sensor_locations(select_sensors_with_location(sensors))
    readings_with_location = join_lookup(
        with_hour(select_temperatures(readings)), sensor_locations, ["sensor_id"]
    )
    return exact_median(
        readings_with_location, ["location", "hour"], "value", "temperature"
    ).drop("value_count")


def forecast_temperatures(
    readings: DataFrame, sensors: DataFrame, cutoff: datetime
) -> Forecast:
    """Forecast six hours from ``cutoff``, which must be on the hour, for each location with data
    in the preceding hour. Readings at or after the cutoff are used only for evaluation.
    """
    cutoff_seconds = datetime_to_epoch_seconds(cutoff)
    if cutoff_seconds % HOUR:
        raise ValueError("the cutoff must be a full hour")
    hourly = materialize(
        compute_hourly_temperatures(readings, sensors), "hourly-temperatures"
    )
    examples = materialize(
        _build_examples(hourly.filter(F.col("hour") < cutoff_seconds)),
        "forecast-examples",
    )
    weights = _fit_lad_regression(examples.filter(F.col("change").isNotNull()))
    forecast = examples.filter(F.col("hour") == cutoff_seconds - HOUR).select(
        "location",
        (F.col("hour") + F.col("lead") * HOUR).alias("hour"),
        F.col("temperature").alias("last_temperature"),
        (F.col("temperature") + _predicted_change(weights)).alias("forecast"),
    )
    return Forecast(
        forecast.join(hourly, ["location", "hour"], "left").select(
            "location",
            as_timestamp(F.col("hour")).alias("hour_start"),
            "last_temperature",
            "forecast",
            F.col("temperature").alias("actual"),
        )
    )


def _build_examples(hourly: DataFrame) -> DataFrame:
    """Build the features and target ``change`` for each location, hour and ``lead`` time."""
    location_window = Window.partitionBy("location").orderBy("hour")
    current_temp = F.col("temperature")

    def temp_at_offset(seconds: int) -> Column:
        return F.max(current_temp).over(location_window.rangeBetween(seconds, seconds))

    def rolling_median(hours: int) -> Column:
        return F.percentile(current_temp, 0.5).over(
            location_window.rangeBetween(-(hours - 1) * HOUR, 0)
        )

    def seasonal_lags(lead: int) -> Column:
        return F.array(
            *(
                temp_at_offset(lead * HOUR - day * DAY)
                for day in range(1, _SEASON_DAYS + 1)
            )
        )

    def build_target(lead: int) -> Column:
        return F.struct(
            F.lit(lead).alias("lead"),
            temp_at_offset(lead * HOUR).alias("actual"),
            seasonal_lags(lead).alias("then"),
        )

    targets = map(build_target, range(1, HORIZON_HOURS + 1))
    target_baseline = _array_median(F.col("then"))
    current_baseline = _array_median(F.col("earlier_days"))
    return (
        hourly.withColumns(
            {
                **{
                    f"to_last_{hours}": rolling_median(hours) - current_temp
                    for hours in (3, 8, 24)
                },
                "earlier_days": seasonal_lags(0),
                "targets": F.array(*targets),
            }
        )
        .select("*", F.inline("targets"))
        .withColumns(
            {
                "to_usual": F.coalesce(target_baseline - current_temp, "to_last_24"),
                "usual_change": F.coalesce(
                    target_baseline - current_baseline, F.lit(0.0)
                ),
                "change": F.col("actual") - current_temp,
            }
        )
        .select(
            "location",
            "hour",
            "lead",
            "temperature",
            *map(_clip_column, [*_FEATURES, "change"]),
        )
    )


def _clip_column(name: str) -> Column:
    limit = F.lit(_MAX_DIFFERENCE)
    return F.when(
        F.col(name).isNotNull(), F.greatest(F.least(name, limit), -limit)
    ).alias(name)


def _array_median(values: Column) -> Column:
    sorted_values = F.sort_array(F.array_compact(values))
    midpoint = (F.size(sorted_values) - 1) / 2
    lower, upper = (
        F.get(sorted_values, round_fn(midpoint).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return (lower + upper) / 2


def _predicted_change(weights: np.ndarray) -> Column:
    flat_weights = F.lit(weights.ravel())
    offset = (F.col("lead") - 1) * len(_FEATURES)
    return sum(
        F.get(flat_weights, offset + index) * F.col(name)
        for index, name in enumerate(_FEATURES)
    )


def _fit_lad_regression(examples: DataFrame) -> np.ndarray:
    """Fit feature weights for each lead time by least absolute deviations (LAD).

    Squared loss would let outliers such as door openings dominate the fit. Each step of
    iteratively reweighted least squares is one aggregation, which collects only the sums needed
    for the normal equations.
    """
    names = [*_FEATURES, "change"]
    num_features = len(_FEATURES)
    index_pairs = list(combinations_with_replacement(range(len(names)), 2))
    sum_exprs = [
        F.expr(f"sum(trust * {names[row]} * {names[column]})")
        for row, column in index_pairs
    ]
    weights = np.zeros((HORIZON_HOURS, num_features))
    for _ in range(_REWEIGHTING_STEPS):
        error = F.abs(F.col("change") - _predicted_change(weights))
        weighted_examples = examples.withColumn(
            "trust", 1 / F.greatest(error, F.lit(_ERROR_FLOOR))
        )
        for lead, *totals in (
            weighted_examples.groupBy("lead").agg(*sum_exprs).collect()
        ):
            gram = np.zeros((len(names), len(names)))
            for (row, column), total in zip(index_pairs, totals, strict=True):
                gram[row, column] = gram[column, row] = total
            normal_matrix = gram[
                :num_features, :num_features
            ] + _RIDGE_PENALTY * np.eye(num_features)
            weights[lead - 1] = np.linalg.lstsq(
                normal_matrix, gram[:num_features, num_features], rcond=None
            )[0]
    return weights


def forecast_location_temperature(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast each warehouse's temperature for the next six hours and log the held-out error."""
    exports = Exports(spark, data_dir)
    forecast = forecast_temperatures(exports.readings, exports.sensors, cutoff)
    log.info("Held-out forecast error: %s", forecast.held_out_error().asDict())
    return forecast.rows
