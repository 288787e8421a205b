"""Validation of each location's maximum temperature.

The main job takes the maximum of all temperature sensor values without validating them. A single
NaN, error code or humidity reading from a mislabelled sensor can therefore distort the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.values import is_finite
from frostline.model import ERROR_CODES, PLAUSIBLE_CELSIUS, TEMPERATURE
from frostline.operators.selection import select_sensor_locations
from frostline.sources.exports import Exports


def trusted_maxima(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return, per location, the main job's ``max_temperature``, the maximum valid Celsius value
    (``trusted_max``) and the number of invalid readings.

    If the maxima differ, ``distorted_by`` gives the reason the highest reading is invalid
    (``bad_value``, ``wrong_unit`` or ``error_code``), and ``culprit`` gives its sensor id.
    """
    value = F.col("value")
    failure_reason = F.col("flaw")
    max_value = F.col("peak")
    first_failed_check = (
        F.when(~is_finite(value), "bad_value")
        .when(~F.col("unit").eqNullSafe(TEMPERATURE.unit), "wrong_unit")
        .when(
            value.isin(*ERROR_CODES) | ~value.between(*PLAUSIBLE_CELSIUS), "error_code"
        )
    )
    valid_max = F.max(F.when(failure_reason.isNull(), max_value))
    max_reading = F.max(F.struct(max_value, failure_reason, "sensor_id"))
    invalid_max_reading = F.when(~F.max(max_value).eqNullSafe(valid_max), max_reading)
    return (
        readings.groupBy("sensor_id", first_failed_check.alias("flaw"))
        .agg(F.max(value).alias("peak"), F.count("*").alias("readings"))
        .join(select_sensor_locations(sensors), "sensor_id")
        .groupBy("location")
        .agg(
            F.max(max_value).alias("max_temperature"),
            valid_max.alias("trusted_max"),
            F.sum(
                F.when(failure_reason.isNull(), 0).otherwise(F.col("readings"))
            ).alias("flawed_count"),
            invalid_max_reading["flaw"].alias("distorted_by"),
            invalid_max_reading["sensor_id"].alias("culprit"),
        )
    )


def trusted_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's raw and validated maximum, with the reason for any difference."""
    exports = Exports(spark, data_dir)
    return trusted_maxima(exports.readings, exports.sensors)
