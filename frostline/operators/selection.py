"""Common selections that most jobs start from: valid readings and sensor locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.instants import (
    HOUR,
    UTC_TIMESTAMP_PATTERN,
    floor_to,
    parse_zoned,
)
from frostline.functions.payloads import decode_reading, expand_struct
from frostline.functions.values import is_finite
from frostline.model import QUANTITIES, TEMPERATURE, MeasurementSpec


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace each message's payload with the five reading fields, keeping one row per message."""
    envelope_columns = [name for name in messages.columns if name != "value"]
    return messages.select(
        *envelope_columns, expand_struct(decode_reading(F.col("value")))
    )


def with_epoch_second(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid timestamp and add it as ``second``, in epoch seconds.

    Parsing is the most expensive part of most scans. The optimizer would repeat it in every filter
    on ``second``, but does not push a filter below the generator that produces its column.
    """
    return (
        readings.filter(F.col("timestamp").rlike(UTC_TIMESTAMP_PATTERN))
        .withColumn("second", F.explode(F.array(parse_zoned(F.col("timestamp")))))
        .filter(F.col("second").isNotNull())
    )


def select_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Select readings with a sensor id and a valid timestamp, added as epoch ``second``."""
    return with_epoch_second(readings.filter(F.col("sensor_id").isNotNull()))


def select_measurements(readings: DataFrame, *quantities: MeasurementSpec) -> DataFrame:
    """Select readings with a sensor id and a finite value, in the unit of any given quantity."""
    valid_readings = readings.filter(
        F.col("sensor_id").isNotNull() & is_finite(F.col("value"))
    )
    if not quantities:
        return valid_readings
    return valid_readings.filter(
        F.col("unit").isin([quantity.unit for quantity in quantities])
    )


def select_temperatures(readings: DataFrame) -> DataFrame:
    """Select finite Celsius readings with a sensor id and a valid timestamp."""
    return select_timestamped_readings(select_measurements(readings, TEMPERATURE))


def deduplicate_per_second(timestamped_readings: DataFrame) -> DataFrame:
    """Keep the maximum ``value`` per ``sensor_id`` and ``second``.

    This caps each sensor at 86,400 points a day, however often it reports.
    """
    return timestamped_readings.groupBy("sensor_id", "second").agg(
        F.max("value").alias("value")
    )


def with_hour(timestamped_readings: DataFrame) -> DataFrame:
    """Add ``hour``, the reading's epoch second truncated to the UTC hour."""
    return timestamped_readings.withColumn("hour", floor_to(F.col("second"), HOUR))


def select_sensor_locations(
    sensors: DataFrame, quantity: MeasurementSpec = TEMPERATURE
) -> DataFrame:
    """Select the distinct ``sensor_id`` and ``location`` pairs for one sensor type."""
    return (
        sensors.filter(F.col("sensor_type") == quantity.sensor_type)
        .filter(F.col("sensor_id").isNotNull())
        .select("sensor_id", "location")
        .distinct()
    )


def select_typed_sensor_locations(sensors: DataFrame) -> DataFrame:
    """Select the distinct registry rows of either known sensor type, with that type's ``unit``."""
    unit = F.coalesce(
        *(
            F.when(F.col("sensor_type") == quantity.sensor_type, quantity.unit)
            for quantity in QUANTITIES
        )
    )
    return (
        sensors.select("sensor_id", "location", "sensor_type", unit.alias("unit"))
        .dropna(subset=["sensor_id", "unit"])
        .distinct()
    )


def select_sensors_with_location(sensors: DataFrame) -> DataFrame:
    """Select registry rows with a non-null location, for jobs that compare co-located sensors."""
    return sensors.filter(F.col("location").isNotNull())
