"""Row-level validation and standardization of readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.climate import fahrenheit_to_celsius
from frostline.functions.instants import (
    DATETIME_PATTERN,
    UTC_TIMESTAMP_PATTERN,
    format_instant,
    parse_instant,
    parse_zoned,
)
from frostline.functions.values import is_filled, is_finite
from frostline.model import HUMIDITY, READING_COLUMNS, READING_SCHEMA, TEMPERATURE
from frostline.operators.joins import join_lookup
from frostline.sources.database import Database, Table
from frostline.sources.exports import Exports

OK = "ok"
VALID_READINGS = Table(
    "valid_readings",
    "Readings that passed every check",
    READING_SCHEMA,
    family="judged_readings",
)
QUARANTINED_READINGS = Table(
    "quarantined_readings",
    "Readings that failed a check, with the first that they failed",
    f"{READING_SCHEMA}, verdict STRING",
    family=VALID_READINGS.family,
)
IDENTIFIED_READINGS = Table(
    "identified_readings", "Readings with an id each, newly made where one was missing"
)

# The spellings of each unit that devices are known to send, in lower case.
CELSIUS_SPELLINGS = ("°c", "c", "degc", "℃")
FAHRENHEIT_SPELLINGS = ("°f", "f", "degf")
HUMIDITY_SPELLINGS = ("%rh", "rh", "%")

_ZONE_OFFSET_PATTERN = r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_ZONED_TIMESTAMP_PATTERN = rf"\A{DATETIME_PATTERN}(\.[0-9]+)?{_ZONE_OFFSET_PATTERN}\z"
# Years 0001 to 9999, the range that the standard timestamp format can represent.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def with_validation_result(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first check that the reading fails, or ``ok``.

    A sensor with any temperature entry in the registry must report Celsius within the normal
    range; all other registered sensors must report humidity.
    """
    sensor_lookup = (
        sensors.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.bool_or(F.col("sensor_type").eqNullSafe(TEMPERATURE.sensor_type)).alias(
                "celsius"
            )
        )
    )
    expects_celsius = F.col("celsius")
    value = F.col("value")
    expected_unit = F.when(expects_celsius, TEMPERATURE.unit).otherwise(HUMIDITY.unit)
    in_range = F.when(
        expects_celsius, value.between(TEMPERATURE.low, TEMPERATURE.high)
    ).otherwise(value.between(HUMIDITY.low, HUMIDITY.high))
    validation_result = (
        F.when(~is_filled(F.col("reading_id")), "missing_id")
        .when(expects_celsius.isNull(), "unknown_sensor")
        .when(parse_instant(F.col("timestamp")).isNull(), "bad_timestamp")
        .when(~is_finite(value), "bad_value")
        .when(~F.col("unit").eqNullSafe(expected_unit), "wrong_unit")
        .when(~in_range, "out_of_range")
        .otherwise(OK)
    )
    return join_lookup(readings, sensor_lookup, ["sensor_id"], "left").select(
        *READING_COLUMNS, validation_result.alias("verdict")
    )


def store_validated(
    database: Database, readings: DataFrame, sensors: DataFrame
) -> None:
    """Split the readings into ``valid_readings`` and ``quarantined_readings``, overwriting both.

    The readings are scanned once, and both tables are committed atomically.
    """
    validated = with_validation_result(readings, sensors)
    is_valid = F.col("verdict") == OK
    database.commit(
        *database.stage_split(validated, is_valid, VALID_READINGS, QUARANTINED_READINGS)
    )


def standardize_timestamp(timestamp: Column) -> Column:
    """Normalize a zoned ISO 8601 string to UTC at second precision; return null for other input."""
    epoch_seconds = parse_zoned(F.regexp_replace(timestamp, r"\.[0-9]+", ""))
    return F.when(
        timestamp.rlike(UTC_TIMESTAMP_PATTERN),
        F.when(parse_zoned(timestamp).isNotNull(), timestamp),
    ).when(
        timestamp.rlike(_ZONED_TIMESTAMP_PATTERN)
        & epoch_seconds.between(*_EPOCH_SECONDS_RANGE),
        format_instant(epoch_seconds),
    )


def standardize(readings: DataFrame) -> DataFrame:
    """Normalize readings to UTC timestamps, the two standard units and two decimal places.

    Fahrenheit is converted to Celsius. Unparseable fields become null, and no rows are dropped.
    The transformation is idempotent.
    """
    unit_spelling = F.col("spelling")
    is_fahrenheit = unit_spelling.isin(*FAHRENHEIT_SPELLINGS)
    value = F.when(is_fahrenheit, fahrenheit_to_celsius(F.col("value"))).otherwise(
        F.col("value")
    )
    return readings.withColumn("spelling", F.lower(F.trim("unit"))).select(
        "reading_id",
        "sensor_id",
        standardize_timestamp(F.col("timestamp")).alias("timestamp"),
        F.when(is_finite(value), F.round(value, 2)).alias("value"),
        F.when(unit_spelling.isin(*CELSIUS_SPELLINGS) | is_fahrenheit, TEMPERATURE.unit)
        .when(unit_spelling.isin(*HUMIDITY_SPELLINGS), HUMIDITY.unit)
        .alias("unit"),
    )


def store_with_ids(database: Database, readings: DataFrame) -> None:
    """Store the readings with ``assigned_id``: the existing id, or a new UUIDv4 if it is missing.

    Generated ids are random so that identical rows get distinct ids. They must be persisted to
    stay stable across reads.
    """
    is_id_missing = ~is_filled(F.col("reading_id"))
    assigned_id = F.when(is_id_missing, F.uuid()).otherwise(F.col("reading_id"))
    database.replace(
        IDENTIFIED_READINGS,
        readings.withColumns({"assigned_id": assigned_id, "is_new": is_id_missing}),
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings into valid and quarantine tables; return both with validation results."""
    exports = Exports(spark, data_dir)
    database = Database.scratch(spark)
    store_validated(database, exports.readings, exports.sensors)
    valid_readings = database.read(VALID_READINGS).withColumn("verdict", F.lit(OK))
    return valid_readings.unionByName(database.read(QUARANTINED_READINGS))


def standardize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with UTC timestamps, standard units and two decimal places."""
    return standardize(Exports(spark, data_dir).readings)


def assign_missing_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the readings with a generated UUID for each missing id, and return the table."""
    database = Database.scratch(spark)
    store_with_ids(database, Exports(spark, data_dir).readings)
    return database.read(IDENTIFIED_READINGS)
