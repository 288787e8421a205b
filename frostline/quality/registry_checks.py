"""Checks for sensor registry errors that would silently distort the temperature maxima."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.model import HUMIDITY, TEMPERATURE
from frostline.sources.exports import Exports

# Matches a sensor id in any ASCII case, allowing surrounding spaces, a different or missing
# separator, and extra leading zeros.
_LENIENT_SENSOR_ID_PATTERN = r"(?i)\A *sensor[-_]?([0-9]+) *\z"
_MIN_DIGITS = 3


def _drop_null_sensor_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("sensor_id").isNotNull())


def normalize_sensor_id(sensor_id: Column) -> Column:
    """Normalize a sensor id to the registry's format; return null if it is not recognized."""
    # Keep the number as a string, since it could overflow any numeric type.
    digits = F.ltrim(
        F.regexp_extract(sensor_id, _LENIENT_SENSOR_ID_PATTERN, 1), F.lit("0")
    )
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(_MIN_DIGITS)), "0")
    return F.when(
        sensor_id.rlike(_LENIENT_SENSOR_ID_PATTERN), F.concat(F.lit("sensor-"), padded)
    )


def unlisted_sensor_ids(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return sensor ids that are missing from the registry, so that joins drop their readings.

    ``repaired_id`` is the suggested normalized id, and ``registered`` is whether it is in the
    registry.
    """
    registered_ids = _drop_null_sensor_ids(sensors).select("sensor_id").distinct()
    registry_lookup = registered_ids.select(
        F.col("sensor_id").alias("repaired_id"), F.lit(True).alias("found")
    )
    unregistered_ids = (
        _drop_null_sensor_ids(readings)
        .groupBy("sensor_id")
        .agg(F.count("*").alias("reading_count"))
        .join(registered_ids, "sensor_id", "left_anti")
        .withColumn("proposal", normalize_sensor_id(F.col("sensor_id")))
    )
    # To avoid skew on a null join key, ids that cannot be normalized fall back to their original
    # value, which never matches.
    return unregistered_ids.join(
        registry_lookup,
        F.coalesce("proposal", "sensor_id") == F.col("repaired_id"),
        "left",
    ).select(
        "sensor_id",
        "reading_count",
        F.col("proposal").alias("repaired_id"),
        F.col("found").isNotNull().alias("registered"),
    )


def audit_sensor_types(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Check each registered sensor for inconsistent entries and units that contradict its type."""
    sensor_type = F.col("sensor_type")
    unit = F.col("unit")
    registry_stats = (
        _drop_null_sensor_ids(sensors)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("registry_rows"),
            # Wrap in a struct so that null counts as a distinct value.
            F.count_distinct(F.struct("location")).alias("location_count"),
            F.count_distinct(F.struct("sensor_type")).alias("type_count"),
            F.bool_or(sensor_type.eqNullSafe(TEMPERATURE.sensor_type)).alias(
                "as_temperature"
            ),
            F.bool_or(sensor_type.eqNullSafe(HUMIDITY.sensor_type)).alias(
                "as_humidity"
            ),
        )
    )
    count_exprs = {
        "reading_count": F.count("*"),
        "celsius_count": F.count_if(unit == TEMPERATURE.unit),
        "humidity_count": F.count_if(unit == HUMIDITY.unit),
    }
    reading_counts = readings.groupBy("sensor_id").agg(
        *(c.alias(name) for name, c in count_exprs.items())
    )
    has_unit_mismatch = (F.col("as_temperature") & (F.col("humidity_count") > 0)) | (
        F.col("as_humidity") & (F.col("celsius_count") > 0)
    )
    return (
        registry_stats.join(reading_counts, "sensor_id", "left")
        .fillna(0, list(count_exprs))
        .withColumn("contradicted", has_unit_mismatch)
        .drop("as_temperature", "as_humidity")
    )


def diff_registries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ids added, removed, moved or retyped in ``new``, with the change as ``status``.

    An id can have multiple entries, so its sets of locations and types are compared. Two sets
    differ if and only if a value appears on just one side, so there is no need to collect them.
    """
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    attribute_values = (
        _drop_null_sensor_ids(combined)
        .unpivot(
            ["sensor_id", "is_new"], ["location", "sensor_type"], "attribute", "member"
        )
        .groupBy("sensor_id", "attribute", "member")
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
    )

    def has_changed(attribute: str) -> Column:
        return F.bool_or(
            (F.col("attribute") == attribute) & (F.col("in_old") != F.col("in_new"))
        )

    status = (
        F.when(~F.bool_or("in_old"), "added")
        .when(~F.bool_or("in_new"), "removed")
        .when(has_changed("location") & has_changed("sensor_type"), "moved_and_retyped")
        .when(has_changed("location"), "moved")
        .when(has_changed("sensor_type"), "retyped")
    )
    return (
        attribute_values.groupBy("sensor_id")
        .agg(status.alias("status"))
        .dropna(subset=["status"])
    )


def repair_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregistered sensor ids in the readings, with suggested corrections."""
    exports = Exports(spark, data_dir)
    return unlisted_sensor_ids(exports.readings, exports.sensors)


def sensor_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent registry entries and unit mismatches for each registered sensor."""
    exports = Exports(spark, data_dir)
    return audit_sensor_types(exports.readings, exports.sensors)


def sensor_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors added, removed, moved or retyped in the next registry export."""
    exports = Exports(spark, data_dir)
    return diff_registries(exports.sensors, exports.next_sensors)
