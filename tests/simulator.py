"""Synthetic sensor and reading generators for populating test directories and topics.

Output is deterministic for a given seed, regardless of the number of executors or partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.draws import DEFAULT_SEED, seeded_hash
from frostline.model import HUMIDITY, QUANTITIES, TEMPERATURE, MeasurementSpec
from frostline.schedule import Schedule
from frostline.sources.exports import Exports
from frostline.sources.landing import deliver, write_if_absent, publish
from frostline.sources.scratch import get_shuffle_partitions
from frostline.sources.topics import Topic

DEFAULT_SENSOR_COUNT = 10
DEFAULT_LOCATIONS = tuple(f"warehouse-{letter}" for letter in "ABCDE")


def choice(options: Sequence[str], seed: int, salt: str, *keys: Column | str) -> Column:
    """Select one of ``options`` uniformly using a seeded hash of ``keys``."""
    index = F.pmod(seeded_hash(seed, salt, *keys), F.lit(len(options))).cast("int")
    return F.get(F.array(*map(F.lit, options)), index)


def uuid4(seed: int, salt: str, *keys: Column | str) -> Column:
    """Generate a deterministic, lowercase UUID in version 4 format."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), F.lit(salt), *keys))
    version, variant = F.lit("4"), F.lit("8")
    return F.concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        F.concat(version, digest.substr(14, 3)),
        F.concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )


def synthetic_sensors(
    spark: SparkSession,
    count: int = DEFAULT_SENSOR_COUNT,
    locations: Sequence[str] = DEFAULT_LOCATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``count`` sensors, starting at ``sensor-001``, with random locations and types."""
    sensor_types = [spec.sensor_type for spec in QUANTITIES]
    return spark.range(1, count + 1).select(
        F.format_string("sensor-%03d", "id").alias("sensor_id"),
        choice(locations, seed, "location", "id").alias("location"),
        choice(sensor_types, seed, "type", "id").alias("sensor_type"),
    )


def synthetic_readings(
    sensors_df: DataFrame, schedule: Schedule = Schedule(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one reading per sensor ID and tick, sampled from the normal range in 0.01 steps.

    Sensors with any registry row of type temperature report Celsius; all others report humidity.
    Use a different seed for each batch to avoid duplicate reading IDs.
    """
    keys = ("sensor_id", "tick")

    def sample_value(spec: MeasurementSpec) -> Column:
        low = int(spec.low * 100)
        high = int(spec.high * 100)
        return (
            F.pmod(seeded_hash(seed, "value", *keys), F.lit(high - low + 1)) + low
        ) / 100

    is_temperature = F.col("is_temperature")
    # Repartition explicitly, or Spark would size partitions from the small pre-explode row count.
    num_partitions = get_shuffle_partitions(sensors_df.sparkSession)
    return (
        sensors_df.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.bool_or(F.col("sensor_type") == TEMPERATURE.sensor_type).alias(
                "is_temperature"
            )
        )
        .repartition(num_partitions)
        .withColumn(
            "tick", F.explode(F.sequence(F.lit(0), F.lit(schedule.tick_count - 1)))
        )
        .select(
            uuid4(seed, "reading", *keys).alias("reading_id"),
            "sensor_id",
            schedule.timestamp_of(F.col("tick")).alias("timestamp"),
            F.when(is_temperature, sample_value(TEMPERATURE))
            .otherwise(sample_value(HUMIDITY))
            .alias("value"),
            F.when(is_temperature, TEMPERATURE.unit)
            .otherwise(HUMIDITY.unit)
            .alias("unit"),
        )
    )


def seed_batch(
    sensors_df: DataFrame,
    target: Exports,
    schedule: Schedule = Schedule(),
    seed: int = DEFAULT_SEED,
) -> dict[str, int]:
    """Overwrite the batch job's inputs with ``sensors_df`` and matching synthetic readings."""
    return deliver(sensors_df, synthetic_readings(sensors_df, schedule, seed), target)


def seed_stream(
    sensors_df: DataFrame,
    target: Exports,
    topic: Topic,
    schedule: Schedule = Schedule(),
    seed: int = DEFAULT_SEED,
) -> int:
    """Publish a batch of synthetic readings and return the number published.

    ``sensors_df`` is used only if ``target`` has no registry yet. Readings are always generated
    from the stored registry so their units match the sensor types the streaming job joins them to.
    """
    write_if_absent(sensors_df, target.path("sensors"))
    return publish(synthetic_readings(target.sensors, schedule, seed), topic)
