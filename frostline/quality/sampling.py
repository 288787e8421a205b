"""Unbiased, reproducible random sampling for manual checks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.draws import DEFAULT_SEED, seeded_hash, uniform
from frostline.model import READING_COLUMNS
from frostline.sources.exports import Exports

SAMPLE_SIZE = 20


def sample_per_sensor(
    readings: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``sample_size`` rows per sensor, with its total row count as ``sensor_rows``.

    Each row gets an exponentially distributed sort key, and the smallest keys are selected.
    Duplicate rows hash identically, so they are counted and only the group's ``sample_size``
    smallest keys are generated, as order statistics: with ``n`` copies remaining, the spacing to
    the next key is an exponential variate divided by ``n``. Spark applies the per-sensor limit
    within each task before the shuffle.
    """
    sensor_readings = readings.filter(F.col("sensor_id").isNotNull())
    copy_count = F.col("copies")

    def draw_spacing(copy_index: Column) -> Column:
        uniform_draw = uniform(seed, "sample", *READING_COLUMNS, copy_index)
        return -F.log1p(-uniform_draw) / (copy_count - copy_index + 1)

    copy_indices = F.sequence(
        F.lit(1), F.least(copy_count, F.lit(sample_size)).cast("int")
    )
    spacings = F.transform(F.sequence(F.lit(1), F.col("copy")), draw_spacing)
    sort_key = F.when(F.col("copy") == 1, draw_spacing(F.col("copy"))).otherwise(
        F.aggregate(spacings, F.lit(0.0), lambda acc, x: acc + x)
    )
    sample_window = Window.partitionBy("sensor_id").orderBy("arrival", *READING_COLUMNS)
    sampled_readings = (
        sensor_readings.groupBy(*READING_COLUMNS)
        # Grouping normalizes -0.0 to 0.0, so recover the original value with an aggregate.
        .agg(F.count("*").alias("copies"), F.min("value").alias("own_value"))
        .withColumn("copy", F.explode(copy_indices))
        .withColumn("arrival", sort_key)
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= sample_size)
        .withColumn("value", F.col("own_value"))
    )
    row_counts = sensor_readings.groupBy("sensor_id").agg(
        F.count("*").alias("sensor_rows")
    )
    return sampled_readings.join(row_counts, "sensor_id").select(
        *READING_COLUMNS, "sensor_rows"
    )


def sample_spot_checks(sensors: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample one sensor and an hour of the day per location, both uniformly at random.

    Duplicate registry entries do not increase a sensor's probability of being selected.
    """
    sort_key = seeded_hash(seed, "spot check sensor", "location", "sensor_id")
    return (
        sensors.select("location", "sensor_id")
        .dropna()
        .distinct()
        .groupBy("location")
        .agg(
            F.count("*").alias("sensor_count"),
            F.min_by("sensor_id", F.struct(sort_key, "sensor_id")).alias("sensor_id"),
        )
        .withColumn("check_hour", uniform(seed, "spot check hour", "location") * 24)
    )


def sample_readings_per_sensor(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to 20 readings per sensor, so that high-volume sensors do not dominate."""
    return sample_per_sensor(Exports(spark, data_dir).readings, seed=seed)


def plan_spot_checks(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select a random sensor and time of day per warehouse for an unannounced calibration check."""
    return sample_spot_checks(Exports(spark, data_dir).sensors, seed)
