"""Tables and archives partitioned by UTC day, so that jobs process only the days they need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import as_day, as_timestamp, parse_instant
from frostline.model import READING_SCHEMA
from frostline.operators.selection import (
    select_sensor_locations,
    select_timestamped_readings,
)
from frostline.sources.database import (
    Database,
    Table,
    is_in_partitions,
    collect_partition_values,
)
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize, new_scratch_path, temporary_tables

DAILY_MAXIMUM = Table(
    "daily_max_temperature",
    "Maximum temperature per location and UTC day",
    "location STRING, max_temperature DOUBLE, day DATE",
    partition_by=("day",),
)


def compute_daily_maxima(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the maximum temperature sensor value per location and UTC day, regardless of unit."""
    return (
        select_timestamped_readings(readings)
        .groupBy("sensor_id", as_day(F.col("second")).alias("day"))
        .agg(F.max("value").alias("peak"))
        .join(select_sensor_locations(sensors), "sensor_id")
        .groupBy("location", "day")
        .agg(F.max("peak").alias("max_temperature"))
    )


@temporary_tables()
def update_daily_maximum(
    database: Database, export: DataFrame, sensors: DataFrame
) -> None:
    """Merge a new export into the stored daily maxima without rereading earlier exports.

    Only the partitions for days in the export are read and rewritten, and they are committed
    atomically. Duplicate values do not affect a maximum, so the update is idempotent.
    """
    database.create(DAILY_MAXIMUM)
    incoming_df = materialize(compute_daily_maxima(export, sensors), "daily-maxima")
    days = collect_partition_values(incoming_df, DAILY_MAXIMUM)
    existing_df = database.read(DAILY_MAXIMUM).filter(
        is_in_partitions(DAILY_MAXIMUM, days)
    )
    merged_df = (
        existing_df.unionByName(incoming_df)
        .groupBy("location", "day")
        .agg(F.max("max_temperature").alias("max_temperature"))
    )
    database.commit(database.stage_partitions(DAILY_MAXIMUM, merged_df))


def write_archive(readings: DataFrame, path: str) -> None:
    """Overwrite the archive at ``path`` with the readings, partitioned by UTC day.

    Rows without a valid timestamp go to the null partition. There is no shuffle: each task
    writes its own rows, so the largest day is not bottlenecked on a single writer.
    """
    dated_df = readings.withColumn("day", as_day(parse_instant(F.col("timestamp"))))
    writer = dated_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("day").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived readings. Filtering on ``day`` enables partition pruning."""
    return spark.read.schema(f"{READING_SCHEMA}, day DATE").parquet(path)


def archive_manifest(archive_df: DataFrame) -> DataFrame:
    """Return the row count, distinct sensor count and first and last timestamp per archived day."""
    epoch_seconds = parse_instant(F.col("timestamp"))
    return archive_df.groupBy("day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("sensor_id").alias("sensor_count"),
        as_timestamp(F.min(epoch_seconds)).alias("first_at"),
        as_timestamp(F.max(epoch_seconds)).alias("last_at"),
    )


def incremental_daily_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily maxima from the first export, merge in the next export, and
    return the table."""
    exports = Exports(spark, data_dir)
    database = Database.scratch(spark)
    for export in (exports.readings, exports.next_readings):
        update_daily_maximum(database, export, exports.sensors)
    return database.read(DAILY_MAXIMUM).select("location", "day", "max_temperature")


def archive_readings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the readings partitioned by day and return the archive manifest."""
    path = new_scratch_path(spark, "archive")
    write_archive(Exports(spark, data_dir).readings, path)
    return archive_manifest(read_archive(spark, path))
