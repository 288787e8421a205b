"""Retention for the readings table: roll up old rows into hourly summaries to limit its growth."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import (
    HOUR,
    as_timestamp,
    floor_to,
    format_instant,
    parse_instant,
    datetime_to_epoch_seconds,
)
from frostline.functions.values import is_finite
from frostline.plans import segments
from frostline.plans.star import FACT_READINGS, HOURLY_SUMMARY
from frostline.sources.database import (
    Database,
    is_in_partitions,
    collect_partition_values,
)
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize, temporary_tables

# Retention cutoffs for the dry run, applied before and after appending the next export.
CUTOFFS = (datetime(2025, 3, 29), datetime(2025, 3, 31))

_HOURLY_KEYS = ["sensor_id", "unit", "hour_start"]


def summarize_hours(readings: DataFrame) -> DataFrame:
    """Aggregate readings by sensor, unit and hour (null if the timestamp is invalid).

    Returns the row count and max over all values, and the count, min and mean of finite values.
    """
    finite_value = F.when(is_finite(F.col("value")), F.col("value"))
    hour_start = as_timestamp(floor_to(parse_instant(F.col("timestamp")), HOUR))
    return readings.groupBy("sensor_id", "unit", hour_start.alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        F.count(finite_value).alias("finite_count"),
        F.min(finite_value).alias("min_value"),
        F.avg(finite_value).alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def count_readings_by_tier(database: Database) -> dict[str, int]:
    """Return the number of readings in each tier, as ``raw_rows`` and ``retired_rows``."""
    tiers = {
        "raw_rows": (FACT_READINGS, F.lit(1)),
        "retired_rows": (HOURLY_SUMMARY, "row_count"),
    }
    return {
        name: database.exists(table)
        and database.read(table).agg(F.sum(weight)).first()[0]
        or 0
        for name, (table, weight) in tiers.items()
    }


@temporary_tables()
def retire_readings(database: Database, cutoff: datetime) -> list[str]:
    """Move readings with a valid timestamp before ``cutoff`` into the hourly summary.

    Only files containing such readings are rewritten. Late-arriving rows are merged into the
    existing hourly aggregates. Both tables are committed atomically, so every reading is always in
    exactly one of them, and reruns are no-ops. Returns the released folders.
    """
    released = segments.ensure_segmented(database)
    table = segments.SEGMENTED_READINGS
    # Valid timestamps sort lexicographically, and a string predicate can be pushed down to
    # Parquet to skip newer files.
    is_before_cutoff = F.col("timestamp") < format_instant(
        F.lit(datetime_to_epoch_seconds(cutoff))
    )
    is_expired = is_before_cutoff & parse_instant(F.col("timestamp")).isNotNull()
    database.create(HOURLY_SUMMARY)
    if not (
        affected_segments := collect_partition_values(
            database.read(table).filter(is_expired), table
        )
    ):
        return released
    segment_rows = segments.read_segments(database, affected_segments)
    new_summary = summarize_hours(segment_rows.filter(is_expired))
    new_summary = materialize(
        new_summary.withColumn("day", F.col("hour_start").cast("date")), "retired-hours"
    )
    affected_days = collect_partition_values(new_summary, HOURLY_SUMMARY)

    finite_count = F.col("finite_count")
    merged_summary = (
        database.read(HOURLY_SUMMARY)
        .filter(is_in_partitions(HOURLY_SUMMARY, affected_days))
        .unionByName(new_summary)
        .groupBy(*_HOURLY_KEYS, "day")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(finite_count).alias("finite_count"),
            F.min("min_value").alias("min_value"),
            F.try_divide(
                F.sum(F.col("mean_value") * finite_count), F.sum(finite_count)
            ).alias("mean_value"),
            F.max("max_value").alias("max_value"),
        )
    )
    staged_summary = database.stage_partitions(HOURLY_SUMMARY, merged_summary)
    retained_rows = segment_rows.filter(~is_expired)
    return released + segments.swap_segments(
        database, "retire", retained_rows, affected_segments, staged_summary
    )


def retire_old_readings(
    spark: SparkSession, data_dir: str, cutoffs: tuple[datetime, datetime] = CUTOFFS
) -> DataFrame:
    """Apply retention before and after appending the next export; return both tiers by hour."""
    exports = Exports(spark, data_dir)
    database = Database.scratch(spark)
    segments.overwrite_readings(database, exports.readings)
    retire_readings(database, cutoffs[0])
    segments.append_export(database, exports.next_readings)
    retire_readings(database, cutoffs[1])
    summary_tier = (
        database.read(HOURLY_SUMMARY)
        .drop("day")
        .select(F.lit("summary").alias("tier"), "*")
    )
    raw_tier = summarize_hours(database.read(FACT_READINGS)).withColumn(
        "tier", F.lit("raw")
    )
    return summary_tier.unionByName(raw_tier)
