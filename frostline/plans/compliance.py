"""End-to-end cold-chain job: daily temperature compliance and monitoring coverage per warehouse.

Each run recomputes only the days whose inputs have changed; see ``freshness``. A new reading
invalidates its own day, a registry change invalidates its own day and all later days, and a new
registry export invalidates every day.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import (
    DAY,
    MICROS,
    as_day,
    as_timestamp,
    epoch_micros,
    epoch_second,
    floor_to,
)
from frostline.model import REPORTING_INTERVAL_SECONDS, TEMPERATURE
from frostline.operators import joins
from frostline.operators.ordered import join_as_of
from frostline.operators.selection import select_sensor_locations, select_temperatures
from frostline.plans import freshness
from frostline.plans.registry import get_effective_changes
from frostline.plans.star import HOURLY_SUMMARY
from frostline.sources.database import Database, Table, is_in_partitions
from frostline.sources.reports import create_local_dataframe
from frostline.sources.scratch import materialize, temporary_tables
from frostline.streaming.feed import Feed
from frostline.streaming.ingestion import ingest_readings
from frostline.streaming.replay import Replay

CURATED_TEMPERATURES = Table(
    "curated_temperatures",
    "One temperature per sensor and instant, where the sensor was then",
    "location STRING, sensor_id STRING, measured_at TIMESTAMP_NTZ, value DOUBLE, day DATE",
    partition_by=("day",),
)
DAILY_COMPLIANCE = Table(
    "daily_compliance",
    "Whether each location stayed in range and was watched throughout each day",
    "location STRING, day DATE, point_count BIGINT, min_temperature DOUBLE, "
    "max_temperature DOUBLE, covered_slots BIGINT, breach_slots BIGINT, verdict STRING",
)
COMPLIANCE_INPUTS = Table(
    "daily_compliance_inputs",
    "Digests of the inputs from which each day of the compliance report was derived",
    freshness.DIGEST_SCHEMA,
)

_POINT_COLUMNS = ("sensor_id", "second", "value")


def merge_point_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Deduplicate on ``sensor_id`` and ``second``, by source order and then highest ``value``."""
    ranked_dfs = (
        source.select(*_POINT_COLUMNS, F.lit(-rank).alias("priority"))
        for rank, source in enumerate(sources)
    )
    preferred_value = F.max(F.struct("priority", "value"))["value"].alias("value")
    return (
        reduce(DataFrame.union, ranked_dfs)
        .groupBy("sensor_id", "second")
        .agg(preferred_value)
    )


def join_point_locations(
    points: DataFrame,
    sensors: DataFrame,
    effective_changes: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each point's as-of ``location``, keeping points from temperature sensors at that time.

    The location comes from the latest of ``effective_changes`` at or before the point. Points
    before a sensor's first change join to all of its locations in the registry export.
    ``num_partitions`` sets the number of partitions used to sort the points.
    """
    probe_df = points.withColumn("at", F.col("second") * MICROS)
    day_bucket = floor_to(F.col("at"), DAY * MICROS)
    joined_df = join_as_of(
        probe_df, effective_changes, ["sensor_id"], "at", day_bucket, num_partitions
    )
    has_prior_change = F.col("latest").isNotNull()
    is_active_temperature_sensor = ~F.col("latest.is_delete") & (
        F.col("latest.sensor_type") == TEMPERATURE.sensor_type
    )
    joined_df = joined_df.filter(
        ~has_prior_change | is_active_temperature_sensor
    ).select(
        *points.columns,
        has_prior_change.alias("logged"),
        F.col("latest.location").alias("moved_to"),
    )
    registry_df = select_sensor_locations(sensors).withColumns(
        {"logged": F.lit(False), "listed": F.lit(True)}
    )
    return (
        joins.join_lookup(joined_df, registry_df, ["sensor_id", "logged"], "left")
        .filter(F.col("logged") | F.col("listed"))
        .select(
            F.coalesce("moved_to", "location").alias("location"),
            "sensor_id",
            as_timestamp(F.col("second")).alias("measured_at"),
            "value",
        )
    )


def _reporting_interval_start() -> Column:
    return floor_to(
        epoch_micros(F.col("measured_at")), REPORTING_INTERVAL_SECONDS * MICROS
    )


def judge_days(curated_df: DataFrame) -> DataFrame:
    """Classify each location and UTC day as ``breach`` if any ten-minute slot has an out-of-range
    temperature, else ``incomplete`` if any slot has no temperature, else ``compliant``.
    """
    low = F.col("low")
    high = F.col("high")
    breach_slots = F.col("breach_slots")
    verdict = (
        F.when(breach_slots > 0, "breach")
        .when(F.col("covered_slots") < DAY // REPORTING_INTERVAL_SECONDS, "incomplete")
        .otherwise("compliant")
    )
    return (
        curated_df.groupBy(
            "location",
            F.col("measured_at").cast("date").alias("day"),
            _reporting_interval_start(),
        )
        .agg(
            F.count("*").alias("points"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .groupBy("location", "day")
        .agg(
            F.sum("points").alias("point_count"),
            F.min(low).alias("min_temperature"),
            F.max(high).alias("max_temperature"),
            F.count("*").alias("covered_slots"),
            F.count_if((low < TEMPERATURE.low) | (high > TEMPERATURE.high)).alias(
                "breach_slots"
            ),
        )
        .withColumn("verdict", verdict)
    )


def run_compliance_job(
    feed: Feed, exports: Sequence[DataFrame], sensors: DataFrame, changes: DataFrame
) -> list[str]:
    """Ingest the topic's new messages, refresh the report and return the recomputed days."""
    ingest_readings(feed)
    return refresh_report(feed.database, exports, sensors, changes)


@temporary_tables()
def refresh_report(
    database: Database,
    exports: Sequence[DataFrame],
    sensors: DataFrame,
    changes: DataFrame,
) -> list[str]:
    """Recompute the curated temperatures and the report for stale days, and return those days.

    On conflict, ``exports`` take precedence in the given order, followed by the stored readings.
    For days whose raw readings were rolled up by retention, the existing curated points are used
    in their place, so retention never changes a verdict. After a failure, the next run recomputes
    the same days.
    """
    for table in (CURATED_TEMPERATURES, DAILY_COMPLIANCE):
        database.create(table)
    effective_changes = materialize(get_effective_changes(changes), "sensor-changes")
    history = freshness.SegmentDays.update(database)
    digests = materialize(
        _input_digests(history, exports, sensors, effective_changes), "digests"
    )
    with freshness.stale_days(database, COMPLIANCE_INPUTS, digests) as days:
        if days:
            sources = [
                _filter_points_by_days(df, days)
                for df in (*exports, history.readings_of(days))
            ]
            sources[-1] = _union_retired_points(database, sources[-1], days)
            points = materialize(merge_point_sources(sources), "points")
            _replace_days(
                database, _curate_points(points, sensors, effective_changes), days
            )
    return days


def _input_digests(
    history: freshness.SegmentDays,
    exports: Sequence[DataFrame],
    sensors: DataFrame,
    effective_changes: DataFrame,
) -> DataFrame:
    rolled_up_days = zip(history.database.partitions(HOURLY_SUMMARY))
    rolled_up_days = create_local_dataframe(
        effective_changes.sparkSession, "day STRING", rolled_up_days
    )
    reading_digests = {
        "topic": history.digests,
        "retired": rolled_up_days.select(F.col("day").cast("date")),
    } | {
        f"export {rank}": freshness.temperature_digests(export)
        for rank, export in enumerate(exports)
    }
    change_day = as_day(F.floor(F.col("at") / MICROS)).alias("day")
    registry_digests = {
        "registry": select_sensor_locations(sensors).agg(
            freshness.digest("sensor_id", "location")
        ),
        "changes": effective_changes.groupBy(change_day).agg(
            freshness.digest(*effective_changes.columns)
        ),
    }
    return freshness.union_input_digests(
        daily=reading_digests, lasting=registry_digests
    )


def _filter_points_by_days(readings: DataFrame, days: Sequence[str]) -> DataFrame:
    temperatures_df = select_temperatures(readings).withColumn(
        "day", as_day(F.col("second"))
    )
    # Valid timestamps sort lexicographically, so a string lower bound lets Parquet skip older files.
    is_in_days = (F.col("timestamp") >= min(days)) & is_in_partitions(
        CURATED_TEMPERATURES, days
    )
    return temperatures_df.filter(is_in_days).select(*_POINT_COLUMNS)


def _union_retired_points(
    database: Database, points: DataFrame, days: Sequence[str]
) -> DataFrame:
    rolled_up_days = set(days).intersection(database.partitions(HOURLY_SUMMARY))
    if not rolled_up_days or not database.is_partitioned(CURATED_TEMPERATURES):
        return points
    curated_df = database.read(CURATED_TEMPERATURES)
    curated_df = curated_df.filter(
        is_in_partitions(CURATED_TEMPERATURES, rolled_up_days)
    )
    return points.union(
        curated_df.select("sensor_id", epoch_second(F.col("measured_at")), "value")
    )


def _curate_points(
    points: DataFrame, sensors: DataFrame, effective_changes: DataFrame
) -> DataFrame:
    """Add ``location`` and ``day``, and repartition so each task writes few days and bounded rows.

    Each task sorts all the rows it joins or writes. Points compress so well that partitions sized
    by shuffle bytes would hold many millions of rows, so they are sized by row count instead: rows
    are ordered by day and split into equal ranges. Collects one row per calendar day to the driver.
    """
    spark = points.sparkSession
    day_counts = sorted(
        points.groupBy(as_day(F.col("second")).cast("string")).count().collect()
    )
    *offsets, total_rows = accumulate((count for _, count in day_counts), initial=0)
    num_partitions = max(
        total_rows // joins.ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    day_ranges = [
        (*row, offset) for row, offset in zip(day_counts, offsets, strict=True)
    ]
    day_ranges = create_local_dataframe(
        spark, "day STRING, length BIGINT, start BIGINT", day_ranges
    )
    # Co-locate points with the same location and slot so the report can aggregate them map-side.
    position = F.col("start") + F.pmod(
        F.xxhash64("location", _reporting_interval_start()), F.col("length")
    )
    return (
        join_point_locations(points, sensors, effective_changes, num_partitions)
        .withColumn("day", F.col("measured_at").cast("date"))
        .join(
            F.broadcast(day_ranges.withColumn("day", F.col("day").cast("date"))), "day"
        )
        .repartitionById(
            num_partitions,
            F.floor(position / (total_rows // num_partitions + 1)).cast("int"),
        )
        .drop("length", "start")
    )


def _replace_days(
    database: Database, curated_df: DataFrame, days: Sequence[str]
) -> None:
    database.commit(
        database.stage_partitions(CURATED_TEMPERATURES, curated_df, emptied=days)
    )
    is_stale = is_in_partitions(CURATED_TEMPERATURES, days)
    recomputed_df = judge_days(database.read(CURATED_TEMPERATURES).filter(is_stale))
    unchanged_df = database.read(DAILY_COMPLIANCE).filter(~is_stale)
    database.replace(DAILY_COMPLIANCE, unchanged_df.unionByName(recomputed_df))


def daily_compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both exports with the replayed topic and return each warehouse's daily verdict."""
    replay = Replay(spark, data_dir)
    exports = replay.exports
    reading_exports = [exports.next_readings, exports.readings]
    database = replay.run(
        run_compliance_job, reading_exports, exports.sensors, exports.sensor_changes
    )
    return database.read(DAILY_COMPLIANCE)
