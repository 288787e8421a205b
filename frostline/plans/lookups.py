"""A readings table optimized for data skipping on lookups by sensor, time and reading id.

Rows are Z-ordered by sensor and timestamp, so Parquet min/max statistics prune most row groups and
pages for a filter on either column. Reading ids are random and cannot also be clustered, so each
row group has a Bloom filter for them. The table is plain Parquet, and any query that filters on
these columns benefits from the layout.
"""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.analytics.availability import prefilter_by_time_range
from frostline.functions.instants import (
    as_timestamp,
    parse_instant,
    datetime_to_epoch_seconds,
)
from frostline.model import READING_COLUMNS, READING_SCHEMA
from frostline.operators.selection import select_temperatures
from frostline.operators.zorder import cluster_by_zorder
from frostline.sources.database import Database, Table
from frostline.sources.exports import Exports
from frostline.sources.reports import create_local_dataframe

log = logging.getLogger(__name__)

SEARCHABLE_READINGS = Table(
    "searchable_readings",
    "All readings, laid out for lookups by sensor, time or reading id",
    READING_SCHEMA,
)
LOOKUP_COSTS = Table(
    "lookup_costs",
    "How much of searchable_readings each lookup of the latest trace had to read",
    "lookup STRING, rows_found BIGINT, rows_read BIGINT, share_read DOUBLE",
)

_ROWS_PER_FILE = 4 << 20
# Bloom filters skip whole row groups, so even a small table is split into many.
_MIN_ROW_GROUPS = 64
_ROW_GROUP_SIZE_RANGE = (512, 256 << 10)
_PAGES_PER_ROW_GROUP = 32
_MIN_PAGE_ROWS = 128


class TraceTarget(NamedTuple):
    """A reading to be traced."""

    reading_id: str
    sensor_id: str
    measured_at: datetime


def store_for_lookups(database: Database, readings: DataFrame) -> None:
    """Overwrite ``searchable_readings`` with the unmodified readings. Requires one shuffle."""
    row_count = readings.count()
    rows_per_group = min(
        max(row_count // _MIN_ROW_GROUPS, _ROW_GROUP_SIZE_RANGE[0]),
        _ROW_GROUP_SIZE_RANGE[1],
    )
    parallelism = database.spark.sparkContext.defaultParallelism
    num_files = max(
        ceil(row_count / _ROWS_PER_FILE),
        min(parallelism, row_count // rows_per_group),
        1,
    )
    options = {
        "parquet.block.row.count.limit": rows_per_group,
        "parquet.page.row.count.limit": max(
            rows_per_group // _PAGES_PER_ROW_GROUP, _MIN_PAGE_ROWS
        ),
        "parquet.bloom.filter.enabled#reading_id": True,
        "parquet.bloom.filter.expected.ndv#reading_id": rows_per_group,
        # Without truncation, one oversized value would leave its row group without statistics.
        "parquet.statistics.truncate.length": 64,
    }
    clustered_df = cluster_by_zorder(
        readings.select(*READING_COLUMNS), ["sensor_id", "timestamp"], num_files
    )
    database.commit(database.stage(SEARCHABLE_READINGS, clustered_df, options))


def get_readings_by_sensor(database: Database, sensor_id: str) -> DataFrame:
    """Return all stored readings for the given sensor."""
    return database.read(SEARCHABLE_READINGS).filter(F.col("sensor_id") == sensor_id)


def get_readings_between(
    database: Database, start: datetime, end: datetime
) -> DataFrame:
    """Return readings with a valid timestamp from ``start`` to ``end`` inclusive, to the second."""
    df = prefilter_by_time_range(
        database.read(SEARCHABLE_READINGS),
        datetime_to_epoch_seconds(start),
        datetime_to_epoch_seconds(end),
    )
    return df.filter(parse_instant(F.col("timestamp")).isNotNull())


def get_readings_by_id(database: Database, reading_id: str) -> DataFrame:
    """Return all stored readings with the given reading id."""
    return database.read(SEARCHABLE_READINGS).filter(F.col("reading_id") == reading_id)


def measure_lookups(database: Database, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Run each named lookup and report how many rows it matched and how many its scan decoded.

    File footers and Bloom filters are read even for skipped data, and are not counted.
    """
    total_rows = database.read(SEARCHABLE_READINGS).count()
    report_rows = []
    for name, df in lookups.items():
        # Scan metrics are only recorded on the plan instance that was executed.
        execution = df.select("*")._jdf.queryExecution()
        rows_found = execution.toRdd().count()
        scan = execution.executedPlan().collectLeaves().head()
        rows_read = scan.metrics().apply("numOutputRows").value()
        report_rows.append(
            (name, rows_found, rows_read, rows_read / total_rows if total_rows else 0.0)
        )
        log.info(
            "The lookup by %s found %d rows, and read %d of %d",
            name,
            rows_found,
            rows_read,
            total_rows,
        )
    return create_local_dataframe(database.spark, LOOKUP_COSTS.columns, report_rows)


def find_warmest_reading(readings: DataFrame) -> TraceTarget | None:
    """Return the warmest reading with non-null ids; break ties by earliest time, then lowest ids."""
    row = (
        select_temperatures(readings.filter(F.col("reading_id").isNotNull()))
        .orderBy(F.desc("value"), "second", "sensor_id", "reading_id")
        .select("reading_id", "sensor_id", as_timestamp(F.col("second")).cast("string"))
        .first()
    )
    return row and TraceTarget(row[0], row[1], datetime.fromisoformat(row[2]))


def trace(database: Database, target: TraceTarget | None) -> DataFrame:
    """Return the rows matching the target's ``sensor``, clock ``hour`` and ``reading`` id, labeled
    with that name in ``lookup``. Each lookup's scan metrics are written to ``lookup_costs``.
    """
    lookups = {}
    if target:
        hour_bounds = (
            target.measured_at.replace(minute=bound, second=bound) for bound in (0, 59)
        )
        lookups = {
            "sensor": get_readings_by_sensor(database, target.sensor_id),
            "hour": get_readings_between(database, *hour_bounds),
            "reading": get_readings_by_id(database, target.reading_id),
        }
    database.replace(LOOKUP_COSTS, measure_lookups(database, lookups).coalesce(1))
    labeled_dfs = (df.withColumn("lookup", F.lit(name)) for name, df in lookups.items())
    empty_df = create_local_dataframe(
        database.spark, f"lookup STRING, {READING_SCHEMA}"
    )
    return reduce(DataFrame.unionByName, labeled_dfs, empty_df)


def trace_suspect_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``searchable_readings`` and trace the warmest reading by sensor, hour and id."""
    database = Database.scratch(spark)
    store_for_lookups(database, Exports(spark, data_dir).readings)
    return trace(database, find_warmest_reading(database.read(SEARCHABLE_READINGS)))
