"""Test that lookups on the clustered table match a full scan while skipping most of the data."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frostline.operators.zorder import cluster_by_zorder
from frostline.plans import lookups
from frostline.sources.database import Database
from frostline.sources.exports import Exports
from tests.helpers import (
    assert_same_rows,
    temperature_reading,
    parse_timestamp,
    read_rows,
    readings_of,
    collect_tuples,
)

FIRST = datetime(2025, 3, 30, 2)
LAST = datetime(2025, 3, 30, 3, 10)


@pytest.fixture(scope="module")
def sample(spark, sample_dirs):
    """Return a database loaded with the largest sample, and the same data as Python rows."""
    database = Database.scratch(spark)
    sample_dir = str(sample_dirs / "sf0.1")
    lookups.store_for_lookups(database, Exports(spark, sample_dir).readings)
    return database, read_rows(sample_dir, "readings")


def assert_lookup_prunes(database, lookup_df, expected, max_share):
    assert_same_rows(lookup_df, expected)
    ((_, rows_found, rows_read, share_read),) = collect_tuples(
        lookups.measure_lookups(database, {"test": lookup_df})
    )
    assert len(expected) == rows_found <= rows_read and share_read < max_share


@pytest.mark.parametrize(
    ("sensor_id", "max_share"),
    [("sensor-007", 0.08), ("sensor-042", 0.2), ("absent", 0.08)],
)
def test_lookup_by_sensor_prunes_scan(sample, sensor_id, max_share):
    database, rows = sample
    expected = [row for row in rows if row[1] == sensor_id]
    assert_lookup_prunes(
        database,
        lookups.get_readings_by_sensor(database, sensor_id),
        expected,
        max_share,
    )


def test_lookup_by_time_includes_bounds_and_excludes_invalid_timestamps(sample):
    database, rows = sample
    same_day_rows = (
        row for row in rows if "03-30" in (row[2] or "") and parse_timestamp(row[2])
    )
    expected = [
        row for row in same_day_rows if FIRST <= parse_timestamp(row[2]) <= LAST
    ]
    assert {FIRST, LAST} <= {parse_timestamp(row[2]) for row in expected}
    assert_lookup_prunes(
        database, lookups.get_readings_between(database, FIRST, LAST), expected, 0.08
    )


def test_lookup_by_reading_id_uses_bloom_filters(sample):
    database, rows = sample
    duplicate_id = next(
        key for key, count in Counter(row[0] for row in rows).items() if count == 2
    )
    for reading_id in (duplicate_id, "8absent"):
        expected = [row for row in rows if row[0] == reading_id]
        assert_lookup_prunes(
            database, lookups.get_readings_by_id(database, reading_id), expected, 0.08
        )


def test_files_are_balanced_despite_sensor_skew(sample):
    database, rows = sample
    files = database.read(lookups.SEARCHABLE_READINGS).inputFiles()
    row_counts = [
        pq.read_metadata(file.removeprefix("file://")).num_rows for file in files
    ]
    assert sum(row_counts) == len(rows) and max(row_counts) < 1.5 * len(rows) / len(
        row_counts
    )


def test_edge_case_rows_are_stored_unchanged_and_trace_records_costs(
    spark, database, odd_dir
):
    readings_df = Exports(spark, odd_dir).readings
    lookups.store_for_lookups(database, readings_df)
    assert_same_rows(
        database.read(lookups.SEARCHABLE_READINGS), read_rows(odd_dir, "readings")
    )
    trace_df = lookups.trace(database, lookups.find_warmest_reading(readings_df))
    costs_df = database.read(lookups.LOOKUP_COSTS).select("lookup", "rows_found")
    assert_same_rows(collect_tuples(costs_df), trace_df.groupBy("lookup").count())


@pytest.mark.parametrize(
    "rows", [[], [(None, *temperature_reading("t", 0, 1.0)[1:]), (None,) * 5]]
)
def test_trace_is_empty_without_candidate_reading(spark, database, rows):
    lookups.store_for_lookups(database, readings_of(spark, rows))
    assert lookups.trace(
        database, lookups.find_warmest_reading(readings_of(spark, rows))
    ).isEmpty()


def test_zorder_keeps_grid_quadrants_contiguous(spark):
    grid_df = spark.range(64).select(
        (F.col("id") % 8).alias("x"), F.exp(F.floor(F.col("id") / 8))
    )
    ordered = collect_tuples(
        cluster_by_zorder(grid_df.toDF("x", "y"), ["x", "y"], partitions=3)
    )
    for side in (2, 4):
        for start in range(0, 64, side * side):
            quadrant = ordered[start : start + side * side]
            assert [len(set(axis)) for axis in zip(*quadrant)] == [side, side]
