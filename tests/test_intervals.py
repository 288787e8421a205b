"""Test interval joins against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from frostline.analytics.outages import unconfirmed_excursions
from frostline.operators import intervals, tiles
from frostline.operators.intervals import (
    Span,
    join_containing,
    join_overlapping,
    with_overlap_totals,
)
from frostline.sources.reports import create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    temperature_reading,
    humidity_reading,
    datetime_at,
    readings_of,
    make_sensors_df,
)

LEFT = Span("a_start", "a_end")
RIGHT = Span("b_start", "b_end")


def spans(seed):
    """Generate short, long, empty, reversed and duplicate intervals, many with shared bounds."""
    rng = random.Random(seed)
    rows = [(None, 0, 9), ("k", None, 9), ("k", 0, None)]
    for _ in range(150):
        start = rng.choice([rng.randint(-80, 80), rng.randint(-9, 9) * 64, -(10**15)])
        length = rng.choice(
            [-3, 0, 1, 2, 8, 64, rng.randint(1, 700), 10**15 + rng.randint(-9, 9)]
        )
        rows.append((rng.choice("kkkm"), start, start + length))
    return rows + rows[10:20]


def make_intervals_df(spark, span, rows):
    return create_local_dataframe(
        spark, f"key STRING, {span.start} BIGINT, {span.end} BIGINT", rows
    )


def assert_join_equals_all_pairs(spark, width):
    left, right = spans(1), spans(2)
    expected = [
        (*a, *b[1:], min(a[2], b[2]) - max(a[1], b[1]))
        for a in left
        for b in right
        if None not in a + b and a[0] == b[0] and max(a[1], b[1]) < min(a[2], b[2])
    ]
    input_dfs = make_intervals_df(spark, LEFT, left), make_intervals_df(
        spark, RIGHT, right
    )
    joined_df = join_overlapping(*input_dfs, ["key"], LEFT, RIGHT, width)
    assert_same_rows(joined_df.select("*", LEFT.shared_with(RIGHT)), expected)
    return joined_df


@pytest.mark.parametrize("width", [1, 7, 10**6])
def test_overlap_join_returns_each_pair_once_for_any_bin_width(spark, width):
    assert_join_equals_all_pairs(spark, width)


@pytest.mark.usefixtures("without_broadcasts")
def test_skewed_bins_are_tiled_without_nested_loop_join(spark, monkeypatch, capsys):
    monkeypatch.setattr(tiles, "PAIRS_PER_TILE", 40)
    assert_join_equals_all_pairs(spark, 8).explain()
    plan = capsys.readouterr().out
    assert "_columns" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_long_interval_uses_few_bins_and_matches_no_points_past_its_end(
    spark, monkeypatch
):
    def counting_join(probe_df, tiled_df, keys):
        row_counts.extend([tiled_df.count(), probe_df.join(tiled_df, keys).count()])
        return probe_df.join(tiled_df, keys)

    row_counts, outage_end = [], 55 * 365 * 86_400
    monkeypatch.setattr(intervals, "join_tiled", counting_join)
    points_df = spark.range(outage_end - 600, outage_end + 600_000, 60).selectExpr(
        "'k' AS key", "id"
    )
    outage_df = make_intervals_df(spark, RIGHT, [("k", 12_345, outage_end)])
    assert (
        join_containing(points_df, outage_df, ["key"], "id", RIGHT, 600).count() == 10
    )
    assert row_counts[0] < 100 and row_counts[1] == 10


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(("lefts", "rights"), [(300, 300), (20_000, 2), (1, 20_000)])
def test_tiled_join_spreads_hot_key_across_tasks(spark, monkeypatch, lefts, rights):
    monkeypatch.setattr(tiles, "PAIRS_PER_TILE", 500)
    left_df, right_df = (
        spark.range(size).selectExpr(f"id DIV {size} AS key", f"id AS {name}")
        for name, size in (("a", lefts), ("b", rights))
    )
    joined_df = tiles.join_tiled(left_df, right_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = [
        row["count"] for row in joined_df.groupBy("task").count().collect()
    ]
    assert (
        sum(rows_per_task)
        == joined_df.select("a", "b").distinct().count()
        == lefts * rights
    )
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_joins_handle_empty_input_and_reject_conflicting_columns(spark):
    left_df = make_intervals_df(spark, LEFT, spans(1))
    empty_df = make_intervals_df(spark, RIGHT, [])
    assert join_overlapping(left_df, empty_df, ["key"], LEFT, RIGHT, 5).isEmpty()
    with pytest.raises(ValueError, match="both sides"):
        join_containing(left_df, left_df, ["key"], LEFT.start, LEFT, 5)


def test_excursion_matches_only_outages_of_other_temperature_sensors_in_same_location(
    spark,
):
    sensors = [
        (sensor_id, "A", "temperature")
        for sensor_id in ("warm", "out", "out", "touching", "steady")
    ]
    sensors += [("away", "B", "temperature"), ("damp", "A", "humidity")]
    readings = [
        temperature_reading("warm", *point)
        for point in [(0, 11.0), (2_000, 1.0), (5_000, -6.0)]
    ]
    for sensor_id in ("out", "away", "damp"):
        readings += [
            humidity_reading(sensor_id, 1_500, None),
            temperature_reading(sensor_id, 9_000, 1.0),
        ]
    readings += [
        temperature_reading("touching", second, 1.0) for second in (2_000, 5_000)
    ]
    readings += [
        temperature_reading("steady", second, 1.0) for second in range(0, 9_000, 900)
    ]

    result_df = unconfirmed_excursions(
        readings_of(spark, readings), make_sensors_df(spark, sensors)
    )
    outage = ("out", datetime_at(1_500), datetime_at(9_000))
    assert_same_rows(
        result_df,
        [
            ("A", "warm", datetime_at(0), datetime_at(2_000), *outage, 500),
            ("A", "warm", datetime_at(5_000), datetime_at(5_600), *outage, 600),
        ],
    )


def overlap_lengths(row, others):
    """Return the overlap length for each same-key interval in ``others`` that overlaps ``row``."""
    candidates = [
        other for other in others if None not in row + other and row[0] == other[0]
    ]
    lengths = (min(row[2], other[2]) - max(row[1], other[1]) for other in candidates)
    return [length for length in lengths if length > 0]


@pytest.mark.parametrize("width", [1, 10**6])
def test_overlap_totals_match_brute_force(spark, width):
    left, right = spans(1), spans(2)
    input_dfs = make_intervals_df(spark, LEFT, left), make_intervals_df(
        spark, RIGHT, right
    )
    totals_df = with_overlap_totals(*input_dfs, ["key"], LEFT, RIGHT, width)
    overlaps = (overlap_lengths(row, right) for row in left)
    expected = [
        (*row, len(lengths), sum(lengths)) for row, lengths in zip(left, overlaps)
    ]
    assert_same_rows(totals_df.select("key", *LEFT, "overlaps.*"), expected)


@pytest.mark.parametrize(
    ("how", "has_partner"), [("left_semi", True), ("left_anti", False)]
)
def test_semi_and_anti_joins_filter_rows_by_overlap(spark, how, has_partner):
    left, right = spans(1), spans(2)[:12]
    input_dfs = make_intervals_df(spark, LEFT, left), make_intervals_df(
        spark, RIGHT, right
    )
    expected = [row for row in left if bool(overlap_lengths(row, right)) == has_partner]
    assert len(expected) > 5
    assert_same_rows(
        join_overlapping(*input_dfs, ["key"], LEFT, RIGHT, 7, how), expected
    )


def test_left_join_keeps_adjacent_and_null_intervals_as_unmatched(spark):
    left_df = make_intervals_df(
        spark, LEFT, [("k", 0, 5), ("k", 5, 9), ("k", None, 9), (None, 0, 5)]
    )
    right_df = make_intervals_df(spark, RIGHT, [("k", 1, 2), ("k", 4, 5)])
    joined_df = join_overlapping(left_df, right_df, ["key"], LEFT, RIGHT, 4, "left")
    unmatched = [
        ("k", 5, 9, None, None),
        ("k", None, 9, None, None),
        (None, 0, 5, None, None),
    ]
    assert_same_rows(joined_df, [("k", 0, 5, 1, 2), ("k", 0, 5, 4, 5), *unmatched])
    with pytest.raises(ValueError, match="cannot be 'full'"):
        join_overlapping(left_df, right_df, ["key"], LEFT, RIGHT, 4, "full")
