"""Test the skew-safe operators against plain Python reference implementations."""

import math
import random
import re
import statistics
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from frostline.functions.instants import floor_to
from frostline.operators import joins
from frostline.operators.components import connected_components
from frostline.operators.ordered import (
    find_runs,
    join_as_of,
    with_previous,
    with_session_start,
)
from frostline.operators.quantiles import exact_median, exact_quantiles, value_histogram
from frostline.sources.reports import create_local_dataframe
from tests.helpers import assert_same_rows, collect_tuples

FACTS = [("hot", 0)] * 300 + [(None, 1)] * 200 + [(f"k{i}", 2) for i in range(40)]
LOOKUP = [
    ("hot", "x"),
    ("hot", "y"),
    ("k1", "z"),
    ("k2", None),
    ("unused", "x"),
    (None, "x"),
]


def reference_join(how: str) -> list[tuple]:
    rows = []
    for key, value in FACTS:
        labels = [
            label
            for lookup_key, label in LOOKUP
            if key is not None and key == lookup_key
        ]
        if how in ("inner", "left"):
            unmatched = [None] if how == "left" else []
            rows += [(key, value, label) for label in labels or unmatched]
        elif bool(labels) == (how == "left_semi"):
            rows.append((key, value))
    return rows


def run_lookup_join(spark, how: str):
    facts_df = create_local_dataframe(spark, "key STRING, value INT", FACTS)
    lookup_df = create_local_dataframe(spark, "key STRING, label STRING", LOOKUP)
    return joins.join_lookup(facts_df, lookup_df, ["key"], how)


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the skew threshold so that a key with a few hundred rows counts as hot."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("without_broadcasts", "tiny_tasks")
def test_salted_join_matches_reference(spark, how):
    assert_same_rows(run_lookup_join(spark, how), reference_join(how))


@pytest.mark.parametrize("threshold", ["-1", "100k"])
@pytest.mark.parametrize("hot_keys", [1, 1_200])
@pytest.mark.usefixtures("tiny_tasks")
def test_hot_keys_from_single_partition_are_spread_across_tasks(
    spark, hot_keys, threshold
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    facts_df = session.range(0, 400 * hot_keys, 1, 1).withColumn(
        "key", F.col("id") % hot_keys
    )
    joined_df = joins.join_lookup(facts_df, session.range(50_000).toDF("key"), ["key"])
    tasks_by_key = joined_df.select(
        "key", F.spark_partition_id().alias("task")
    ).groupBy("key")
    key_stats = collect_tuples(tasks_by_key.agg(F.count("*"), F.count_distinct("task")))
    assert len(key_stats) == hot_keys
    assert all(
        row_count == 400 and task_count >= 3 for _, row_count, task_count in key_stats
    )


@pytest.mark.parametrize(
    ("threshold", "fitting"), [("1000", 1), ("0", 0), ("-1", 0), ("1m", 2)]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, threshold, fitting
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lookup_dfs = (
        create_local_dataframe(session, "text STRING", [(text,)])
        for text in ("short", "long" * 300)
    )
    assert [joins.can_broadcast(df) for df in lookup_dfs] == [fitting > 0, fitting > 1]


def test_hot_key_with_narrow_value_range_is_sorted_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    skewed_df = session.range(80_001).select(
        F.lit("hot").alias("key"), (4 + F.col("id") / 1e9).alias("value")
    )
    band_counts = collect_tuples(
        value_histogram(skewed_df, ["key"], "value").groupBy("band").count()
    )
    assert len(band_counts) >= 4 and max(count for _, count in band_counts) < 30_000
    assert collect_tuples(exact_median(skewed_df, ["key"], "value")) == [
        ("hot", 80_001, 4 + 40_000 / 1e9)
    ]


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        run_lookup_join(spark, "full")


def random_series(seed: int) -> list[tuple]:
    """Generate sorted dense, sparse and single-row time series, including negative timestamps."""
    rng = random.Random(seed)
    timestamps_by_key = {
        "dense": range(-30, 90),
        "sparse": rng.sample(range(-200, 900), 25),
        "single": [7],
    }
    return [
        (key, ts, rng.choices("ab", weights=(6, 1))[0])
        for key, timestamps in timestamps_by_key.items()
        for ts in sorted(timestamps)
    ]


def make_series_df(spark, rows: list[tuple]):
    return create_local_dataframe(spark, "key STRING, at BIGINT, state STRING", rows)


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(series) for _, series in groupby(rows, key=lambda row: row[0])]


def test_previous_rows_are_found_across_empty_buckets(spark):
    rows = random_series(1)
    expected = [
        (*row, previous[1])
        for series in group_by_key(rows)
        for previous, row in zip([(None, None), *series], series, strict=False)
    ]
    result_df = with_previous(
        make_series_df(spark, rows), ["key"], ["at"], floor_to(F.col("at"), 10)
    )
    assert_same_rows(result_df.select("key", "at", "state", "previous.at"), expected)


def test_as_of_join_matches_latest_event_at_or_before_each_probe(spark):
    probes = random_series(2) * 2
    events = random_series(3)[::3]
    expected = [
        (
            key,
            ts,
            max(
                (row[1] for row in events if row[0] == key and row[1] <= ts),
                default=None,
            ),
        )
        for key, ts, _ in probes
    ]
    joined_df = join_as_of(
        make_series_df(spark, probes),
        make_series_df(spark, events),
        ["key"],
        "at",
        floor_to(F.col("at"), 10),
    )
    assert_same_rows(joined_df.select("key", "at", "latest.at"), expected)


@pytest.mark.parametrize("min_rows", [1, 4])
def test_runs_are_merged_across_bucket_boundaries(spark, min_rows):
    rows, expected = random_series(4), []
    for series in group_by_key(rows):
        runs = [list(run) for _, run in groupby(series, key=lambda row: row[2])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], run[-1][1], next_at, len(run))
            for run, next_at in zip(runs, next_starts, strict=True)
            if len(run) >= min_rows
        ]
    runs_df = find_runs(
        make_series_df(spark, rows),
        ["key"],
        "at",
        bucket=floor_to(F.col("at"), 5),
        state=F.col("state"),
        keep=F.col("row_count") >= min_rows,
    )
    columns = ("key", "first_at", "state", "last_at", "next_at", "row_count")
    assert_same_rows(runs_df.select(*columns), expected)


def test_runs_report_min_and_max_without_aggregating_all_rows(spark):
    values = [3.0, None, -1.0, None, None, 9.0, 8.0, 2.0, None, 5.0, -7.0, 4.0]
    rows = [
        ("k", ts, *pair)
        for ts, pair in enumerate(zip("aaabbccaaaab", values, strict=True))
    ]
    runs_df = find_runs(
        create_local_dataframe(
            spark, "key STRING, at INT, state STRING, value DOUBLE", rows
        ),
        ["key"],
        "at",
        bucket=floor_to(F.col("at"), 9),
        state=F.col("state"),
        value=F.col("value"),
    )
    assert_same_rows(
        runs_df.select("first_at", "row_count", "least", "greatest"),
        [
            (0, 3, -1.0, 3.0),
            (3, 2, None, None),
            (5, 2, 8.0, 9.0),
            (7, 4, -7.0, 5.0),
            (11, 1, 4.0, 4.0),
        ],
    )
    plan = runs_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Aggregate \[key#\d+, (\w+)", plan) == ["_lane"]


def test_long_interval_keeps_session_open(spark):
    spans = [("k", 0, 100), ("k", 10, 20), ("k", 105, 106), ("k", 112, 112)]
    df = create_local_dataframe(spark, "key STRING, first_at INT, last_at INT", spans)
    assert_same_rows(
        with_session_start(df, ["key"], gap=5).select("first_at", "session_start"),
        [(0, 0), (10, 0), (105, 0), (112, 112)],
    )


def test_quantiles_and_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.uniform(-1e6, 1e6) for _ in range(501)],
        "narrow": [round(rng.gauss(0, 0.02), 2) for _ in range(400)],
        "two": [-1e300, 1e300],
        "one": [0.0],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_dataframe(spark, "key STRING, value DOUBLE", pairs)
    probabilities = {"least": 0.0, "low": 0.125, "greatest": 1.0}

    def reference_quantile(values: list[float], probability: float) -> float:
        return sorted(values)[max(math.ceil(len(values) * probability), 1) - 1]

    assert_same_rows(
        exact_quantiles(df, ["key"], "value", probabilities),
        [
            (
                key,
                len(values),
                *(reference_quantile(values, p) for p in probabilities.values()),
            )
            for key, values in groups.items()
        ],
    )
    assert_same_rows(
        exact_median(df, ["key"], "value"),
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )


def test_connected_components_are_transitive_and_computed_per_graph(spark):
    chain = random.Random(6).sample(range(100, 112), 12)
    edges = [("one", *pair) for pair in zip(chain, chain[1:], strict=False)]
    edges += [("one", 1, 2), ("one", 2, 1), ("one", 2, 2), ("other", 105, 111)]
    components_df = connected_components(
        create_local_dataframe(spark, "graph STRING, node INT, neighbour INT", edges),
        ["graph"],
    )
    members = defaultdict(set)
    for graph, node, root in collect_tuples(components_df):
        members[graph, root].add(node)
    assert members == {
        ("one", 100): set(chain),
        ("one", 1): {1, 2},
        ("other", 105): {105, 111},
    }
