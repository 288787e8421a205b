"""Tests for event chain tracing, checked against a breadth-first search from each origin."""

import random

import pytest
from pyspark.sql import functions as F

from frostline.analytics.spread import trace_warm_ups
from frostline.operators import chains
from frostline.sources.reports import create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    temperature_reading,
    datetime_at,
    readings_of,
    make_sensors_df,
)


def reference_chains(events, max_gap):
    successors = {
        a: [
            b
            for b in events
            if a[0] == b[0] and a[2] != b[2] and 0 < b[1] - a[1] <= max_gap
        ]
        for a in events
    }
    traces = {}
    for origin in sorted(
        set(events) - {b for neighbors in successors.values() for b in neighbors},
        key=lambda e: e[1:],
    ):
        frontier, visited, hops = {origin}, set(), 0
        while frontier:
            for event in frontier:
                traces.setdefault(event, (*origin[1:], hops))
            visited |= frontier
            frontier, hops = {
                b for a in frontier for b in successors[a]
            } - visited, hops + 1
    return [(*event, *trace) for event, trace in traces.items()]


def run_trace_chains(spark, events, max_gap):
    events_df = create_local_dataframe(
        spark, "place INT, at BIGINT, name STRING", events
    )
    return chains.trace_chains(events_df, ["place"], "at", "name", max_gap)


@pytest.mark.parametrize(("reach", "block_steps"), [(3, 256), (3, 7), (1, 16), (5, 1)])
def test_origins_and_hops_match_reference_bfs(spark, monkeypatch, reach, block_steps):
    monkeypatch.setattr(chains, "BLOCK_STEPS", block_steps)
    rng = random.Random(reach + block_steps)
    events = [
        (location or None, step, source)
        for location in range(25)
        for step in range(-12, 18)
        for source in rng.sample(
            "aBcdé"[: 2 + location % 4],
            min(rng.choice([0, 0, 1, 1, 2, 5]), 2 + location % 4),
        )
    ]
    assert_same_rows(
        run_trace_chains(spark, events, reach), reference_chains(events, reach)
    )


def test_traces_chain_with_thousands_of_hops(spark):
    events = [(0, step, "ab"[step % 2]) for step in range(2_000)]
    assert_same_rows(
        run_trace_chains(spark, events, 1),
        [(*event, 0, "a", event[1]) for event in events],
    )


def test_traces_dense_graph_without_materializing_edges(spark):
    events_df = spark.range(200_000).select(
        F.lit(0).alias("place"),
        (F.col("id") % 4).alias("at"),
        F.col("id").cast("string"),
    )
    traced_df = chains.trace_chains(events_df, ["place"], "at", "id", reach=2).filter(
        "at > 0"
    )
    counts_df = traced_df.groupBy("at", "origin_step", "origin_source", "hops").count()
    assert_same_rows(
        counts_df,
        [(step, 0, "0", hops, 50_000) for step, hops in ((1, 1), (2, 1), (3, 2))],
    )


def test_empty_input_returns_no_rows(spark):
    assert run_trace_chains(spark, [], 3).isEmpty()


def test_warm_up_propagates_only_to_new_excursions_of_other_sensors_within_window(
    spark,
):
    warm_times = {
        "door": [0, 600, 1_800],
        "aisle": [1_805],
        "back": [3_600],
        "late": [6_000, 7_200],
    }
    readings = [
        temperature_reading(sensor_id, second, 10.01)
        for sensor_id, times in warm_times.items()
        for second in times
    ]
    readings.append(temperature_reading("back", 600, 10.0))
    sensors = [(sensor_id, "A", "temperature") for sensor_id in warm_times]
    assert_same_rows(
        trace_warm_ups(readings_of(spark, readings), make_sensors_df(spark, sensors)),
        [
            (
                "A",
                sensor_id,
                datetime_at(start),
                origin,
                datetime_at(origin_start),
                hops,
            )
            for sensor_id, start, origin, origin_start, hops in [
                ("door", 0, "door", 0, 0),
                ("door", 1_800, "door", 1_800, 0),
                ("aisle", 1_800, "door", 0, 1),
                ("back", 3_600, "door", 0, 2),
                ("late", 6_000, "late", 6_000, 0),
                ("late", 7_200, "late", 7_200, 0),
            ]
        ],
    )
