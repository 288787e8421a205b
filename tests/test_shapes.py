"""Test DTW curve matching and periodograms against reference implementations."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.analytics import shapes
from frostline.operators import warping
from frostline.operators.periodogram import (
    merge_moments,
    compute_periodogram,
    compute_harmonic_moments,
)
from frostline.operators.warping import Pattern
from frostline.sources.reports import create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    temperature_reading,
    parse_timestamp,
    is_temperature,
    datetime_at,
    read_rows,
    readings_of,
    collect_tuples,
)

EPOCH, HOUR = datetime(1970, 1, 1), 3_600


def max_temperature_by_slot(rows, slot_seconds=1):
    """Return each sensor's maximum temperature per time slot of ``slot_seconds``."""
    series = defaultdict(dict)
    for row in rows:
        if is_temperature(row) and (timestamp := parse_timestamp(row[2])):
            slot = (timestamp - EPOCH) // timedelta(seconds=slot_seconds) * slot_seconds
            series[row[1]][slot] = max(row[3], series[row[1]].get(slot, row[3]))
    return series


def reference_dtw_distance(subsequence, curve, band):
    left, right = (
        [value - sum(series) / len(series) for value in series]
        for series in (subsequence, curve)
    )
    cost = defaultdict(lambda: math.inf, {(-1, -1): 0.0})
    for i, left_value in enumerate(left):
        for j in range(max(i - band, 0), min(i + band + 1, len(right))):
            previous_cost = min(cost[i - 1, j], cost[i, j - 1], cost[i - 1, j - 1])
            cost[i, j] = (left_value - right[j]) ** 2 + previous_cost
    return math.sqrt(cost[len(left) - 1, len(left) - 1])


def reference_matches(rows, curve, band, top_k):
    best_matches = []
    for sensor_id, slots in max_temperature_by_slot(rows, 600).items():
        subsequences = {
            start: [slots.get(start + 600 * n) for n in range(len(curve))]
            for start in slots
        }
        candidates = [
            (reference_dtw_distance(s, curve, band), start)
            for start, s in subsequences.items()
            if None not in s
        ]
        if candidates:
            distance, start = min(
                candidates, key=lambda match: (round(match[0], 8), match[1])
            )
            best_matches.append((sensor_id, EPOCH + timedelta(seconds=start), distance))
    best_matches.sort(key=lambda match: (round(match[2], 8), match[0]))
    return [(rank, *match) for rank, match in enumerate(best_matches[:top_k], 1)]


@pytest.mark.parametrize(
    ("curve", "band", "count"),
    [
        (shapes.COOLER_FAILURE_CURVE, 2, 100),
        (shapes.COOLER_FAILURE_CURVE, 2, 3),
        ([3, -1, 4, 4, 0], 9, 5),
    ],
)
def test_curve_matches_equal_brute_force_dtw(
    spark, odd_dir, monkeypatch, curve, band, count
):
    monkeypatch.setattr(warping, "CHUNK_STEPS", 16)
    expected = reference_matches(read_rows(odd_dir, "readings"), curve, band, count)
    assert_same_rows(
        shapes.match_failure_curve(spark, odd_dir, curve, band, count), expected
    )


@pytest.mark.parametrize(("length", "band"), [(1, 0), (2, 1), (7, 0), (12, 3)])
def test_dtw_distance_is_within_bounds(spark, length, band):
    rng = random.Random(length)
    curve, *subsequences = (
        [rng.uniform(-9, 9) for _ in range(length)] for _ in range(200)
    )
    pattern = Pattern(curve, band)
    shape_col = F.col("shape")
    shapes_df = create_local_dataframe(
        spark, "shape ARRAY<DOUBLE>", [[Pattern(s, 0).shape] for s in subsequences]
    )
    lower_bound = F.greatest(
        pattern.range_bound(shape_col), pattern.envelope_bound(shape_col)
    )
    metric_cols = (
        lower_bound,
        pattern.distance(shape_col),
        pattern.upper_bound(shape_col),
    )
    for subsequence, lower, distance, upper in collect_tuples(
        shapes_df.select(shape_col, *metric_cols).toDF(*"abcd")
    ):
        assert distance == pytest.approx(
            reference_dtw_distance(subsequence, curve, band)
        )
        assert lower - 1e-12 <= distance <= upper + 1e-12


def test_most_subsequences_are_pruned_before_dtw(spark, sample_dirs, monkeypatch):
    def materialize_spy(df, purpose):
        materialized[purpose] = original_materialize(df, purpose)
        return materialized[purpose]

    materialized = {}
    original_materialize = warping.materialize
    monkeypatch.setattr(warping, "materialize", materialize_spy)
    shapes.match_failure_curve(spark, str(sample_dirs / "sf0.01"), matches=10)
    slot_count = materialized["chunks"].agg(F.sum(F.size("times"))).first()[0]
    assert materialized["warped"].count() < 0.05 * slot_count


def test_matches_time_warped_curve_with_level_offset_and_breaks_ties_in_order(spark):
    def make_readings(sensor_id, level, values):
        return [
            temperature_reading(sensor_id, 600 * n + 5, level + value)
            for n, value in enumerate(values)
        ]

    rows = make_readings("slow", -20.1, [3.0, 0.0, 0.0, 4.0, 0.0]) + make_readings(
        "torn", 0.0, [0.0, 4.0, 0.0]
    )
    for i in range(30):
        rows += make_readings(f"flat-{i:02d}", 0.1 * i, [0.0] * 9)
    matches_df = shapes.match_curve(
        readings_of(spark, rows), [0, 4, 0, 0], max_shift=1, matches=3
    )
    flat_matches = [
        (i + 2, f"flat-0{i}", datetime_at(0), math.sqrt(12)) for i in range(2)
    ]
    assert_same_rows(matches_df, [(1, "slow", datetime_at(600), 0.0), *flat_matches])


def reference_spectral_power(points, period):
    angles = np.array([timestamp % period for timestamp in points]) * (
        math.tau / period
    )
    values = np.array(list(points.values()))
    values = values / np.abs(values).max()
    values -= values.mean()
    design = np.stack([np.ones(len(values)), np.cos(angles), np.sin(angles)], axis=1)
    residuals = values - design @ np.linalg.lstsq(design, values, rcond=1e-10)[0]
    return float(1 - residuals @ residuals / (values @ values))


def reference_cycles(rows):
    for sensor_id, points in max_temperature_by_slot(rows).items():
        if (
            len({timestamp // HOUR for timestamp in points}) >= 24
            and len(set(points.values())) > 1
        ):
            powers = {
                hours: reference_spectral_power(points, hours * HOUR)
                for hours in range(2, 37)
            }
            dominant_period = min(
                hours
                for hours in powers
                if powers[hours] >= max(powers.values()) - 1e-9
            )
            yield from (
                (sensor_id, h, len(points), powers[h], h == dominant_period)
                for h in powers
            )


def make_defrost_readings(sensor_id, level=0.0, scale=1.0):
    """Sample a noisy six-hour cycle with a two-degree amplitude at random times over four days."""
    rng = random.Random(6)
    return [
        temperature_reading(
            sensor_id,
            timestamp,
            (level + 2 * math.sin(timestamp / 21_600 * math.tau) + rng.random())
            * scale,
        )
        for timestamp in rng.sample(range(4 * 86_400), 300)
    ]


def test_sample_cycles_match_least_squares_fit(spark, odd_dir):
    expected = list(reference_cycles(read_rows(odd_dir, "readings")))
    assert expected
    assert_same_rows(shapes.temperature_cycles(spark, odd_dir), expected)


def test_detects_synthetic_cycle_at_any_scale_and_ignores_aliased_components(spark):
    rows = make_defrost_readings("plain") + make_defrost_readings("high", level=1e5)
    rows += make_defrost_readings("huge", scale=1e307) + make_defrost_readings(
        "tiny", scale=1e-300
    )
    cyclic_sensor_ids = {row[1] for row in rows}
    rows += make_defrost_readings("spiked") + [
        temperature_reading("spiked", -5, 1e300),
        temperature_reading("spiked", -9, 0.0),
    ]
    for sensor_id, step, count in (
        ("hourly", HOUR, 50),
        ("daily", 24 * HOUR, 24),
        ("brief", HOUR, 23),
    ):
        rows += [
            temperature_reading(sensor_id, step * n + 70, float(n % 2 + n % 5))
            for n in range(count)
        ]
    rows += [temperature_reading("stuck", HOUR * n, 0.1) for n in range(40)]

    cycles = collect_tuples(shapes.detect_cycles(readings_of(spark, rows)))
    assert_same_rows(cycles, reference_cycles(rows))
    assert {
        row[0] for row in cycles if row[4] and row[1] == 6 and row[3] > 0.9
    } == cyclic_sensor_ids


def test_merged_partial_moments_match_full_dataset(spark):
    (points,) = max_temperature_by_slot(make_defrost_readings("t")).values()
    points_df = create_local_dataframe(
        spark, "at BIGINT, value DOUBLE", points.items()
    ).withColumn("k", F.lit(1))
    split_dfs = (
        points_df.filter(predicate) for predicate in ("value > 1", "value <= 1")
    )
    first_moments_df, second_moments_df = (
        compute_harmonic_moments(df, ["k"], "at", [6 * HOUR, 9_999], F.col("at") % 3)
        for df in split_dfs
    )
    periodogram = (
        compute_periodogram(
            merge_moments(first_moments_df.union(second_moments_df), ["k"]), ["k"]
        )
        .orderBy("period")
        .collect()
    )
    assert [row.power for row in periodogram] == pytest.approx(
        [reference_spectral_power(points, row.period) for row in periodogram]
    )
    assert periodogram[1].point_count == 300 and periodogram[
        1
    ].amplitude == pytest.approx(2, abs=0.1)
