"""Check exponential smoothing and sketch estimates against exact row-by-row results."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from frostline.analytics import series, sketches
from frostline.sources.exports import Exports
from tests.helpers import (
    assert_same_rows,
    temperature_reading,
    parse_timestamp,
    is_temperature,
    read_rows,
    readings_of,
    collect_tuples,
)


def reference_smoothing(readings: list[tuple]) -> list[tuple]:
    points = {}
    for _, sensor_id, raw_ts, value, _ in filter(is_temperature, readings):
        if ts := parse_timestamp(raw_ts):
            points[sensor_id, ts] = max(value, points.get((sensor_id, ts), value))
    rows, states = [], {}
    for (sensor_id, ts), value in sorted(points.items()):
        prev_ts, smoothed = states.get(sensor_id, (ts, value))
        smoothed = value + (smoothed - value) * 0.5 ** (
            (ts - prev_ts).total_seconds() / 1_800
        )
        states[sensor_id] = (ts, smoothed)
        rows.append((sensor_id, ts, value, smoothed))
    return rows


def test_smoothing_matches_reference_implementation(spark, odd_dir):
    expected = reference_smoothing(read_rows(odd_dir, "readings"))
    assert_same_rows(series.smoothed_temperature(spark, odd_dir), expected)


def test_extreme_outlier_decays_over_several_days(spark):
    rows = [temperature_reading("a", 0, 1e40)] + [
        temperature_reading("a", hour * 3_600, 2.0) for hour in range(7, 99, 7)
    ]
    smoothed_df = series.apply_exponential_smoothing(readings_of(spark, rows))
    assert_same_rows(smoothed_df, reference_smoothing(rows))


def test_percentile_rank_error_is_within_half_a_percent(spark, odd_dir):
    locations_by_sensor = defaultdict(set)
    values = defaultdict(list)
    for sensor_id, location, sensor_type in read_rows(odd_dir, "sensors"):
        if sensor_type == "temperature":
            locations_by_sensor[sensor_id].add(location)
    for _, sensor_id, _, value, _ in filter(
        is_temperature, read_rows(odd_dir, "readings")
    ):
        for location in locations_by_sensor[sensor_id]:
            values[location].append(value)

    def exact_quantile(location: str, probability: float) -> float:
        return sorted(values[location])[
            math.ceil(len(values[location]) * probability) - 1
        ]

    rows = collect_tuples(sketches.approx_temperature_quantiles(spark, odd_dir))
    assert {row[0]: row[1] for row in rows} == {
        name: len(group) for name, group in values.items()
    }
    for location, _, *estimates in rows:
        for probability, estimate in zip(
            sketches.PERCENTILES.values(), estimates, strict=True
        ):
            assert exact_quantile(location, probability - 0.005) <= estimate
            assert estimate <= exact_quantile(location, probability + 0.005)


def read_ids_with_dates(data_dir: str) -> list[tuple[date, str, str]]:
    rows = (
        (parse_timestamp(row[2]), row[0], row[1])
        for row in read_rows(data_dir, "readings")
    )
    return [
        (ts.date(), reading_id, sensor_id) for ts, reading_id, sensor_id in rows if ts
    ]


def expected_distinct_counts(rows: list[tuple]):
    counts = [len({row[column] for row in rows} - {None}) for column in (1, 2)]
    return pytest.approx(counts, rel=0.05, abs=2)


def test_daily_and_running_distinct_counts_are_within_five_percent(spark, odd_dir):
    ids = read_ids_with_dates(odd_dir)
    rows = collect_tuples(sketches.approx_daily_distinct_counts(spark, odd_dir))
    assert {row[0]: row[1] for row in rows} == Counter(row[0] for row in ids)
    for day, _, *estimates in rows:
        assert estimates[:2] == expected_distinct_counts(
            [row for row in ids if row[0] == day]
        )
        assert estimates[2:] == expected_distinct_counts(
            [row for row in ids if row[0] <= day]
        )


def test_daily_sketches_estimate_distinct_counts_for_date_range(spark, odd_dir):
    start_date = date(2025, 3, 26)
    end_date = date(2025, 3, 30)
    daily_sketches_df = sketches.build_daily_sketches(Exports(spark, odd_dir).readings)
    rows_in_range = [
        row for row in read_ids_with_dates(odd_dir) if start_date <= row[0] <= end_date
    ]
    estimates = sketches.estimate_distinct_counts_between(
        daily_sketches_df, start_date, end_date
    ).first()
    assert list(estimates) == expected_distinct_counts(rows_in_range)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 200_000, F.col("id")
    sensor_id = (
        F.when(row_id % 3 == 0, "flood")
        .when(row_id % 600 < 5, "just chatty")
        .when(row_id % 600 == 5, "quiet")
        .otherwise(row_id.cast("string"))
    )
    readings_df = spark.range(0, total, 1, 5).select(sensor_id.alias("sensor_id"))
    exact_counts = Counter(row[0] for row in collect_tuples(readings_df))
    assert (
        exact_counts["just chatty"] >= 0.005 * total
        and exact_counts["quiet"] < 0.0025 * total
    )

    rows = collect_tuples(
        sketches.find_heavy_hitter_sensors(
            readings_df.union(readings_df.select(F.lit(None)))
        )
    )
    assert {row[0] for row in rows} == {"flood", "just chatty"}
    for name, estimate, reported_total in rows:
        assert (
            reported_total == total
            and abs(estimate - exact_counts[name]) <= 0.0025 * total
        )


def test_finds_heavy_hitters_in_sample_data(spark, odd_dir):
    exact_counts = Counter(
        row[1] for row in read_rows(odd_dir, "readings") if row[1] is not None
    )
    heavy_hitters = {
        row[0] for row in collect_tuples(sketches.approx_chatty_sensors(spark, odd_dir))
    }
    assert {
        name
        for name, count in exact_counts.items()
        if count >= 0.005 * exact_counts.total()
    } <= heavy_hitters
    assert all(
        exact_counts[name] >= 0.0025 * exact_counts.total() for name in heavy_hitters
    )
