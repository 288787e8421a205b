"""Test standardization, ID generation and random sampling, which have no plain SQL reference."""

import math
import uuid
from collections import Counter

from frostline.quality import cleaning, sampling
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    temperature_reading,
    read_rows,
    readings_of,
    make_sensors_df,
    collect_tuples,
)

STANDARD_TIMESTAMPS = {
    "2025-03-30T02:30:00Z": "2025-03-30T02:30:00Z",
    "2025-03-25T00:00:59.9999999999Z": "2025-03-25T00:00:59Z",
    "2025-03-25T00:30:00.5+01:00": "2025-03-24T23:30:00Z",
    "2025-03-25T00:00:00-18:00": "2025-03-25T18:00:00Z",
    "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59Z",
    "2025-03-25T00:00:00+18:01": None,
    "2025-03-25T00:00:00+0100": None,
    "2025-03-25T00:00:00.Z": None,
    "2025-03-25T00:00:00": None,
    "2025-02-29T00:00:00Z": None,
    "2025-03-25T24:00:00+01:00": None,
    "9999-12-31T23:59:59-01:00": None,
    "1742860800": None,
    None: None,
}
STANDARD_VALUES = {
    (1.234, " degC "): (1.23, "°C"),
    (-1.236, "℃"): (-1.24, "°C"),
    (41.0, "°f"): (5.0, "°C"),
    (33.0, "F"): (0.56, "°C"),
    (55.556, "rh"): (55.56, "%RH"),
    (1e300, "%"): (1e300, "%RH"),
    (1.239, "K"): (1.24, None),
    (1.0, "\t°C"): (1.0, None),
    (1.0, None): (1.0, None),
    (NAN, "°C"): (None, "°C"),
    (-INF, "°F"): (None, "°C"),
    (None, "C"): (None, "°C"),
}


def within_five_deviations(successes: int, trials: int, probability: float) -> bool:
    return abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_standardize_normalizes_timestamps_values_and_units(spark):
    rows = [(text, None, text, None, None) for text in STANDARD_TIMESTAMPS]
    rows += [(None, repr(pair), None, *pair) for pair in STANDARD_VALUES]
    expected = [
        (text, None, normalized, None, None)
        for text, normalized in STANDARD_TIMESTAMPS.items()
    ]
    expected += [
        (None, repr(pair), None, *normalized)
        for pair, normalized in STANDARD_VALUES.items()
    ]
    assert_same_rows(cleaning.standardize(readings_of(spark, rows)), expected)


def test_standardize_keeps_all_rows_and_is_idempotent(spark, odd_dir):
    standardized = collect_tuples(cleaning.standardize_readings(spark, odd_dir))
    assert_same_rows(
        [row[:2] for row in standardized],
        [row[:2] for row in read_rows(odd_dir, "readings")],
    )
    assert_same_rows(
        cleaning.standardize(readings_of(spark, standardized)), standardized
    )


def test_generated_ids_are_stable_and_unique_even_for_duplicate_rows(spark, odd_dir):
    result_df = cleaning.assign_missing_reading_ids(spark, odd_dir)
    rows = collect_tuples(result_df)
    assert_same_rows([row[:5] for row in rows], read_rows(odd_dir, "readings"))
    assert all(is_new == (not original_id) for original_id, *_, is_new in rows)
    assert all(
        assigned_id == original_id
        for original_id, *_, assigned_id, is_new in rows
        if not is_new
    )

    new_ids = [assigned_id for *_, assigned_id, is_new in rows if is_new]
    assert len(set(new_ids) - {row[0] for row in rows}) == len(new_ids) > 0
    assert all(str(uuid.UUID(new_id, version=4)) == new_id for new_id in new_ids)
    assert_same_rows(result_df, rows)


def test_sample_contains_up_to_twenty_input_rows_per_sensor(spark, odd_dir):
    readings = [row for row in read_rows(odd_dir, "readings") if row[1] is not None]
    row_counts = Counter(row[1] for row in readings)
    sample = collect_tuples(sampling.sample_readings_per_sensor(spark, odd_dir))

    assert Counter(row[1] for row in sample) == {
        sensor_id: min(n, 20) for sensor_id, n in row_counts.items()
    }
    assert all(row[5] == row_counts[row[1]] for row in sample)
    assert Counter(repr(row[:5]) for row in sample) <= Counter(map(repr, readings))


def test_sample_is_uniform_over_duplicate_rows_and_deterministic_per_seed(spark):
    rows = []
    for i in range(100):
        rows += [temperature_reading(f"s{i}", second, 1.0) for second in range(40)]
        rows += [temperature_reading(f"s{i}", 0, 9.0)] * 40
    sample = collect_tuples(sampling.sample_per_sensor(readings_of(spark, rows)))

    assert within_five_deviations(
        sum(row[3] == 9.0 for row in sample), len(sample), 0.5
    )
    assert_same_rows(sampling.sample_per_sensor(readings_of(spark, rows[::-1])), sample)
    assert set(
        collect_tuples(sampling.sample_per_sensor(readings_of(spark, rows), seed=7))
    ) != set(sample)


def test_spot_checks_are_uniform_despite_duplicate_sensors(spark):
    rows = [(None, "empty", None), ("a", None, "humidity")]
    for i in range(900):
        rows += [(sensor_id, f"place {i}", None) for sensor_id in "aaaaaabc"]
    checks = collect_tuples(sampling.sample_spot_checks(make_sensors_df(spark, rows)))
    _, sensor_counts, sampled_ids, hours = zip(*checks, strict=True)

    assert sensor_counts == (3,) * 900 and set(sampled_ids) == {"a", "b", "c"}
    assert within_five_deviations(sampled_ids.count("a"), 900, 1 / 3)
    assert 0 <= min(hours) and max(hours) < 24
    assert within_five_deviations(sum(hour < 6 for hour in hours), 900, 1 / 4)
    assert_same_rows(
        sampling.sample_spot_checks(make_sensors_df(spark, rows[::-1])), checks
    )
