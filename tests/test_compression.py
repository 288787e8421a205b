"""Swinging-door compression retains few points and reconstructs all within the error bound."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frostline.operators.swinging_door import select_retained_indices, swinging_door
from frostline.plans import compression
from frostline.sources.exports import Exports
from frostline.sources.reports import create_local_dataframe
from frostline.sources.settings import settings_applied
from tests.helpers import (
    START,
    assert_same_rows,
    temperature_reading,
    run_duckdb_query,
    datetime_at,
    readings_of,
    collect_tuples,
)


def reference_compression(times, values, error):
    """Return the indices of the retained points, computed by brute force.

    Both endpoints are retained. Any other point is retained if interpolating from the last
    retained point to the point's successor exceeds ``error`` at any point in between.
    """
    retained = [0]
    for i in range(1, len(times) - 1):
        endpoints, interior = [retained[-1], i + 1], slice(retained[-1] + 1, i + 1)
        interpolated = np.interp(
            times[interior],
            [times[end] for end in endpoints],
            [values[end] for end in endpoints],
        )
        if np.abs(interpolated - values[interior]).max() > error + 1e-10:
            retained.append(i)
    return sorted({*retained, len(times) - 1})


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(-12, 12), min_size=1),
    st.sampled_from([0, 0.3, 0.5]),
)
def test_swinging_door_matches_reference_implementation(points, error):
    times = sorted(points)
    values = [points[ts] / 10 for ts in sorted(points)]
    assert list(select_retained_indices(times, values, error)) == reference_compression(
        times, values, error
    )


@pytest.mark.parametrize("error", [0.5, 3.0])
def test_reconstructs_all_sample_points_within_error_bound(
    spark, database, odd_dir, error
):
    result_df = compression.compress_history(
        database, Exports(spark, odd_dir).readings, error
    )
    rows = sorted(collect_tuples(result_df))
    daily_series = defaultdict(list)
    points_query = """
        SELECT sensor_id, unit, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS parsed, max(value)
        FROM readings
        WHERE isfinite(value) AND sensor_id || unit IS NOT NULL
          AND strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = timestamp
        GROUP BY ALL"""
    assert_same_rows([row[:4] for row in rows], run_duckdb_query(points_query, odd_dir))
    for sensor_id, unit, ts, *rest in rows:
        daily_series[sensor_id, unit, ts.date()].append(
            ((ts - START).total_seconds(), *rest)
        )
    for series in daily_series.values():
        times, values, is_retained, reconstructed = map(np.array, zip(*series))
        assert list(np.flatnonzero(is_retained)) == reference_compression(
            times, values, error
        )
        assert reconstructed == pytest.approx(
            np.interp(times, times[is_retained], values[is_retained])
        )

    retained_rows = [row[:4] for row in rows if row[4]]
    max_abs_error = max(abs(row[5] - row[3]) for row in rows)
    assert max_abs_error <= error + 1e-9 and len(retained_rows) < len(rows) / 2
    assert_same_rows(database.read(compression.COMPRESSED_HISTORY), retained_rows)
    expected_report = (
        len(rows),
        len(retained_rows),
        len(retained_rows) / len(rows),
        error,
        max_abs_error,
    )
    assert_same_rows(database.read(compression.COMPRESSION_REPORT), [expected_report])


def test_retains_values_too_large_to_interpolate(spark, database):
    values = [0.0, 1e17, 2e17, 3.1e17, 1.7e308, -1.7e308, 0.0, 1.7e308, 1.0, 1.0, 1.0]
    rows = [temperature_reading("t", 7 * i, value) for i, value in enumerate(values)]
    actual = collect_tuples(
        compression.compress_history(database, readings_of(spark, rows))
    )
    assert (
        all(row[3] == row[5] for row in actual)
        and sum(row[4] for row in actual) == len(rows) - 1
    )


def test_reconstructs_values_at_arbitrary_timestamps_from_stored_points(
    spark, database
):
    rows = [
        temperature_reading("t", 0, 0.0),
        temperature_reading("t", 100, 1.0),
        temperature_reading("t", 100 + 4 * 86_400, 9.0),
    ]
    compression.compress_history(database, readings_of(spark, rows))
    expected = {-1: None, 0: 0.0, 25: 0.25, 100 + 86_400: 3.0, 5 * 86_400: None}
    schema = "sensor_id STRING, unit STRING, measured_at TIMESTAMP_NTZ"
    requested_df = create_local_dataframe(
        spark, schema, [("t", "°C", datetime_at(ts)) for ts in expected]
    )
    assert_same_rows(
        compression.reconstruct_values(database, requested_df),
        [
            ("t", "°C", datetime_at(ts), ts == 0, value)
            for ts, value in expected.items()
        ],
    )


def test_udtf_runs_from_sql_on_partitions_spanning_multiple_arrow_batches(spark):
    spark.udtf.register(
        "thin", swinging_door("side BIGINT, at BIGINT, value DOUBLE", 0.5, 1_000)
    )
    peaks_query = "SELECT id % 2 AS side, id DIV 2 AS at, -abs(at - 20) * 2D AS value FROM range(100)"
    with settings_applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = spark.sql(
            f"SELECT side, at FROM thin(TABLE({peaks_query}) PARTITION BY side ORDER BY at)"
        )
        assert_same_rows(
            result_df, [(side, ts) for side in (0, 1) for ts in (0, 20, 49)]
        )


def test_accepts_empty_input_and_rejects_negative_error_bound(spark, database):
    assert compression.compress_history(database, readings_of(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        compression.compress_history(database, readings_of(spark, []), -0.1)
