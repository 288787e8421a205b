"""Boundary tests for each job, using small inputs and manually calculated expected results."""

import math
from datetime import date

import pytest

from frostline import model
from frostline.jobs import JOBS
from tests.helpers import (
    NAN,
    assert_same_rows,
    temperature_reading,
    humidity_reading,
    datetime_at,
    encode_payload,
    timestamp_at,
    write_rows,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400
WEEK = 7 * DAY
TUESDAY = date(2025, 3, 25)
WEDNESDAY = date(2025, 3, 26)
# Location A has temperature sensors a and b and humidity sensor h. Sensor n has a null location.
SENSORS = [(sensor_id, "A", "temperature") for sensor_id in "aab"]
SENSORS += [("h", "A", "humidity"), ("n", None, "temperature")]
SCHEMAS = {
    "sensors": model.SENSOR_SCHEMA,
    "sensors_next": model.SENSOR_SCHEMA,
    "readings": model.READING_SCHEMA,
    "readings_next": model.READING_SCHEMA,
    "reading_messages": model.MESSAGE_SCHEMA,
    "sensor_changes": model.SENSOR_CHANGE_SCHEMA,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner. Omitted tables are empty, except ``sensors``, which uses ``SENSORS``."""

    def run_job(job_name: str, **tables):
        for table, schema in SCHEMAS.items():
            rows = tables.get(table, SENSORS if table == "sensors" else [])
            write_rows(tmp_path / f"{table}.parquet", schema, rows)
        return JOBS[job_name](spark, str(tmp_path))

    return run_job


def make_temperature_series(
    sensor_id: str, values: dict[int, float | None]
) -> list[tuple]:
    return [
        temperature_reading(sensor_id, second, value)
        for second, value in values.items()
    ]


def messages(*arrivals: tuple[float, tuple]) -> list[tuple]:
    return [
        (0, offset, datetime_at(arrival_time), encode_payload(row))
        for offset, (arrival_time, row) in enumerate(arrivals)
    ]


def make_sensor_change(
    sequence_number: int, second: int, sensor_id: str, location: str | None = None
) -> tuple:
    change_fields = (
        ("upsert", location, "temperature") if location else ("delete", None, None)
    )
    return (
        sequence_number,
        datetime_at(second),
        change_fields[0],
        sensor_id,
        *change_fields[1:],
    )


def test_reporting_gap_must_exceed_fifteen_minutes(run):
    readings = make_temperature_series(
        "x", {0: 1.0, 900: None, 1_801: NAN}
    ) * 2 + make_temperature_series("a", {5_000: 1.0})
    gaps_df = run("reporting_gaps", readings=readings)
    assert_same_rows(gaps_df, [("x", datetime_at(900), datetime_at(1_801), 901)])


def test_blind_spot_must_exceed_fifteen_minutes_within_reporting_week(run):
    readings = make_temperature_series(
        "a", {-1: 1.0, 900: 1.0, 1_200: NAN, WEEK + 5: 1.0}
    )
    readings += make_temperature_series(
        "b", {1_801: 1.0, WEEK - 900: 1.0}
    ) + make_temperature_series("n", {0: 1.0})
    assert_same_rows(
        run("location_blind_spots", readings=readings),
        [
            ("A", datetime_at(900), datetime_at(1_801), 901),
            ("A", datetime_at(1_801), datetime_at(WEEK - 900), WEEK - 2_701),
        ],
    )


def test_last_seen_flags_sensors_inactive_for_over_thirty_minutes(run):
    readings = make_temperature_series(
        "a", {WEEK - 1_800: 1.0, WEEK: 9.0}
    ) + make_temperature_series("a", {WEEK - 1_800: NAN})
    readings += make_temperature_series("b", {WEEK - 1_801: None})
    assert_same_rows(
        run("sensor_last_seen", readings=readings),
        [
            ("a", datetime_at(WEEK - 1_800), NAN, False),
            ("b", datetime_at(WEEK - 1_801), None, True),
            ("h", None, None, True),
            ("n", None, None, True),
        ],
    )


def test_schedule_grid_uses_half_open_intervals(run):
    readings = make_temperature_series(
        "a", dict.fromkeys([-1, 0, 599, 600, WEEK - 1, WEEK])
    )
    expected_counts = {0: 2, 600: 1, WEEK - 600: 1}
    assert_same_rows(
        run("reading_schedule_grid", readings=readings, sensors=SENSORS[:2]),
        [
            ("a", timestamp_at(tick), expected_counts.get(tick, 0))
            for tick in range(0, WEEK, 600)
        ],
    )


def test_excursion_excludes_threshold_values_and_spans_midnight(run):
    values = {
        0: 10.0,
        DAY - 1: 10.01,
        DAY: 12.0,
        DAY + 1: NAN,
        3 * DAY: -5.01,
        4 * DAY: -5.0,
    }
    readings = make_temperature_series("x", values) + make_temperature_series(
        "x", {DAY: 1.0, 5 * DAY: -6.0}
    )
    assert_same_rows(
        run("temperature_excursions", readings=readings),
        [
            (
                "x",
                datetime_at(DAY - 1),
                datetime_at(DAY),
                datetime_at(3 * DAY),
                "above",
                2,
                12.0,
            ),
            (
                "x",
                datetime_at(3 * DAY),
                datetime_at(3 * DAY),
                datetime_at(4 * DAY),
                "below",
                1,
                -5.01,
            ),
            ("x", datetime_at(5 * DAY), datetime_at(5 * DAY), None, "below", 1, -6.0),
        ],
    )


def test_incident_spans_gaps_of_up_to_fifteen_minutes(run):
    readings = make_temperature_series(
        "a", {0: 11.0, 400: 1.0, 1_801: 12.0, 2_000: 10.0}
    ) + make_temperature_series("b", {900: 13.0})
    assert_same_rows(
        run(
            "location_incidents",
            readings=readings + make_temperature_series("n", {0: 50.0}),
        ),
        [
            ("A", datetime_at(0), datetime_at(900), 2, 13.0),
            ("A", datetime_at(1_801), datetime_at(1_801), 1, 12.0),
        ],
    )


def test_stuck_run_requires_six_points_and_sixty_minutes(run):
    start = DAY - 1_000
    readings = make_temperature_series(
        "stuck", {start + 720 * n: -0.0 if n else 0.0 for n in range(6)}
    )
    readings += make_temperature_series(
        "short", dict.fromkeys([0, 1, 2, 3, 4, HOUR - 1], 2.0)
    )
    readings += (
        make_temperature_series("few", dict.fromkeys([0, 1, 2, 3, HOUR], 2.0)) * 2
    )
    stuck_runs_df = run("stuck_sensor_runs", readings=readings)
    assert_same_rows(
        stuck_runs_df,
        [("stuck", datetime_at(start), datetime_at(start + HOUR), 6, 0.0)],
    )


def test_climate_statistics_keep_null_locations_and_exclude_wrong_units(run):
    readings = make_temperature_series(
        "a", {0: 1.0, 1: 2.0, 2: NAN}
    ) + make_temperature_series("b", {0: 4.0, 1: 9.0})
    readings += [
        temperature_reading("n", 0, 7.0),
        temperature_reading("h", 0, 99.0),
        humidity_reading("a", 0, 99.0),
    ]
    assert_same_rows(
        run("location_climate_statistics", readings=readings),
        [
            ("A", "temperature", 2, 4, 1.0, 9.0, 4.0, 3.0, math.sqrt(38 / 3)),
            (None, "temperature", 1, 1, 7.0, 7.0, 7.0, 7.0, None),
        ],
    )


def test_rollup_splits_at_midnight_and_distinguishes_null_keys_from_totals(run):
    readings = make_temperature_series(
        "a", {DAY - 1: 1.0, DAY: 3.0}
    ) + make_temperature_series("n", {DAY: 8.0, DAY + 1: NAN})
    assert_same_rows(
        run("daily_temperature_rollup", readings=readings),
        [
            ("location_day", "A", TUESDAY, 1, 1.0, 1.0, 1.0),
            ("location_day", "A", WEDNESDAY, 1, 3.0, 3.0, 3.0),
            ("location_day", None, WEDNESDAY, 1, 8.0, 8.0, 8.0),
            ("location", "A", None, 2, 1.0, 2.0, 3.0),
            ("location", None, None, 1, 8.0, 8.0, 8.0),
            ("day", None, TUESDAY, 1, 1.0, 1.0, 1.0),
            ("day", None, WEDNESDAY, 2, 3.0, 5.5, 8.0),
            ("all", None, None, 3, 1.0, 4.0, 8.0),
        ],
    )


def test_warmest_sensors_break_ties_by_lowest_id_and_earliest_time(run):
    sensors = [(sensor_id, None, "temperature") for sensor_id in "abcZ"]
    readings = [
        temperature_reading(sensor_id, second, 5.0)
        for sensor_id in "abcZ"
        for second in (9, 3)
    ]
    assert_same_rows(
        run(
            "warmest_sensors_per_location",
            sensors=sensors,
            readings=[*readings, temperature_reading("c", 0, NAN)],
        ),
        [
            (None, rank, sensor_id, 5.0, datetime_at(3))
            for rank, sensor_id in enumerate("Zab", start=1)
        ],
    )


def test_mean_kinetic_temperature_includes_values_up_to_one_hundred(run):
    readings = make_temperature_series(
        "n", {0: -100.0, DAY - 1: 100.0, 5: 100.01, DAY: 4.0}
    )
    mean = (math.exp(-10_000 / 173.15) + math.exp(-10_000 / 373.15)) / 2
    assert_same_rows(
        run("mean_kinetic_temperature", readings=readings),
        [
            (None, TUESDAY, 2, 0.0, -10_000 / math.log(mean) - 273.15),
            (None, WEDNESDAY, 1, 4.0, 4.0),
        ],
    )


def test_dew_point_equals_temperature_at_saturation(run):
    readings = make_temperature_series(
        "a", {HOUR - 1: 60.0, HOUR: 5.0, 2 * HOUR: 60.5}
    ) + make_temperature_series("n", {0: 1.0})
    readings += [
        humidity_reading("h", hour * HOUR, value)
        for hour, value in enumerate([100, 0, 50, 40])
    ]
    assert_same_rows(
        run("hourly_climate_and_dew_point", readings=readings),
        [
            ("A", datetime_at(0), 60.0, 100.0, 60.0),
            ("A", datetime_at(HOUR), 5.0, 0.0, None),
            ("A", datetime_at(2 * HOUR), 60.5, 50.0, None),
            ("A", datetime_at(3 * HOUR), None, 40.0, None),
        ],
    )


def test_humidity_asof_join_has_thirty_minute_tolerance_across_midnight(run):
    start = DAY - 600
    expected_humidity = {
        start - 1: None,
        start: 60.0,
        start + 1_800: 60.0,
        start + 1_801: None,
    }
    readings = make_temperature_series(
        "a", dict.fromkeys(expected_humidity, 1.0)
    ) + make_temperature_series("n", {start: 1.0})
    readings += [
        humidity_reading("h", start, 50.0),
        humidity_reading("h", start, 60.0),
        humidity_reading("h", start + 1, NAN),
    ]
    assert_same_rows(
        run("humidity_at_temperature_reading", readings=readings),
        [
            ("A", f"a@{t}", "a", datetime_at(t), 1.0, h and datetime_at(start), h)
            for t, h in expected_humidity.items()
        ],
    )


def test_time_in_range_forward_fills_ten_minutes_and_splits_at_midnight(run):
    readings = make_temperature_series(
        "x", {0: -5.0, 100: -5.5, 1_000: 10.0, DAY - 200: 11.0, DAY - 100: NAN}
    )
    assert_same_rows(
        run("daily_time_in_range", readings=readings),
        [("x", TUESDAY, 600, 700, 200), ("x", WEDNESDAY, 0, 0, 400)],
    )


def test_rolling_hour_window_excludes_lower_bound(run):
    start = DAY - 1_000
    readings = make_temperature_series(
        "x", {start: 8.0, start + HOUR - 1: 2.0, start + HOUR: 4.0, 3 * DAY: 1.0}
    )
    assert_same_rows(
        run(
            "rolling_hour_temperature",
            readings=readings + make_temperature_series("x", {start: 7.0}),
        ),
        [
            ("x", datetime_at(start), 8.0, 1, 8.0, 8.0, None),
            ("x", datetime_at(start + HOUR - 1), 2.0, 2, 5.0, 8.0, -6.0),
            ("x", datetime_at(start + HOUR), 4.0, 2, 3.0, 4.0, 2.0),
            ("x", datetime_at(3 * DAY), 1.0, 1, 1.0, 1.0, -3.0),
        ],
    )


def test_resample_interpolates_gaps_of_up_to_sixty_minutes(run):
    start = DAY - 1_200
    readings = make_temperature_series(
        "x", {start: 0.0, start + HOUR: 6.0, start + 2 * HOUR + 1: 9.0}
    )
    assert_same_rows(
        run("resample_temperature", readings=readings),
        [
            ("x", datetime_at(start + 600 * step), float(step), 0 < step < 6)
            for step in range(7)
        ],
    )


def test_drift_requires_three_sensors_and_twelve_hours(run):
    sensors = [(sensor_id, "A", "temperature") for sensor_id in "abcd"]
    hours_by_sensor = {"a": range(13), "b": range(13), "c": range(12), "d": range(11)}
    readings = [
        temperature_reading(
            sensor_id, hour * HOUR, hour / 24 if sensor_id == "c" else 0.0
        )
        for sensor_id, hours in hours_by_sensor.items()
        for hour in hours
    ]
    assert_same_rows(
        run("sensor_drift", sensors=sensors, readings=readings),
        [
            ("A", "a", 12, 0.0, 0.0),
            ("A", "b", 12, 0.0, 0.0),
            ("A", "c", 12, 5.5 / 24, 1.0),
        ],
    )


def test_dedupe_keeps_latest_row_per_id_and_prefers_nan_on_ties(run):
    tied_rows = [
        ("r", "a", timestamp_at(1), 9.0, "z"),
        ("r", None, timestamp_at(1), NAN, None),
    ]
    other_rows = [
        ("R", "a", None, None, None),
        ("", "a", None, 1.0, None),
        ("", "a", None, 1.0, None),
    ]
    assert_same_rows(
        run(
            "dedupe_readings",
            readings=[("r", "z", None, NAN, "z"), *tied_rows, *other_rows],
        ),
        [(*tied_rows[1], 3), *((*row, 1) for row in other_rows)],
    )


def test_placement_history_uses_last_change_per_timestamp(run):
    changes = [
        make_sensor_change(2, 0, "a", "B"),
        make_sensor_change(1, 0, "a", "X"),
        make_sensor_change(3, DAY, "a", "B"),
    ]
    changes += [
        make_sensor_change(4, 2 * DAY, "a"),
        make_sensor_change(5, 3 * DAY, "a", "B"),
        make_sensor_change(6, 0, "absent"),
    ]
    assert_same_rows(
        run("sensor_placement_history", sensor_changes=changes + changes[:1]),
        [
            ("a", datetime_at(0), datetime_at(2 * DAY), "B", "temperature"),
            ("a", datetime_at(3 * DAY), None, "B", "temperature"),
        ],
    )


def test_reading_at_move_timestamp_is_assigned_to_new_location(run):
    readings = make_temperature_series(
        "a", {99: 1.0, 100: 2.0, DAY: NAN, 2 * DAY: 9.0}
    ) + make_temperature_series("n", {0: None})
    changes = [
        make_sensor_change(1, 100, "a", "B"),
        make_sensor_change(2, 2 * DAY, "a"),
    ]
    assert_same_rows(
        run("max_temperature_by_placement", readings=readings, sensor_changes=changes),
        [("A", 1, 1.0), ("B", 2, NAN), (None, 1, None)],
    )


def test_stream_refresh_reassigns_history_after_sensor_move(run):
    cutoff = WEEK + 3 * HOUR
    message_rows = messages(
        (cutoff - 1, temperature_reading("a", 0, 7.0)),
        (cutoff, temperature_reading("a", 0, 1.0)),
        (cutoff, temperature_reading("n", 0, NAN)),
    )
    updated_sensors = [("a", "B", "temperature"), SENSORS[-1]]
    assert_same_rows(
        run(
            "stream_refresh_after_sensor_move",
            reading_messages=message_rows,
            sensors_next=updated_sensors,
        ),
        [(1, "A", 7.0), (2, "B", 7.0), (2, None, NAN)],
    )


def test_validation_reports_first_failing_rule(run):
    expected_statuses = {
        ("", None, None, None, None): "missing_id",
        ("r", "x", None, None, None): "unknown_sensor",
        ("r", "a", "2025-02-30T00:00:00Z", NAN, None): "bad_timestamp",
        ("r", "a", timestamp_at(0), NAN, None): "bad_value",
        humidity_reading("a", 0, 99.0): "wrong_unit",
        temperature_reading("n", 0, 10.01): "out_of_range",
        temperature_reading("a", 0, -5.0): "ok",
        humidity_reading("h", 0, 70.0): "ok",
    }
    validated_df = run("validate_readings", readings=list(expected_statuses))
    assert_same_rows(
        validated_df, [(*row, status) for row, status in expected_statuses.items()]
    )


def test_untrusted_maximum_reports_reason_and_sensor(run):
    readings = (
        make_temperature_series("a", {0: 100.0, 1: 85.0})
        + make_temperature_series("b", {0: 100.01})
        + make_temperature_series("n", {0: NAN})
    )
    assert_same_rows(
        run("trusted_max_temperature", readings=readings),
        [
            ("A", 100.01, 100.0, 2, "error_code", "b"),
            (None, NAN, None, 1, "bad_value", "n"),
        ],
    )


def test_profile_counts_nans_and_signed_zeros_as_one_distinct_value_each(run):
    values = [NAN, NAN, 0.0, -0.0, 0.0, None]
    assert_same_rows(
        run(
            "profile_readings", readings=[("", None, str(v), v, "😀°") for v in values]
        ),
        [
            ("reading_id", 6, 0, 1, 6, 0),
            ("sensor_id", 6, 6, 0, 0, None),
            ("timestamp", 6, 0, 4, 2, 4),
            ("value", 6, 1, 2, 3, None),
            ("unit", 6, 0, 1, 6, 2),
        ],
    )


def test_outlier_must_exceed_modified_z_score_threshold(run):
    values = [-5.19, -1.0, -1.0, 0.0, 0.0, 0.0, 1.0, 1.0, 5.18, NAN]
    readings = make_temperature_series(
        "x", dict(enumerate(values))
    ) + make_temperature_series("flat", {0: 1.0, 1: 1.0, 2: 99.0})
    outliers_df = run("outlier_readings", readings=readings)
    assert_same_rows(
        outliers_df, [(*temperature_reading("x", 0, -5.19), 0.0, 1.0, 0.6745 * -5.19)]
    )


def test_repaired_sensor_ids_are_padded_to_at_least_three_digits(run):
    raw_ids = [" SENSOR_07 ", "sensor00012345", "sensor--1", "sensor-007", None]
    readings = [
        temperature_reading(sensor_id, 0, 1.0) for sensor_id in raw_ids + raw_ids[:1]
    ]
    assert_same_rows(
        run(
            "repair_sensor_ids", readings=readings, sensors=[("sensor-007", None, None)]
        ),
        [
            (" SENSOR_07 ", 2, "sensor-007", True),
            ("sensor00012345", 1, "sensor-12345", False),
            ("sensor--1", 1, None, False),
        ],
    )


def test_sensor_type_audit_counts_null_as_distinct_value(run):
    sensors = [*SENSORS[:2], ("a", None, None), ("h", "A", "Humidity")]
    readings = [
        temperature_reading("a", 0, 1.0),
        humidity_reading("a", 0, None),
        temperature_reading("h", 0, 1.0),
    ]
    assert_same_rows(
        run("sensor_type_audit", sensors=sensors, readings=readings),
        [("a", 3, 2, 2, 2, 1, 1, True), ("h", 1, 1, 1, 1, 1, 0, False)],
    )


def test_exports_are_compared_as_sets(run):
    updated_sensors = [
        SENSORS[0],
        ("b", None, "temperature"),
        SENSORS[2],
        ("h", "A", None),
        ("z", "A", None),
    ]
    assert_same_rows(
        run("sensor_export_diff", sensors_next=[*updated_sensors, (None, "A", None)]),
        [("b", "moved"), ("h", "retyped"), ("n", "removed"), ("z", "added")],
    )


def test_payload_profile_infers_types_for_top_level_fields_only(run):
    # The malformed payloads are synthetic test data.
    payloads = [
        b'{"value": NaN, "x": {"unit": 1}}',
        b'{"value": "1"}',
        b"{}",
        b"[1]",
        None,
    ]
    message_rows = [
        (0, offset, datetime_at(offset), payload)
        for offset, payload in enumerate(payloads)
    ]
    assert_same_rows(
        run("payload_field_census", reading_messages=message_rows),
        [
            ("value", "number", 1, datetime_at(0), datetime_at(0), True),
            ("x", "object", 1, datetime_at(0), datetime_at(0), False),
            ("value", "string", 1, datetime_at(1), datetime_at(1), True),
            (None, "unreadable", 2, datetime_at(3), datetime_at(4), False),
        ],
    )


def test_offset_gaps_are_detected_per_partition(run):
    positions = [(0, 5), (0, 6), (0, 8), (0, 20_000), (1, 7)]
    message_rows = [
        (*position, datetime_at(second), None)
        for second, position in enumerate(positions)
    ]
    assert_same_rows(
        run("topic_offset_gaps", reading_messages=message_rows),
        [
            (0, 7, 7, 1, datetime_at(1), datetime_at(2)),
            (0, 9, 19_999, 19_991, datetime_at(2), datetime_at(3)),
        ],
    )


def test_lateness_must_exceed_ten_minutes_and_ties_are_not_out_of_order(run):
    arrivals = [(600, 0), (700.5, 100), (700.5, 50), (800, 801), (801, 801), (900, 800)]
    message_rows = messages(
        *(
            (arrival_time, temperature_reading("x", event_time, None))
            for arrival_time, event_time in arrivals
        )
    )
    assert_same_rows(
        run("reading_lateness", reading_messages=message_rows),
        [("x", 6, 2, 1, 650.5, 1)],
    )


def test_reconciliation_is_null_safe_and_nan_safe(run):
    unchanged = ("same", None, None, NAN, None)
    changed = temperature_reading("a", 0, 1.0)
    readings = [
        unchanged,
        unchanged,
        changed,
        temperature_reading("file", 0, 1.0),
        ("", "a", None, None, None),
    ]
    message_rows = messages(
        (0, unchanged),
        (0, changed),
        (0, temperature_reading("a", 0, 2.0)),
        (0, temperature_reading("topic", 0, 1.0)),
    )
    assert_same_rows(
        run(
            "reconcile_file_and_topic", readings=readings, reading_messages=message_rows
        ),
        [
            ("same", 2, 1, "same"),
            ("a@0", 1, 2, "differs"),
            ("file@0", 1, 0, "file_only"),
            ("topic@0", 0, 1, "topic_only"),
        ],
    )


def test_daily_compliance_requires_readings_in_every_slot(run):
    readings = make_temperature_series(
        "a", dict.fromkeys(range(0, 2 * DAY - 600, 600), 10.0)
    )
    readings += make_temperature_series("n", {0: 99.0, 1: -5.01})
    message_rows = messages(
        (0, temperature_reading("a", 0, 50.0)), (1, temperature_reading("b", 599, -5.0))
    )
    report_df = run(
        "daily_compliance_report",
        readings=readings,
        readings_next=make_temperature_series("n", {0: 1.0}),
        reading_messages=message_rows,
    )
    assert_same_rows(
        report_df,
        [
            ("A", TUESDAY, 145, -5.0, 10.0, 144, 0, "compliant"),
            ("A", WEDNESDAY, 143, 10.0, 10.0, 143, 0, "incomplete"),
            (None, TUESDAY, 2, -5.01, 1.0, 1, 1, "breach"),
        ],
    )


def test_retention_keeps_reading_at_cutoff_and_merges_late_data_into_hourly_summary(
    run,
):
    cutoff = 6 * DAY
    readings = make_temperature_series("a", {0: 1.0, 1: NAN, cutoff: 5.0}) + [
        ("r", "a", "2025-03-25", None, "°C")
    ]
    assert_same_rows(
        run(
            "retire_old_readings",
            readings=readings,
            readings_next=make_temperature_series("a", {HOUR - 1: 4.0}),
        ),
        [
            ("summary", "a", "°C", datetime_at(0), 3, 2, 1.0, 2.5, NAN),
            ("raw", "a", "°C", datetime_at(cutoff), 1, 1, 5.0, 5.0, 5.0),
            ("raw", "a", "°C", None, 1, 0, None, None, None),
        ],
    )
