"""Tests for how batch jobs update their tables across runs."""

import json
from collections import Counter
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from frostline import model
from frostline.plans import daily, registry, upserts
from frostline.plans.audit import audit_database, preview_database
from frostline.plans.batch import run_batch_job, run_batch_sql_job
from frostline.plans.enrichment import create_enriched_view
from frostline.plans.segments import read_stored_readings
from frostline.plans.star import DIM_SENSORS, FACT_READINGS, WAREHOUSE_TEMPERATURE
from frostline.sources.database import Table
from frostline.sources.reports import create_local_dataframe
from tests.helpers import (
    NAN,
    assert_same_rows,
    temperature_reading,
    datetime_at,
    readings_of,
    make_sensors_df,
    timestamp_at,
    collect_tuples,
    write_rows,
)
from tests.star_rows import (
    FIRST_MAXIMA,
    FIRST_BATCH,
    OVERALL_MAXIMA,
    SECOND_MAXIMA,
    SECOND_BATCH,
    SENSORS,
)

DAY = 86_400


@pytest.mark.parametrize("job", [run_batch_job, run_batch_sql_job])
def test_table_state_after_rerun_selective_refresh_and_failure(database, tmp_path, job):
    sensors_path = write_rows(
        tmp_path / "the sensors.parquet", model.SENSOR_SCHEMA, SENSORS
    )
    readings_path = tmp_path / "readings.parquet"

    def run_job(rows: list[tuple], refresh: list[str] | None = None) -> None:
        job(
            database,
            sensors_path,
            write_rows(readings_path, model.READING_SCHEMA, rows),
            refresh,
        )

    def assert_stored(rows: list[tuple], maxima: list[tuple]) -> None:
        assert_same_rows(database.read(FACT_READINGS), rows)
        assert_same_rows(database.read(WAREHOUSE_TEMPERATURE), maxima)

    run_job(FIRST_BATCH)
    assert_stored(FIRST_BATCH, FIRST_MAXIMA)
    run_job(SECOND_BATCH)
    assert_stored(SECOND_BATCH, SECOND_MAXIMA)

    all_readings = FIRST_BATCH + SECOND_BATCH
    run_job(all_readings, refresh=[FACT_READINGS.name])
    assert_stored(all_readings, SECOND_MAXIMA)
    run_job([], refresh=[WAREHOUSE_TEMPERATURE.name])
    assert_stored(all_readings, OVERALL_MAXIMA)

    # Simulate a corrupt export.
    readings_path.write_bytes(b"PAR1 cut off")
    with pytest.raises((PySparkException, Py4JJavaError)):
        job(database, sensors_path, str(readings_path))
    assert_stored(all_readings, OVERALL_MAXIMA)
    assert_same_rows(
        audit_database(database.spark, database.name),
        [
            (DIM_SENSORS.name, DIM_SENSORS.comment, len(SENSORS)),
            (FACT_READINGS.name, FACT_READINGS.comment, len(all_readings)),
            (
                WAREHOUSE_TEMPERATURE.name,
                WAREHOUSE_TEMPERATURE.comment,
                len(OVERALL_MAXIMA),
            ),
        ],
    )


def test_unknown_refresh_table_fails_fast(database):
    with pytest.raises(ValueError, match="fact_reading'"):
        run_batch_job(
            database, "unread", "unread", refresh=["dim_sensors", "fact_reading"]
        )
    assert not database.exists(DIM_SENSORS)


def test_view_is_not_materialized_and_empty_database_can_be_audited(spark, database):
    create_enriched_view(
        readings_of(spark, SECOND_BATCH), make_sensors_df(spark, SENSORS), "enriched"
    )
    assert_same_rows(
        spark.sql("SELECT location FROM enriched"), [("A",), ("B",), ("E",)]
    )
    assert collect_tuples(audit_database(spark, database.name)) == []
    assert collect_tuples(preview_database(spark, database.name)) == []


def test_preview_returns_untruncated_rows(spark, database):
    rows_by_table = {
        "many": [("a" * 5_000, None), ("b", 2.5), ("c", 3.5)],
        "none": [],
        "one": [(None, None)],
    }
    for name, rows in rows_by_table.items():
        database.replace(
            Table(name, ""),
            create_local_dataframe(spark, "text STRING, number DOUBLE", rows),
        )

    preview = collect_tuples(preview_database(spark, database.name))
    assert [row[:2] for row in preview] == [("many", 1), ("many", 2), ("one", 1)]
    row_counts = Counter(
        (name, tuple(json.loads(text).values())) for name, _, text in preview
    )
    assert row_counts <= Counter(
        (name, row) for name, rows in rows_by_table.items() for row in rows
    )


def test_merge_export_is_idempotent(spark, database):
    existing = (
        [temperature_reading("a", 0, 1.0)] * 2
        + [temperature_reading("b", 0, 1.0)] * 2
        + [(None,) * 5]
    )
    rejected = [("", "a", None, 1.0, None), (None, "a", None, 1.0, None)]
    export = [
        temperature_reading("a", 0, 2.0),
        temperature_reading("a", 0, NAN),
        temperature_reading("c", 0, None),
        *rejected,
    ]
    database.replace(FACT_READINGS, readings_of(spark, existing))
    for _ in range(2):
        upserts.merge_export(database, readings_of(spark, export), "monday")

    assert_same_rows(read_stored_readings(database), [*existing[2:], *export[1:3]])
    assert_same_rows(
        database.read(upserts.REJECTED_READINGS), [(*row, "monday") for row in rejected]
    )


def test_late_arriving_change_does_not_override_newer_upsert_or_delete(spark, database):
    newer_changes = [
        (1, datetime_at(200), "upsert", "moved", "new", "temperature"),
        (2, datetime_at(200), "delete", "gone", None, None),
    ]
    older_changes = [
        (3, datetime_at(100), "upsert", sensor_id, "old", "humidity")
        for sensor_id in ("moved", "gone")
    ]
    unchanged = [("kept", "A", None)] * 2 + [(None, None, None)]
    database.replace(
        DIM_SENSORS, make_sensors_df(spark, [("gone", "A", "humidity"), *unchanged])
    )
    for batch in (newer_changes, older_changes, older_changes):
        registry.apply_changes(
            database, create_local_dataframe(spark, model.SENSOR_CHANGE_SCHEMA, batch)
        )
    assert_same_rows(
        database.read(DIM_SENSORS), [("moved", "new", "temperature"), *unchanged]
    )


def test_daily_maximum_overwrites_only_affected_partitions(spark, database):
    sensors_df = make_sensors_df(spark, SENSORS)

    def update_and_list_files(rows: list[tuple]) -> set[str]:
        daily.update_daily_maximum(database, readings_of(spark, rows), sensors_df)
        return set(database.read(daily.DAILY_MAXIMUM).inputFiles())

    files_before = update_and_list_files(
        [
            temperature_reading("s1", 0, 1.0),
            temperature_reading("s1", DAY, 5.0),
            temperature_reading("s4", DAY, 2.0),
        ]
    )
    files_after = update_and_list_files(
        [temperature_reading("s1", DAY, 4.0), temperature_reading("s4", DAY, 3.0)]
    )
    assert (
        files_before & files_after
        == {file for file in files_before if "day=2025-03-25" in file}
        != set()
    )
    tuesday = date(2025, 3, 25)
    wednesday = date(2025, 3, 26)
    assert_same_rows(
        database.read(daily.DAILY_MAXIMUM),
        [("A", 1.0, tuesday), ("A", 5.0, wednesday), ("B", 3.0, wednesday)],
    )


def test_rerun_overwrites_entire_archive(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    rows = [temperature_reading("a", DAY - 1, 1.0)] * 2 + [
        ("x", "a", timestamp_at(0) + " ", 1.0, None)
    ]
    daily.write_archive(
        readings_of(spark, [temperature_reading("a", DAY, 1.0), *rows]),
        str(archive_dir),
    )
    daily.write_archive(readings_of(spark, rows), str(archive_dir))

    assert len(list(archive_dir.glob("day=*"))) == 2
    days = [date(2025, 3, 25), date(2025, 3, 25), None]
    assert_same_rows(
        daily.read_archive(spark, str(archive_dir)),
        [(*row, day) for row, day in zip(rows, days, strict=True)],
    )
