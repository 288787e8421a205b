"""The compliance job recomputes only stale days and matches the result of a full refresh."""

from dataclasses import dataclass, field, replace

import pytest
from pyspark.sql import functions as F

from frostline.model import SENSOR_CHANGE_SCHEMA
from frostline.operators import joins
from frostline.plans import compliance, freshness
from frostline.plans.compliance import CURATED_TEMPERATURES, DAILY_COMPLIANCE
from frostline.plans.retention import retire_readings
from frostline.plans.segments import append_export, overwrite_readings
from frostline.sources.database import Database
from frostline.sources.reports import create_local_dataframe
from frostline.sources.topics import FileTopic
from frostline.streaming.compaction import compact_readings
from tests.helpers import (
    temperature_reading,
    make_messages_df,
    datetime_at,
    encode_payload,
    readings_of,
    make_sensors_df,
    collect_tuples,
)

DAY = 86_400
DAYS = ["2025-03-25", "2025-03-26", "2025-03-27"]
# Maps (location, day of month) to (point count, maximum temperature).
FIRST_REPORT = {("A", 25): (1, 1.0), ("A", 26): (1, 2.0), ("A", 27): (1, 3.0)}


@dataclass
class WarehouseHarness:
    """A single-sensor warehouse whose inputs tests can modify between runs."""

    database: Database
    export: list = field(default_factory=list)
    changes: list = field(default_factory=list)
    location: str = "A"

    def inputs(self) -> tuple:
        spark = self.database.spark
        return (
            [readings_of(spark, self.export)],
            make_sensors_df(spark, [("t", self.location, "temperature")]),
            create_local_dataframe(spark, SENSOR_CHANGE_SCHEMA, self.changes),
        )

    def refresh(self) -> list[str]:
        return compliance.refresh_report(self.database, *self.inputs())

    def append(self, *readings: tuple) -> None:
        append_export(self.database, readings_of(self.database.spark, readings))

    def report(self) -> dict:
        rows = collect_tuples(self.database.read(DAILY_COMPLIANCE))
        report = {
            (location, day.day): (count, max_temp)
            for location, day, count, _, max_temp, *_ in rows
        }
        assert len(report) == len(rows)
        return report


@pytest.fixture
def site(spark, database) -> WarehouseHarness:
    history = [temperature_reading("t", day * DAY, day + 1.0) for day in range(3)]
    overwrite_readings(database, readings_of(spark, history))
    site = WarehouseHarness(database)
    assert site.refresh() == DAYS and site.report() == FIRST_REPORT
    return site


def test_late_reading_reprocesses_only_its_segment_and_day(site, monkeypatch):
    def spy_digests(readings_df, *keys):
        if keys:
            hashed_row_counts.append(readings_df.count())
        return original_digests(readings_df, *keys)

    hashed_row_counts = []
    original_digests = freshness.temperature_digests
    monkeypatch.setattr(freshness, "temperature_digests", spy_digests)
    partitions_before = site.database.partition_folders(CURATED_TEMPERATURES)
    site.append(temperature_reading("t", DAY + 600, 12.0))
    assert site.refresh() == [DAYS[1]] and site.refresh() == []
    assert hashed_row_counts == [1, 0]
    partitions_after = site.database.partition_folders(CURATED_TEMPERATURES)
    assert [day for day in DAYS if partitions_before[day] != partitions_after[day]] == [
        DAYS[1]
    ]
    assert site.report() == FIRST_REPORT | {("A", 26): (2, 12.0)}


def test_backdated_move_refreshes_later_days_and_registry_change_refreshes_all(site):
    site.changes = [(1, datetime_at(DAY), "upsert", "t", "B", "temperature")]
    assert site.refresh() == DAYS[1:]
    assert site.report().keys() == {("A", 25), ("B", 26), ("B", 27)}
    site.location = "C"
    site.changes.append((2, datetime_at(2 * DAY), "delete", "t", None, None))
    assert site.refresh() == DAYS
    assert site.report() == {("C", 25): (1, 1.0), ("B", 26): (1, 2.0)}


def test_compaction_and_retention_preserve_verdicts(site):
    site.append(temperature_reading("t", 0, None))
    assert compact_readings(site.database) and site.refresh() == []
    retire_readings(site.database, datetime_at(2 * DAY))
    site.append(temperature_reading("t", 600, 4.0))
    assert site.refresh() == DAYS[:2]
    assert site.report() == FIRST_REPORT | {("A", 25): (2, 4.0)}
    site.changes = [(1, datetime_at(DAY), "upsert", "t", "B", "temperature")]
    site.refresh()
    assert site.report().keys() == {("A", 25), ("B", 26), ("B", 27)}


def test_failed_run_is_reverted_when_its_export_is_removed(site, monkeypatch):
    site.export = [
        temperature_reading("t", 0, -9.0),
        temperature_reading("t", 3 * DAY, 5.0),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(compliance, "judge_days", lambda _curated_df: 1 / 0)
        site.refresh()
    site.export = []
    assert site.refresh() == [DAYS[0], "2025-03-28"] and site.report() == FIRST_REPORT
    curated_df = site.database.read(CURATED_TEMPERATURES).select("value")
    assert sorted(collect_tuples(curated_df)) == [(1.0,), (2.0,), (3.0,)]


def test_full_refresh_ignores_digests_of_previous_table(spark, feed, tmp_path):
    site = WarehouseHarness(feed.database)
    refresh_feed = replace(
        feed, topic=FileTopic(str(tmp_path / "later")), full_refresh=True
    )
    for run_feed, reading in (
        (feed, temperature_reading("t", 0, 1.0)),
        (refresh_feed, temperature_reading("t", DAY, 2.0)),
    ):
        run_feed.topic.store(
            make_messages_df(spark, [(0, 0, datetime_at(0), encode_payload(reading))])
        )
        compliance.run_compliance_job(run_feed, *site.inputs())
    assert site.report() == {("A", 26): (1, 2.0)}


def test_report_is_empty_without_readings(spark, database):
    overwrite_readings(database, readings_of(spark, []))
    site = WarehouseHarness(database)
    assert site.refresh() == [] and site.report() == {}


def test_skewed_day_is_sorted_and_written_with_bounded_rows_per_task(
    spark, database, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    sensors = [(f"t{i}", f"place {i}", "temperature") for i in range(14)]
    skewed_rows = [
        temperature_reading(sensor_id, 600 * slot, 1.0)
        for sensor_id, *_ in sensors
        for slot in range(144)
    ]
    overwrite_readings(
        database,
        readings_of(spark, [*skewed_rows, temperature_reading("t0", DAY, 11.0)]),
    )
    changes_df = create_local_dataframe(spark, SENSOR_CHANGE_SCHEMA)
    compliance.refresh_report(database, [], make_sensors_df(spark, sensors), changes_df)

    rows_per_file_df = (
        database.read(CURATED_TEMPERATURES).groupBy(F.input_file_name()).count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) < 150
    verdict_counts_df = (
        database.read(DAILY_COMPLIANCE).groupBy("verdict", "point_count").count()
    )
    assert sorted(collect_tuples(verdict_counts_df)) == [
        ("breach", 1, 1),
        ("compliant", 144, 14),
    ]
