"""Tables holding the only copy of their data survive a crash before, during or after a commit."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from frostline import model
from frostline.plans import daily, retention, segments, upserts
from frostline.plans.batch import run_batch_job
from frostline.plans.star import FACT_READINGS, WAREHOUSE_TEMPERATURE
from frostline.quality import cleaning
from frostline.sources import landing
from frostline.sources.database import Database
from frostline.sources.exports import Exports
from frostline.sources.files import AtomicJsonFile, rename
from frostline.sources.topics import FileTopic
from frostline.streaming import windows
from frostline.streaming.feed import Feed
from tests.helpers import (
    assert_same_rows,
    temperature_reading,
    make_messages_df,
    datetime_at,
    encode_payload,
    readings_of,
    make_sensors_df,
    collect_tuples,
    write_rows,
)
from tests.star_rows import FIRST_MAXIMA, FIRST_BATCH, SECOND_BATCH, SENSORS

DAY = 86_400
TEMPERATURE_SENSORS = [("t", "A", "temperature")]
CRASH_POINTS = ["before", "inside", "after"]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing(when: str):
    """Crash the next commit before, during or after its metadata write.

    Data files are already written in all cases; "inside" leaves a truncated metadata file.
    """
    original_write = AtomicJsonFile.write

    def failing_write(
        metadata_file: AtomicJsonFile, version: int, content: dict
    ) -> None:
        if when != "before":
            original_write(metadata_file, version, content)
        if when == "inside":
            file = Path(
                f"{metadata_file.path.removeprefix('file:')}.{version % 2}.json"
            )
            file.write_bytes(file.read_bytes()[:40])
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(AtomicJsonFile, "write", failing_write)
        yield


@pytest.mark.parametrize("when", CRASH_POINTS)
@pytest.mark.parametrize(
    ("job", "table", "windows_per_reading"),
    [
        (windows.track_hourly_temperature, windows.HOURLY_TEMPERATURE, 1),
        (windows.track_sliding_maximum, windows.SLIDING_MAXIMUM, 6),
    ],
)
def test_windowed_tables_count_readings_exactly_once_after_crash(
    spark, database, tmp_path, when, job, table, windows_per_reading
):
    topic = FileTopic(str(tmp_path / "topic"))
    sensors_df = make_sensors_df(spark, TEMPERATURE_SENSORS)

    def publish_and_run(database: Database, seconds: list[int]) -> None:
        messages = [
            (
                0,
                second,
                datetime_at(second),
                encode_payload(temperature_reading("t", second, 1.0)),
            )
            for second in seconds
        ]
        if messages:
            topic.store(make_messages_df(spark, messages))
        job(Feed(topic, database, str(tmp_path / "progress")), sensors_df)

    def count_readings(database: Database) -> int:
        return (
            database.read(table).agg(F.sum("reading_count")).first()[0]
            / windows_per_reading
        )

    publish_and_run(database, [10, DAY + 10])
    with crashing(when):
        publish_and_run(database, [20, DAY + 20])
    assert count_readings(database) == (4 if when == "after" else 2)
    reopened_db = Database.scratch(spark, database.folder)
    publish_and_run(reopened_db, [])
    assert count_readings(reopened_db) == 4


@pytest.mark.parametrize("when", CRASH_POINTS)
def test_daily_maxima_are_correct_after_crash_and_retry(spark, database, when):
    def update(*rows: tuple) -> None:
        daily.update_daily_maximum(
            database,
            readings_of(spark, rows),
            make_sensors_df(spark, TEMPERATURE_SENSORS),
        )

    update(temperature_reading("t", 0, 5.0), temperature_reading("t", DAY, 1.0))
    next_batch = temperature_reading("t", 1, 2.0), temperature_reading("t", DAY, 3.0)
    with crashing(when):
        update(*next_batch)
    update(*next_batch)
    assert_same_rows(
        database.read(daily.DAILY_MAXIMUM).select("max_temperature"), [(5.0,), (3.0,)]
    )


@pytest.mark.parametrize("when", CRASH_POINTS)
def test_each_reading_stays_in_exactly_one_retention_tier(spark, database, when):
    def count_by_tier() -> tuple[int, int]:
        summarized_count = (
            database.read(retention.HOURLY_SUMMARY).agg(F.sum("row_count")).first()[0]
        )
        return summarized_count, database.read(FACT_READINGS).count()

    rows = [temperature_reading("t", second, 1.0) for second in (0, 10, 20, DAY)]
    segments.overwrite_readings(database, readings_of(spark, rows))
    retention.retire_readings(database, datetime_at(10))
    with crashing(when):
        retention.retire_readings(database, datetime_at(DAY))
    assert count_by_tier() == ((3, 1) if when == "after" else (1, 3))
    retention.retire_readings(database, datetime_at(DAY))
    assert count_by_tier() == (3, 1)


@pytest.mark.parametrize("when", CRASH_POINTS)
def test_valid_and_quarantined_readings_commit_atomically(spark, database, when):
    def validate(*values: float) -> None:
        readings_df = readings_of(
            spark, [temperature_reading("t", 0, value) for value in values]
        )
        cleaning.store_validated(
            database, readings_df, make_sensors_df(spark, TEMPERATURE_SENSORS)
        )

    validate(1.0, 99.0)
    with crashing(when):
        validate(2.0, 3.0)
    tables = cleaning.VALID_READINGS, cleaning.QUARANTINED_READINGS
    counts = [database.read(table).count() for table in tables]
    assert counts == ([2, 0] if when == "after" else [1, 1])


def test_merge_rewrites_only_files_with_matching_ids_and_none_on_failure(
    spark, database
):
    existing_rows = [temperature_reading("t", day * DAY, 1.0) for day in range(3)]
    updated_rows = [
        (existing_rows[1][0], *temperature_reading("t", 2 * DAY + 1, 7.0)[1:])
    ]
    segments.overwrite_readings(database, readings_of(spark, existing_rows[1:2]))
    matched_files = set(database.read(FACT_READINGS).inputFiles())
    segments.append_export(database, readings_of(spark, existing_rows[::2]))
    initial_files = set(database.read(FACT_READINGS).inputFiles())
    database.create(upserts.REJECTED_READINGS)
    with crashing("before"):
        upserts.merge_export(database, readings_of(spark, updated_rows), "monday")
    assert set(database.read(FACT_READINGS).inputFiles()) == initial_files

    upserts.merge_export(database, readings_of(spark, updated_rows), "monday")
    unchanged_files = initial_files & set(database.read(FACT_READINGS).inputFiles())
    assert unchanged_files == initial_files - matched_files != set()
    assert_same_rows(
        segments.read_stored_readings(database),
        [existing_rows[0], existing_rows[2], *updated_rows],
    )

    files_before_insert = set(database.read(FACT_READINGS).inputFiles())
    assert (
        upserts.merge_export(
            database, readings_of(spark, [temperature_reading("t", 5, 1.0)]), "new"
        )
        == []
    )
    assert files_before_insert < set(database.read(FACT_READINGS).inputFiles())


def test_batch_job_write_failure_leaves_all_tables_unchanged(database, tmp_path):
    sensors_path = write_rows(
        tmp_path / "sensors.parquet", model.SENSOR_SCHEMA, SENSORS
    )
    run_batch_job(
        database,
        sensors_path,
        write_rows(tmp_path / "first.parquet", model.READING_SCHEMA, FIRST_BATCH),
    )

    # The schema is inferred from the first file, so only a write task hits the corrupted file.
    export_dir = tmp_path / "second"
    export_dir.mkdir()
    write_rows(export_dir / "a.parquet", model.READING_SCHEMA, SECOND_BATCH)
    (export_dir / "b.parquet").write_bytes(b"PAR1 and then the upload broke off")
    with pytest.raises((PySparkException, Py4JJavaError), match="b.parquet"):
        run_batch_job(database, sensors_path, str(export_dir))
    assert_same_rows(database.read(FACT_READINGS), FIRST_BATCH)
    assert_same_rows(database.read(WAREHOUSE_TEMPERATURE), FIRST_MAXIMA)


def test_source_failure_preserves_previously_landed_data(spark, tmp_path):
    path = str(tmp_path / "numbers.parquet")
    landing.land(spark.range(2), path)
    with pytest.raises(PySparkException):
        landing.land(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), path
        )
    assert sorted(collect_tuples(spark.read.parquet(path))) == [(0,), (1,)]


@pytest.mark.parametrize("renames_done", range(3))
def test_crash_during_directory_swap_leaves_complete_dataset(
    spark, tmp_path, renames_done
):
    exports = Exports(spark, str(tmp_path))
    completed_renames = []
    path = exports.place_for("readings")

    def failing_rename(*args) -> None:
        if len(completed_renames) == renames_done:
            raise SimulatedCrash
        completed_renames.append(rename(*args))

    landing.land(readings_of(spark, FIRST_BATCH), path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(landing, "rename", failing_rename)
        landing.land(readings_of(spark, SECOND_BATCH), path)
    assert_same_rows(
        exports.readings, SECOND_BATCH if renames_done == 2 else FIRST_BATCH
    )
    assert not landing.write_if_absent(readings_of(spark, []), path)

    landing.land(readings_of(spark, FIRST_BATCH[:1]), path)
    assert_same_rows(spark.read.parquet(path), FIRST_BATCH[:1])
