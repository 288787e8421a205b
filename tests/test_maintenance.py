"""One database is streamed into, compacted, corrected and retired, and the stream goes on."""

from pathlib import Path

import pytest

from frostline import model
from frostline.plans import segments
from frostline.plans.batch import run_batch_job, run_batch_sql_job
from frostline.plans.retention import retire_readings, count_readings_by_tier
from frostline.plans.star import FACT_READINGS, WAREHOUSE_TEMPERATURE
from frostline.plans.upserts import merge_export
from frostline.sources.database import Database
from frostline.sources.landing import publish
from frostline.streaming.compaction import compact_readings
from frostline.streaming.feed import Feed, ProgressLost
from frostline.streaming.ingestion import ingest_readings
from frostline.streaming.maintenance import (
    RELEASED_FOLDERS,
    run_maintenance_step,
    maintain_history,
)
from frostline.streaming.warehouse import run_stream_job, run_stream_sql_job
from tests.helpers import (
    assert_same_rows,
    temperature_reading,
    make_messages_df,
    datetime_at,
    readings_of,
    write_rows,
)

DAY = 86_400
SENSORS = [("old", "A", "temperature"), ("t", "B", "temperature")]
OLD = temperature_reading("old", 0, 4.0)
WRONG = temperature_reading("t", DAY, 85.0)
UNDATED = ("x", "t", "never", 1.0, None)
CORRECTED = temperature_reading("t", DAY, 2.0)


@pytest.fixture
def sensors(tmp_path):
    return write_rows(tmp_path / "sensors.parquet", model.SENSOR_SCHEMA, SENSORS)


def data_files(folder):
    return set(Path(folder.removeprefix("file:")).rglob("*.parquet"))


@pytest.mark.parametrize("job", [run_stream_job, run_stream_sql_job])
def test_the_stream_resumes_with_the_same_maxima_after_every_step(
    spark, feed, sensors, job
):
    database = feed.database
    streamed = []
    released = []

    def stream(*readings, **options):
        publish(readings_of(spark, readings), feed.topic)
        reopened = Database.scratch(spark, database.folder)
        job(feed.topic, sensors, reopened, feed.progress_dir, **options)
        for message_file in data_files(feed.topic.folder):
            message_file.unlink()

    def step(job, *arguments, raw, warmest):
        folders = run_maintenance_step(database, job, *arguments)
        assert folders
        released.extend((job.__name__, folder) for folder in folders)
        for file in set().union(*map(data_files, folders)):
            file.unlink()
        streamed.append(temperature_reading("t", 2 * DAY + len(streamed), -1.0))
        stream(streamed[-1])
        assert_same_rows(segments.read_stored_readings(database), raw + streamed)
        assert_same_rows(
            database.read(WAREHOUSE_TEMPERATURE), [("A", 4.0), ("B", warmest)]
        )

    stream(OLD, OLD, WRONG, UNDATED)
    step(compact_readings, raw=[OLD, OLD, WRONG, UNDATED], warmest=85.0)
    export = readings_of(spark, [CORRECTED])
    step(
        merge_export, export, "monday", raw=[OLD, OLD, CORRECTED, UNDATED], warmest=2.0
    )
    step(retire_readings, datetime_at(DAY + 1), raw=[UNDATED], warmest=2.0)

    assert count_readings_by_tier(database) == {"raw_rows": 4, "retired_rows": 3}
    assert_same_rows(database.read(RELEASED_FOLDERS).select("step", "folder"), released)
    on_disk = data_files(database.location(FACT_READINGS))
    assert len(on_disk) == len(database.read(FACT_READINGS).inputFiles())

    stream(temperature_reading("t", 0, 0.5), full_refresh=True)
    assert_same_rows(database.read(WAREHOUSE_TEMPERATURE), [("B", 0.5)])
    assert count_readings_by_tier(database) == {"raw_rows": 1, "retired_rows": 0}


def test_added_fields_survive_all_upkeep(spark, feed):
    # Made-up payloads with a field beyond the usual five.
    sent = [b'{"battery": 3}', b'{"reading_id": "t@86400", "battery": 4}']
    sent.append(b'{"timestamp": "2020-01-01T00:00:00Z", "battery": 5}')
    feed.topic.store(
        make_messages_df(spark, [(0, 0, datetime_at(0), own) for own in sent]).coalesce(
            1
        )
    )
    ingest_readings(feed, {"battery": "DOUBLE"})
    segments.append_export(feed.database, readings_of(spark, [UNDATED]))
    maintain_history(
        feed.database, readings_of(spark, [CORRECTED]), "monday", datetime_at(0)
    )
    expected = [(*[None] * 5, 3.0), (*CORRECTED, None), (*UNDATED, None)]
    assert_same_rows(segments.read_stored_readings(feed.database), expected)


def test_a_wholly_retired_table_is_not_resumed_without_its_progress(
    spark, feed, tmp_path
):
    publish(readings_of(spark, [OLD]), feed.topic)
    ingest_readings(feed)
    retire_readings(feed.database, datetime_at(DAY))
    assert compact_readings(feed.database) == []
    with pytest.raises(ProgressLost):
        ingest_readings(Feed(feed.topic, feed.database, str(tmp_path / "elsewhere")))


@pytest.mark.parametrize("job", [run_batch_job, run_batch_sql_job])
def test_the_batch_job_counts_retired_readings_until_it_replaces_them(
    database, sensors, tmp_path, job
):
    def run(rows, **options):
        path = write_rows(tmp_path / "readings.parquet", model.READING_SCHEMA, rows)
        job(database, sensors, path, **options)

    run([OLD, WRONG])
    retire_readings(database, datetime_at(DAY))
    run([], refresh=[WAREHOUSE_TEMPERATURE.name])
    assert_same_rows(database.read(WAREHOUSE_TEMPERATURE), [("A", 4.0), ("B", 85.0)])
    run([CORRECTED])
    assert_same_rows(database.read(WAREHOUSE_TEMPERATURE), [("B", 2.0)])
