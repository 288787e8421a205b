"""Test how the main streaming job updates its tables across runs."""

import pytest

from frostline import model
from frostline.plans.audit import list_stored_tables
from frostline.plans.segments import read_stored_readings
from frostline.plans.star import DIM_SENSORS, FACT_READINGS, WAREHOUSE_TEMPERATURE
from frostline.sources.landing import publish
from frostline.sources.topics import FileTopic
from frostline.streaming.feed import Feed, ProgressLost
from frostline.streaming.ingestion import ingest_readings
from frostline.streaming.warehouse import run_stream_job, run_stream_sql_job
from tests.helpers import assert_same_rows, readings_of, write_rows
from tests.star_rows import (
    FIRST_MAXIMA,
    FIRST_BATCH,
    OVERALL_MAXIMA,
    SECOND_MAXIMA,
    SECOND_BATCH,
    SENSORS,
)


@pytest.mark.parametrize("job", [run_stream_job, run_stream_sql_job])
def test_job_handles_resume_message_expiry_and_refreshes(
    spark, database, tmp_path, job
):
    sensors_path = write_rows(
        tmp_path / "sensors.parquet", model.SENSOR_SCHEMA, SENSORS
    )
    topic = FileTopic(str(tmp_path / "topic"))

    def run_and_assert(
        expected_readings: list[tuple], expected_maxima: list[tuple], **options
    ) -> None:
        job(topic, sensors_path, database, str(tmp_path / "progress"), **options)
        assert_same_rows(read_stored_readings(database), expected_readings)
        assert_same_rows(database.read(WAREHOUSE_TEMPERATURE), expected_maxima)

    publish(readings_of(spark, FIRST_BATCH), topic)
    run_and_assert(FIRST_BATCH, FIRST_MAXIMA)
    run_and_assert(FIRST_BATCH, FIRST_MAXIMA)

    for expired_file in (tmp_path / "topic").rglob("*.parquet"):
        expired_file.unlink()
    publish(readings_of(spark, SECOND_BATCH), topic)
    run_and_assert(
        FIRST_BATCH + SECOND_BATCH, FIRST_MAXIMA, refresh=[FACT_READINGS.name]
    )
    run_and_assert(FIRST_BATCH + SECOND_BATCH, OVERALL_MAXIMA)

    run_and_assert(SECOND_BATCH, SECOND_MAXIMA, full_refresh=True)
    run_and_assert(SECOND_BATCH, SECOND_MAXIMA)
    assert {
        (table.name, table.comment)
        for table in list_stored_tables(spark, database.name)
    } == {
        (table.name, table.comment)
        for table in (DIM_SENSORS, FACT_READINGS, WAREHOUSE_TEMPERATURE)
    }


def test_resume_fails_for_non_empty_table_without_checkpoint(spark, database, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))
    publish(readings_of(spark, FIRST_BATCH), topic)
    ingest_readings(Feed(topic, database, str(tmp_path / "progress")))

    with pytest.raises(ProgressLost, match=FACT_READINGS.name):
        ingest_readings(Feed(topic, database, str(tmp_path / "elsewhere")))
    assert_same_rows(read_stored_readings(database), FIRST_BATCH)
