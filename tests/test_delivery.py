"""Tests for landing files, publishing messages and generating synthetic readings."""

import json
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from frostline import model
from frostline.operators.selection import decode_messages
from frostline.schedule import Schedule
from frostline.sources import landing
from frostline.sources.reports import create_local_dataframe
from frostline.sources.topics import FileTopic, KafkaTopic
from tests import simulator
from tests.helpers import (
    assert_same_rows,
    make_messages_df,
    read_rows,
    readings_of,
    make_sensors_df,
    collect_tuples,
)
from tests.star_rows import FIRST_BATCH, SECOND_BATCH, SENSORS


def test_landing_empty_dataset_overwrites_existing_data(spark, tmp_path):
    path = str(tmp_path / "new" / "readings.parquet")
    assert landing.land(readings_of(spark, FIRST_BATCH), path) == len(FIRST_BATCH)
    assert landing.land(readings_of(spark, []), path) == 0
    assert collect_tuples(spark.read.parquet(path)) == []


def test_write_if_absent_preserves_existing_data_and_ignores_temp_files(
    spark, tmp_path
):
    (tmp_path / "_temporary").mkdir()
    assert landing.write_if_absent(make_sensors_df(spark, SENSORS), str(tmp_path))
    assert not landing.write_if_absent(
        make_sensors_df(spark, SENSORS[:1]), str(tmp_path)
    )
    assert_same_rows(spark.read.parquet(str(tmp_path)), SENSORS)


def test_published_readings_round_trip(spark, odd_dir):
    messages = collect_tuples(landing.publish_readings(spark, odd_dir))
    assert_same_rows(
        [message[:5] for message in messages], read_rows(odd_dir, "readings")
    )
    assert {tuple(json.loads(message[5])) for message in messages} == {
        model.READING_COLUMNS
    }


def test_publish_appends_after_existing_offsets(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))
    for batch in (FIRST_BATCH, SECOND_BATCH):
        assert landing.publish(readings_of(spark, batch).coalesce(1), topic) == len(
            batch
        )

    messages = collect_tuples(decode_messages(topic.read(spark)).orderBy("msg_offset"))
    assert [message[:2] for message in messages] == [
        (0, offset) for offset in range(len(messages))
    ]
    assert [message[3:] for message in messages] == FIRST_BATCH + SECOND_BATCH


def test_publish_scans_only_untracked_files_for_offsets(spark, tmp_path):
    topic = FileTopic(str(tmp_path))
    reading_df = readings_of(spark, FIRST_BATCH[:1]).coalesce(1)
    landing.publish(reading_df, topic)
    (tracked_file,) = tmp_path.rglob("*.parquet")
    original_bytes = tracked_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    tracked_file.write_bytes(b"unreadable")
    topic.store(make_messages_df(spark, [(0, 7, datetime(2025, 4, 1), b"{}")]))
    landing.publish(reading_df, topic)
    tracked_file.write_bytes(original_bytes)
    assert_same_rows(topic.read(spark).select("msg_offset"), [(0,), (7,), (8,)])


def test_kafka_reader_starts_at_earliest_offset_and_fails_on_data_loss():
    topic = KafkaTopic("broker:9092", options={"minPartitions": "64"})
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "minPartitions": "64",
    }
    assert topic.writer_options()["topic"] == "readings"


def test_kafka_timestamp_range_uses_whole_milliseconds():
    options = KafkaTopic("broker:9092").range_options(1_999, 5_000)
    assert (options["startingTimestamp"], options["endingTimestamp"]) == ("1", "6")


def test_kafka_records_map_to_message_schema_in_utc(spark):
    records_df = create_local_dataframe(
        spark, "partition INT, offset BIGINT, value BINARY", [(3, 7, b"{}")]
    )
    timestamped_df = records_df.withColumn(
        "timestamp", F.timestamp_seconds(F.lit(3_600))
    )
    assert_same_rows(
        KafkaTopic.as_messages(timestamped_df), [(3, 7, datetime(1970, 1, 1, 1), b"{}")]
    )


def test_synthetic_sensors_have_sequential_ids_and_known_values(spark):
    rows = collect_tuples(simulator.synthetic_sensors(spark, 1_000))
    ids, locations, types = zip(*rows, strict=True)
    assert list(ids) == [f"sensor-{number:03d}" for number in range(1, 1_001)]
    assert set(locations) == set(simulator.DEFAULT_LOCATIONS)
    assert set(types) == {"temperature", "humidity"}


def test_synthetic_readings_cover_schedule_within_normal_ranges(spark):
    sensors_df = make_sensors_df(spark, SENSORS + SENSORS[:1] + [("s10", "A", None)])
    rows = collect_tuples(simulator.synthetic_readings(sensors_df))
    ids, sensor_ids, timestamps, _, _ = zip(*rows, strict=True)

    assert (
        len(rows)
        == len({uuid.UUID(reading_id, version=4) for reading_id in ids})
        == 10_080
    )
    assert len(set(zip(sensor_ids, timestamps, strict=True))) == 10_080
    assert (min(timestamps), max(timestamps)) == (
        "2024-01-15T00:00:00Z",
        "2024-01-21T23:50:00Z",
    )
    temperature_sensor_ids = {row[0] for row in SENSORS if row[2] == "temperature"}
    for _, sensor_id, _, value, unit in rows:
        quantity = (
            model.TEMPERATURE if sensor_id in temperature_sensor_ids else model.HUMIDITY
        )
        assert unit == quantity.unit
        assert quantity.low <= value == round(value, 2) <= quantity.high
    assert_same_rows(simulator.synthetic_readings(sensors_df.repartition(3)), rows)


@pytest.mark.parametrize("settings", [{"days": 0}, {"interval_seconds": 0}])
def test_schedule_rejects_zero_days_or_interval(settings):
    with pytest.raises(ValueError):
        Schedule(**settings)
