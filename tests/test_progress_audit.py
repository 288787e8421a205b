"""Test that the audit reads offsets and state from the checkpoint and reports table mismatches."""

from dataclasses import replace
from pathlib import Path

import pytest

from frostline.cli import main
from frostline.plans import segments
from frostline.sources.settings import settings_applied
from frostline.sources.topics import FileTopic, KafkaTopic
from frostline.streaming.auditing import (
    RUNNING_MAXIMUM,
    audit_progress,
    run_audited_job,
)
from frostline.streaming.progress import STREAM_RUNS, CheckpointProgress, recorded
from tests.helpers import (
    NAN,
    assert_same_rows,
    temperature_reading,
    make_messages_df,
    datetime_at,
    encode_payload,
    readings_of,
    make_sensors_df,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("two_state_partitions")

SENSORS = [
    ("t", "A", "temperature"),
    ("t", None, "temperature"),
    ("u", "B", "temperature"),
]
FIRST_BATCH = [
    (0, 5, datetime_at(0), encode_payload(temperature_reading("t", 0, NAN))),
    (0, 9, datetime_at(1), b"made-up junk"),
]
SECOND_BATCH = [
    (0, 12, datetime_at(20), encode_payload(temperature_reading("u", 0, None))),
    (1, 0, datetime_at(10.25), None),
]


def publish_messages(feed, messages):
    return feed.topic.store(make_messages_df(feed.spark, messages).coalesce(1))


def run(feed):
    run_audited_job(feed, make_sensors_df(feed.spark, SENSORS))


def assert_audit(feed, expected):
    def read_checkpoint_logs():
        log_paths = (
            file
            for file in Path(feed.progress_dir).rglob("*")
            if "state" not in file.parts
        )
        return {file: file.read_bytes() for file in log_paths if file.is_file()}

    logs_before = read_checkpoint_logs()
    partitions_df, mismatches = audit_progress(feed)
    assert_same_rows(partitions_df.drop("state_bytes"), expected)
    assert read_checkpoint_logs() == logs_before
    return mismatches


@pytest.mark.usefixtures("without_broadcasts")
def test_audit_tracks_progress_across_runs_and_message_expiry(feed):
    first_batch_dir = publish_messages(feed, FIRST_BATCH)
    assert not assert_audit(feed, [(0, 0, 2, None, 1.0, 0)])
    run(feed)
    publish_messages(feed, SECOND_BATCH)
    for file in Path(first_batch_dir).glob("*.parquet"):
        file.unlink()
    assert not assert_audit(feed, [(0, 2, 1, 9, 0.0, 2), (1, 0, 1, None, 9.75, 2)])
    run(feed)
    assert not assert_audit(feed, [(0, 3, 0, 12, 0.0, 3), (1, 1, 0, 0, 0.0, 3)])

    runs_df = feed.database.read(STREAM_RUNS).filter(
        "duration_seconds > 0 AND error IS NULL"
    )
    assert_same_rows(
        runs_df.selectExpr("query", "input_rows", "state_rows", "state_bytes > 0"),
        [("ingest_readings", 2, 0, False)] * 2
        + [("keep_running_maximum", 2, n, True) for n in (3, 5)],
    )
    operators_df = CheckpointProgress(
        feed.spark, feed.checkpoint_of(RUNNING_MAXIMUM)
    ).operators()
    assert collect_tuples(operators_df.select("numPartitions", "maxBatchId")) == [
        (2, 1)
    ]


def test_uncommitted_batch_is_reported_as_pending(feed):
    feed = replace(
        feed, topic=FileTopic(feed.topic.folder, {"maxFilesPerTrigger": "1"})
    )
    publish_messages(feed, FIRST_BATCH)
    publish_messages(feed, SECOND_BATCH)
    # Compact the file source log so that one file lists both batches.
    with settings_applied(
        feed.spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        run(feed)
    Path(feed.checkpoint_of(RUNNING_MAXIMUM), "commits", "1").unlink()
    mismatches = assert_audit(feed, [(0, 2, 1, 9, 0.0, 2), (1, 0, 1, None, 9.75, 2)])
    assert mismatches == [
        ("readings", 2, 4),
        ("recorded input rows", 2, 4),
        ("recorded state rows", 3, 5),
        ("locations", 2, 3),
    ]


def test_modified_tables_are_reported_without_affecting_progress_metrics(feed):
    publish_messages(feed, FIRST_BATCH)
    run(feed)
    database = feed.database
    database.replace(
        RUNNING_MAXIMUM, database.read(RUNNING_MAXIMUM).fillna("elsewhere")
    )
    segments.append_export(
        database, readings_of(feed.spark, [temperature_reading("t", 0, 1.0)])
    )
    mismatches = assert_audit(feed, [(0, 2, 0, 9, 0.0, 2)])
    assert mismatches == [("readings", 2, 3), ("equal maxima", 2, 1)]
    path_args = ["--topic-dir", feed.topic.folder, "--progress-dir", feed.progress_dir]
    with pytest.raises(SystemExit, match="disagree"):
        main(["progress", "--database", database.name, *path_args])


def test_failed_run_is_recorded_with_error(feed):
    publish_messages(feed, FIRST_BATCH)
    with pytest.raises(ZeroDivisionError), recorded(feed.database, "doomed"):
        feed.for_each_batch(feed.messages(), feed.progress_dir, lambda *_: 1 / 0)
    runs_df = feed.database.read(STREAM_RUNS).selectExpr(
        "query", "batches", "error IS NOT NULL"
    )
    assert collect_tuples(runs_df) == [("doomed", 0, True)]


def test_kafka_backlog_starts_at_checkpointed_offsets(spark, monkeypatch):
    monkeypatch.setattr(
        KafkaTopic,
        "read",
        lambda *_: make_messages_df(spark, FIRST_BATCH + SECOND_BATCH),
    )
    backlog_df = KafkaTopic("broker:9092").after(
        spark, '{"readings":{"0":9}}', "unused"
    )
    assert_same_rows(backlog_df, FIRST_BATCH[1:] + SECOND_BATCH)
