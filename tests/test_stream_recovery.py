"""Test that streaming jobs neither lose nor duplicate rows when Spark replays a batch after a crash."""

import time
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest

from frostline.plans.star import FACT_READINGS
from frostline.sources.landing import land, publish
from frostline.sources.topics import FileTopic
from frostline.streaming import (
    alerts,
    continuity,
    ingestion,
    pairing,
    sensor_state,
    windows,
)
from frostline.streaming.feed import BATCH_ID, Feed
from frostline.streaming.sinks import reused
from tests.helpers import (
    assert_same_rows,
    temperature_reading,
    humidity_reading,
    make_messages_df,
    datetime_at,
    encode_payload,
    readings_of,
    make_sensors_df,
    collect_tuples,
)

SENSORS = [("t", "A", "temperature"), ("h", "A", "humidity"), ("mute", "A", "humidity")]
WARM = temperature_reading("t", 0, 11.0)
DAMP = humidity_reading("h", 60, 50.0)
COOL = temperature_reading("t", 1_800, 1.0)
LATE = temperature_reading("t", 900, 12.0)
STALE = temperature_reading("t", -7_200, 3.0)
# The second batch contains a late reading that closes a gap and a redelivery of an earlier reading.
FIRST_BATCH = [
    (0, 0, datetime_at(0), encode_payload(WARM)),
    (0, 1, datetime_at(1_800), encode_payload(COOL)),
]
FIRST_BATCH += [
    (1, 0, datetime_at(60), encode_payload(DAMP)),
    (1, 1, datetime_at(1_810), b"made-up junk"),
]
SECOND_BATCH = [
    (0, 2, datetime_at(1_900), encode_payload(LATE)),
    (1, 2, datetime_at(2_000), encode_payload(DAMP)),
]
SECOND_BATCH += [(0, 3, datetime_at(4_000), encode_payload(STALE))]
DAY = datetime_at(0).date()


def publish_messages(feed: Feed, messages: list[tuple]) -> None:
    feed.topic.store(make_messages_df(feed.spark, messages).coalesce(1))


def run_with_crash(feed: Feed, job, *args) -> None:
    """Run ``job`` on both batches, then simulate a crash between the second batch's write and
    commit by deleting its commit log entry. Rerun the job to replay that batch."""
    for batch in (FIRST_BATCH, SECOND_BATCH):
        publish_messages(feed, batch)
        job(feed, *args)
    (commits_dir,) = Path(feed.progress_dir).glob("*/*/commits")
    for filename in ("1", ".1.crc"):
        (commits_dir / filename).unlink(missing_ok=True)
    assert job(feed, *args).recentProgress[0].batchId == 1


def assert_stored(feed: Feed, table, expected: list[tuple]) -> None:
    assert_same_rows(feed.database.read(table).drop(BATCH_ID), expected)


@pytest.mark.usefixtures("without_broadcasts")
def test_enrichment_with_registry_too_large_to_broadcast(spark, feed):
    run_with_crash(feed, ingestion.ingest_enriched, make_sensors_df(spark, SENSORS))
    sensor_attributes = {row[0]: row[1:] for row in SENSORS}
    assert_stored(
        feed,
        ingestion.ENRICHED_READINGS,
        [
            (sensor_id, reading_id, *rest, *sensor_attributes[sensor_id])
            for reading_id, sensor_id, *rest in (WARM, DAMP, COOL, LATE, DAMP, STALE)
        ],
    )


def test_quarantine_recovers_from_crash(feed):
    run_with_crash(feed, ingestion.ingest_with_quarantine)
    assert_stored(
        feed, ingestion.COMPLETE_READINGS, [WARM, DAMP, COOL, LATE, DAMP, STALE]
    )
    assert_stored(
        feed,
        ingestion.QUARANTINED_MESSAGES,
        [(1, 1, datetime_at(1_810), "unreadable", b"made-up junk")],
    )


def test_deduplication_recovers_from_crash(feed):
    run_with_crash(feed, ingestion.ingest_without_redeliveries)
    assert_stored(feed, ingestion.UNIQUE_READINGS, [WARM, DAMP, COOL, LATE, STALE])


def test_backfill_recovers_from_crash(spark, feed):
    history = [DAMP, DAMP, (None,) * 5]
    run_with_crash(feed, ingestion.backfill_and_follow, readings_of(spark, history))
    streamed_rows = [WARM, COOL, LATE, STALE, (None,) * 5]
    assert_stored(
        feed,
        ingestion.BACKFILLED_READINGS,
        [(*row, "file") for row in history]
        + [(*row, "topic") for row in streamed_rows],
    )


def test_hourly_statistics_recover_from_crash(spark, feed):
    run_with_crash(
        feed, windows.track_hourly_temperature, make_sensors_df(spark, SENSORS)
    )
    stale_hour = datetime_at(-7_200)
    assert_stored(
        feed,
        windows.HOURLY_TEMPERATURE,
        [
            ("A", datetime_at(0), 3, 1.0, 8.0, 12.0, DAY),
            ("A", stale_hour, 1, 3.0, 3.0, 3.0, stale_hour.date()),
        ],
    )


def test_sliding_maximum_recovers_from_crash(spark, feed):
    run_with_crash(feed, windows.track_sliding_maximum, make_sensors_df(spark, SENSORS))
    on_time_readings = {0: 11.0, 900: 12.0, 1_800: 1.0}
    expected = []
    for start in range(-3_000, 1_801, 600):
        values = [
            value
            for event_time, value in on_time_readings.items()
            if start <= event_time < start + 3_600
        ]
        expected.append(
            (
                "A",
                datetime_at(start),
                len(values),
                max(values),
                datetime_at(start).date(),
            )
        )
    assert_stored(feed, windows.SLIDING_MAXIMUM, expected)
    assert_stored(feed, windows.UNTIMELY_READINGS, [(0, 3, datetime_at(4_000), *STALE)])


def test_latest_readings_recover_from_crash(feed):
    run_with_crash(feed, sensor_state.track_latest_readings)
    assert_stored(
        feed,
        sensor_state.LATEST_READINGS,
        [
            ("t", datetime_at(1_800), datetime_at(1_800), 0, 1, 1.0, "°C"),
            ("h", datetime_at(60), datetime_at(2_000), 1, 2, 50.0, "%RH"),
        ],
    )


def test_sessions_recover_from_crash(feed):
    run_with_crash(feed, sensor_state.track_sessions)
    assert_stored(
        feed,
        sensor_state.REPORTING_SESSIONS,
        [
            (
                "t",
                datetime_at(-7_200),
                datetime_at(-7_200),
                1,
                datetime_at(-7_200).date(),
            ),
            ("t", datetime_at(0), datetime_at(1_800), 3, DAY),
            ("h", datetime_at(60), datetime_at(60), 2, DAY),
        ],
    )


def test_range_alerts_recover_from_crash(feed):
    run_with_crash(feed, alerts.raise_range_alerts)
    assert_stored(
        feed,
        alerts.RANGE_ALERTS,
        [
            (0, 0, datetime_at(0), "t", 11.0, "normal", "above"),
            (0, 1, datetime_at(1_800), "t", 1.0, "above", "normal"),
            (0, 2, datetime_at(1_900), "t", 12.0, "normal", "above"),
            (0, 3, datetime_at(4_000), "t", 3.0, "above", "normal"),
        ],
    )


def test_silence_alerts_recover_from_crash(spark, feed):
    feed = replace(feed, clock=lambda: datetime_at(4_000))
    run_with_crash(feed, alerts.raise_silence_alerts, make_sensors_df(spark, SENSORS))
    assert_stored(
        feed,
        alerts.SILENCE_ALERTS,
        [
            ("mute", None, datetime_at(1_800)),
            ("h", datetime_at(60), datetime_at(1_860)),
            ("h", datetime_at(2_000), datetime_at(3_800)),
            ("t", datetime_at(1_900), datetime_at(3_700)),
        ],
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_pairing_when_skewed_slots_are_salted(spark, feed, monkeypatch):
    monkeypatch.setattr(pairing, "PAIRS_PER_TASK", 0.25)
    run_with_crash(
        feed, pairing.pair_warm_with_humidity, make_sensors_df(spark, SENSORS), 1_900
    )
    assert_stored(
        feed,
        pairing.WARM_HUMIDITY_PAIRS,
        [
            ("A", 0, 0, 11.0, 1, 0, 50.0),
            ("A", 0, 2, 12.0, 1, 0, 50.0),
            ("A", 0, 2, 12.0, 1, 2, 50.0),
        ],
    )


def test_expired_messages_fail_job_until_data_loss_is_accepted(feed):
    publish_messages(feed, FIRST_BATCH)
    continuity.ingest_without_gaps(feed)
    publish_messages(feed, SECOND_BATCH[1:])
    with pytest.raises(continuity.MessagesExpired, match="^1 messages"):
        continuity.ingest_without_gaps(feed)
    assert feed.database.read(continuity.ACCOUNTED_READINGS).count() == len(FIRST_BATCH)

    continuity.ingest_without_gaps(feed, accept_loss=True)
    assert_stored(feed, continuity.TOPIC_POSITIONS, [(0, 0, 3, 3, 1), (1, 0, 2, 3, 0)])


def test_live_query_raises_silence_alert_on_idle_topic_after_catch_up(spark, feed):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    publish_messages(feed, [(0, 0, now, encode_payload(WARM))])
    sensors_df = make_sensors_df(spark, SENSORS[:1])
    alerts.raise_silence_alerts(feed, sensors_df, limit_seconds=1)
    assert feed.database.read(alerts.SILENCE_ALERTS).isEmpty()
    query = alerts.raise_silence_alerts(
        replace(feed, every="2 seconds"), sensors_df, limit_seconds=1
    )
    try:
        deadline = time.monotonic() + 120
        while (
            feed.database.read(alerts.SILENCE_ALERTS).isEmpty()
            and time.monotonic() < deadline
        ):
            assert query.exception() is None
            time.sleep(1)
    finally:
        query.stop()
    alerts_df = feed.database.read(alerts.SILENCE_ALERTS).select(
        "sensor_id", "last_heard_at"
    )
    assert collect_tuples(alerts_df) == [("t", now)]


def test_offsets_continue_after_full_expiry_so_data_loss_is_detected(spark, feed):
    def expire_all_and_publish_five() -> None:
        for expired_file in Path(feed.topic.folder).rglob("*.parquet"):
            expired_file.unlink()
        publish(readings_of(spark, [WARM] * 5).coalesce(1), feed.topic)

    expire_all_and_publish_five()
    continuity.ingest_without_gaps(feed)
    expire_all_and_publish_five()
    expire_all_and_publish_five()
    with pytest.raises(continuity.MessagesExpired) as exc_info:
        continuity.ingest_without_gaps(feed)
    assert exc_info.value.losses == [(0, 5, 5)]


def test_offset_reset_does_not_mask_data_loss_and_always_fails(feed):
    publish_messages(feed, FIRST_BATCH)
    continuity.ingest_without_gaps(feed)
    publish_messages(
        feed, [(0, 1, datetime_at(5_000), None), (1, 3, datetime_at(5_000), None)]
    )
    with pytest.raises(continuity.OffsetsReset, match=r"\[0\]"):
        continuity.ingest_without_gaps(feed, accept_loss=True)


@pytest.mark.parametrize("partitions", [(0, 1), (1, 0)])
def test_range_alerts_are_independent_of_partition_read_order(feed, partitions):
    values = {(0, 0): 11.0, (1, 0): 1.0, (0, 1): 11.0}
    messages = [
        (
            *partition_offset,
            datetime_at(arrival_time),
            encode_payload(temperature_reading("t", 0, value)),
        )
        for arrival_time, (partition_offset, value) in enumerate(values.items())
    ]
    for partition in partitions:
        publish_messages(
            feed, [message for message in messages if message[0] == partition]
        )
    rate_limited_feed = replace(
        feed, topic=FileTopic(feed.topic.folder, {"maxFilesPerTrigger": "1"})
    )
    assert len(alerts.raise_range_alerts(rate_limited_feed).recentProgress) == 2
    assert_stored(
        feed,
        alerts.RANGE_ALERTS,
        [
            (0, 0, datetime_at(0), "t", 11.0, "normal", "above"),
            (1, 0, datetime_at(1), "t", 1.0, "above", "normal"),
            (0, 1, datetime_at(2), "t", 11.0, "normal", "above"),
        ],
    )
    assert_stored(feed, alerts.BUFFERED_MESSAGES, [])


def test_running_query_reloads_updated_registry(spark, feed, tmp_path):
    registry_path = str(tmp_path / "sensors.parquet")
    query = None
    try:
        for offset, location in enumerate(["old", "new"]):
            land(
                make_sensors_df(spark, [("t", location, "temperature")]), registry_path
            )
            publish_messages(feed, [(0, offset, datetime_at(0), encode_payload(WARM))])
            query = query or ingestion.ingest_enriched(
                replace(feed, every="1 second"), registry_path
            )
            query.processAllAvailable()
    finally:
        query.stop()
    enriched_df = feed.database.read(ingestion.ENRICHED_READINGS)
    assert_same_rows(enriched_df.select("location"), [("old",), ("new",)])


def pair_in_one_location(feed: Feed) -> None:
    pairing.pair_warm_with_humidity(feed, make_sensors_df(feed.spark, SENSORS))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (sensor_state.track_sessions, sensor_state.REPORTING_SESSIONS),
        (pair_in_one_location, pairing.PAIRING_CANDIDATES),
    ],
)
def test_batch_does_not_read_or_rewrite_unaffected_date_partitions(feed, job, table):
    def publish_and_run(seconds: int) -> None:
        publish_messages(
            feed,
            [
                (
                    0,
                    seconds,
                    datetime_at(seconds),
                    encode_payload(temperature_reading("t", seconds, 11.0)),
                )
            ],
        )
        job(feed)

    publish_and_run(0)
    (old_file,) = feed.database.read(table).inputFiles()
    # Corrupt the file so that the job fails if it reads it.
    Path(old_file.removeprefix("file:")).write_bytes(b"unreadable")
    for seconds in (5 * 86_400, 5 * 86_400 + 1):
        publish_and_run(seconds)
    assert old_file in feed.database.read(table).inputFiles()


def test_backfill_reads_history_only_in_first_batch(spark, feed):
    history_df = readings_of(
        spark,
        [
            DAMP,
            *(temperature_reading("old", event_time, 1.0) for event_time in range(500)),
        ],
    )
    rows_read = []
    for batch in (FIRST_BATCH, SECOND_BATCH):
        publish_messages(feed, batch)
        rows_read.append(
            ingestion.backfill_and_follow(feed, history_df).lastProgress.numInputRows
        )
    assert rows_read[0] > 500 and rows_read[1] <= 2 * len(SECOND_BATCH)
    assert (
        feed.database.read(ingestion.BACKFILLED_READINGS)
        .filter("sensor_id = 'h'")
        .count()
        == 1
    )


def test_schema_evolution_preserves_rows_and_files_and_persists_across_runs(feed):
    publish_messages(feed, [(0, 0, datetime_at(0), b'{"battery": 1}')])
    ingestion.ingest_readings(feed)
    original_files = set(feed.database.read(FACT_READINGS).inputFiles())
    for offset, extra_fields in ((1, {"battery": "DOUBLE"}), (2, None)):
        publish_messages(feed, [(0, offset, datetime_at(0), b'{"battery": 2}')])
        ingestion.ingest_readings(feed, extra_fields)
    readings_df = feed.database.read(FACT_READINGS)
    assert_same_rows(readings_df.select("battery"), [(None,), (2.0,), (2.0,)])
    assert original_files < set(readings_df.inputFiles())
    with pytest.raises(ValueError, match="another type"):
        ingestion.ingest_readings(feed, {"battery": "STRING"})


def test_small_batch_is_cached_in_single_partition(spark):
    with reused(spark.range(1_000).selectExpr("id % 100").distinct()) as cached_df:
        assert cached_df.count() == 100
        assert cached_df.selectExpr("spark_partition_id()").distinct().count() == 1
