"""Test jobs watermarked on broker time: batch-independent results, no early output, bounded state."""

import random
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest

from frostline import model
from frostline.sources.topics import FileTopic
from frostline.sql_files import read_duckdb_query
from frostline.streaming import escalation, shifts, warming
from frostline.streaming.feed import Feed
from tests.helpers import (
    NAN,
    assert_same_rows,
    temperature_reading,
    run_duckdb_query,
    humidity_reading,
    make_messages_df,
    datetime_at,
    encode_payload,
    make_sensors_df,
    collect_tuples,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("two_state_partitions")

HOUR = 3_600
SENSORS = [
    ("a", "A", "temperature"),
    ("a", "B", "temperature"),
    ("flood", "A", "temperature"),
]


def publish_rates(feed: Feed):
    return warming.publish_warming_rates(feed, make_sensors_df(feed.spark, SENSORS))


JOBS = {
    "temperature_shifts": (shifts.detect_shifts, shifts.TEMPERATURE_SHIFTS),
    "warming_rates": (publish_rates, warming.WARMING_RATES),
    "unrecovered_breaches": (
        escalation.escalate_breaches,
        escalation.UNRECOVERED_BREACHES,
    ),
}


def generate_arrivals() -> list[tuple[float, tuple]]:
    """Generate 12 hours of readings in arrival order, with level shifts, gaps and varied delays."""
    rng, arrivals = random.Random(5), []
    for sensor_id, step in (("a", 600), ("unlisted", 900), ("flood", 45)):
        for event_time in range(0, 12 * HOUR, step):
            level = (2.0, 13.0, 4.5, -8.0)[event_time // 8_000 % 4]
            value = rng.choice([*[round(rng.gauss(level, 1.5), 2)] * 12, NAN])
            delay = rng.choice(
                [*[0] * 12, 0.25, -1, 700, 1_800, HOUR, HOUR + 0.001, 2 * HOUR]
            )
            if sensor_id == "flood" or not 5 * HOUR < event_time < 6.3 * HOUR:
                arrivals.append(
                    (
                        event_time + delay,
                        temperature_reading(sensor_id, event_time, value),
                    )
                )
    return sorted(arrivals, key=lambda arrival: arrival[0])


def as_messages(
    arrivals: list[tuple[float, tuple]], first_offset: int = 0
) -> list[tuple]:
    return [
        (0, offset, datetime_at(arrival_time), encode_payload(row))
        for offset, (arrival_time, row) in enumerate(arrivals, first_offset)
    ]


def publish_messages(feed: Feed, messages: list[tuple]) -> None:
    feed.topic.store(make_messages_df(feed.spark, messages).coalesce(1))


def with_complete_until(feed: Feed, seconds: float) -> Feed:
    return replace(feed, complete_until=datetime_at(seconds))


def state_rows(job) -> list[list[int]]:
    """Return the state store row count after each micro-batch, for each of the job's queries."""
    return [
        [
            sum(operator.numRowsTotal for operator in progress.stateOperators)
            for progress in query.recentProgress
        ]
        for query in getattr(job, "queries", [job])
    ]


def expected_rows(
    query_name: str, data_dir: Path, messages: list[tuple]
) -> list[tuple]:
    write_rows(data_dir / "sensors.parquet", model.SENSOR_SCHEMA, SENSORS)
    write_rows(data_dir / "reading_messages.parquet", model.MESSAGE_SCHEMA, messages)
    return collect_tuples(
        run_duckdb_query(read_duckdb_query("streaming", query_name), str(data_dir))
    )


def test_shift_sql_matches_sequential_cusum(tmp_path):
    maxima_by_sensor = defaultdict(dict)
    expected_shifts = []
    for arrival_time, (reading_id, sensor_id, _, value, _) in generate_arrivals():
        event_time = int(reading_id.partition("@")[2])
        if value == value and 0 <= arrival_time - event_time <= HOUR:
            slot = event_time // 600 * 600
            maxima_by_sensor[sensor_id][slot] = max(
                value, maxima_by_sensor[sensor_id].get(slot, value)
            )
    for sensor_id, slot_maxima in maxima_by_sensor.items():
        segment, cusum_up, cusum_down = [], 0.0, 0.0
        for slot, value in sorted(slot_maxima.items()):
            if segment and slot - segment[-1] <= HOUR:
                baseline = sum(slot_maxima[prior_slot] for prior_slot in segment) / len(
                    segment
                )
                cusum_up = max(0, cusum_up + value - baseline - 0.5)
                cusum_down = max(0, cusum_down + baseline - value - 0.5)
                if max(cusum_up, cusum_down) <= 5.000000001:
                    segment.append(slot)
                    continue
                direction = "up" if cusum_up > cusum_down else "down"
                expected_shifts.append(
                    (
                        sensor_id,
                        datetime_at(slot),
                        direction,
                        value,
                        baseline,
                        max(cusum_up, cusum_down),
                    )
                )
            segment, cusum_up, cusum_down = [slot], 0.0, 0.0
    assert_same_rows(
        expected_rows("temperature_shifts", tmp_path, as_messages(generate_arrivals())),
        expected_shifts,
    )


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unchanged_and_state_is_evicted_after_small_batches_and_crash(
    feed, tmp_path, name
):
    (job, table), messages = JOBS[name], as_messages(generate_arrivals())
    feed = replace(
        feed, topic=FileTopic(feed.topic.folder, {"maxFilesPerTrigger": "1"})
    )
    batches = [messages[start : start + 150] for start in range(0, len(messages), 150)]
    for batch in batches[:4]:
        publish_messages(feed, batch)
    pre_crash_state_sizes = state_rows(job(feed))[0]
    pre_crash_files = set(feed.database.read(table).inputFiles())
    pre_crash_count = feed.database.read(table).count()

    # Simulate a crash: the last batch is written but has no commit log entry.
    for commits_dir in Path(feed.progress_dir).glob("*/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / file).unlink(missing_ok=True)
    for batch in batches[4:]:
        publish_messages(feed, batch)
    post_crash_state_sizes = state_rows(job(with_complete_until(feed, 17 * HOUR)))

    expected = expected_rows(name, tmp_path, messages)
    assert 0 < pre_crash_count < len(expected)
    assert_same_rows(feed.database.read(table), expected)
    assert pre_crash_files <= set(feed.database.read(table).inputFiles())
    assert pre_crash_state_sizes[-1] < 2 * max(pre_crash_state_sizes[:2])
    assert [sizes[-1] for sizes in post_crash_state_sizes] == [0] * len(
        post_crash_state_sizes
    )


def test_shift_is_emitted_when_slot_closes_and_gap_resets_segment(feed):
    gap_seconds = {"kept": HOUR, "paused": HOUR + 600}
    publish_messages(
        feed,
        as_messages(
            [(0, temperature_reading(sensor_id, 0, 0.0)) for sensor_id in gap_seconds]
        ),
    )
    shifts.detect_shifts(with_complete_until(feed, 2 * HOUR))
    publish_messages(
        feed,
        as_messages(
            [
                (event_time + HOUR, temperature_reading(sensor_id, event_time, 5.51))
                for sensor_id, event_time in gap_seconds.items()
            ],
            2,
        ),
    )
    shifts.detect_shifts(feed)
    assert_same_rows(
        feed.database.read(shifts.TEMPERATURE_SHIFTS),
        [("kept", datetime_at(HOUR), "up", 5.51, 0.0, 5.01)],
    )
    shifts.detect_shifts(with_complete_until(feed, 9 * HOUR))
    assert feed.database.read(shifts.TEMPERATURE_SHIFTS).count() == 1


def test_hourly_window_waits_for_allowed_lateness_and_late_messages_are_counted(feed):
    publish_messages(
        feed,
        as_messages(
            [
                (0, temperature_reading("flood", 0, 1.0)),
                (2 * HOUR - 1, humidity_reading("h", 0, 5.0)),
            ]
        ),
    )
    publish_rates(feed)
    assert feed.database.read(warming.WARMING_RATES).isEmpty()

    last_reading = temperature_reading("flood", HOUR - 1, 6.0)
    publish_messages(
        feed,
        as_messages([(2 * HOUR - 1, last_reading), (2 * HOUR - 0.5, last_reading)], 2),
    )
    publish_rates(with_complete_until(feed, 3 * HOUR))
    assert_same_rows(
        feed.database.read(warming.WARMING_RATES),
        [("A", datetime_at(0), 2, 0, 2, 6.0), ("A", datetime_at(HOUR), 0, 1, 0, None)],
    )


def test_recovery_must_arrive_strictly_after_breach_and_within_timeout(feed):
    delays = {
        "at once": 0,
        "barely": 1e-6,
        "just": 1_800,
        "too late": 1_800.000001,
        "before": -1,
    }
    breaches = [
        (4.5, temperature_reading(sensor_id, 0, 11.0))
        for sensor_id in (*delays, "around")
    ]
    in_range_readings = [
        (4.5 + delay, temperature_reading(sensor_id, 0, 10.0))
        for sensor_id, delay in delays.items()
    ]
    in_range_readings += [
        (arrival_time, temperature_reading("around", 0, -5.0))
        for arrival_time in (4, 5)
    ]
    messages = as_messages(
        sorted(breaches + in_range_readings, key=lambda arrival: arrival[0])
    )
    # The first run ends partway through messages that share a timestamp.
    publish_messages(feed, messages[:5])
    escalation.escalate_breaches(feed, lanes={"just": 3})
    assert feed.database.read(escalation.UNRECOVERED_BREACHES).isEmpty()
    publish_messages(feed, messages[5:])
    escalation.escalate_breaches(
        with_complete_until(feed, 1_816), lanes={"just": 7, "barely": 5}
    )
    escalated_df = feed.database.read(escalation.UNRECOVERED_BREACHES).select(
        "sensor_id", "escalated_at"
    )
    assert_same_rows(
        escalated_df,
        [
            (sensor_id, datetime_at(1_804.5))
            for sensor_id in ("at once", "too late", "before")
        ],
    )


def test_skewed_sensor_is_salted_and_needs_few_join_comparisons(feed, monkeypatch):
    monkeypatch.setattr(escalation, "SAMPLE_FRACTION", 0.5)
    arrivals = [
        (n / 100, temperature_reading("flood", 0, 11.0 * (n % 2))) for n in range(6_000)
    ]
    publish_messages(feed, as_messages(arrivals))
    query = escalation.escalate_breaches(with_complete_until(feed, HOUR))
    breach_state_rows, burst_state_rows = (
        operator.numRowsTotal for operator in query.recentProgress[0].stateOperators
    )
    assert (breach_state_rows, burst_state_rows) == (3_000, 6)
    assert (
        '{"flood": 2}'
        in feed.database.properties(escalation.UNRECOVERED_BREACHES).values()
    )
    escalated_df = feed.database.read(escalation.UNRECOVERED_BREACHES)
    assert_same_rows(escalated_df.select("msg_offset"), [(5_999,)])


@pytest.mark.parametrize("max_disorder", [0, 60])
def test_out_of_order_message_is_tolerated_or_logged(feed, caplog, max_disorder):
    feed = replace(feed, max_disorder=max_disorder)
    publish_messages(feed, as_messages([(100, temperature_reading("first", 0, 11.0))]))
    escalation.escalate_breaches(feed)
    publish_messages(
        feed, as_messages([(40, temperature_reading("overtaken", 0, 11.0))], 1)
    )
    escalation.escalate_breaches(with_complete_until(feed, HOUR))
    assert feed.database.read(escalation.UNRECOVERED_BREACHES).count() == 1 + bool(
        max_disorder
    )
    assert ("out of order" in caplog.text) == (not max_disorder)


def test_timeout_change_requires_full_refresh_that_ignores_stale_heartbeats(feed):
    publish_messages(
        feed,
        as_messages(
            [
                (0, temperature_reading("t", 0, 11.0)),
                (100, temperature_reading("t", 0, 1.0)),
            ]
        ),
    )
    escalation.escalate_breaches(with_complete_until(feed, HOUR))
    with pytest.raises(ValueError, match="begun with patience 1800"):
        escalation.escalate_breaches(feed, patience=5)
    publish_messages(
        feed, as_messages([(2_000, temperature_reading("waiting", 0, 11.0))], 2)
    )
    escalation.escalate_breaches(replace(feed, full_refresh=True), patience=5)
    escalated_df = feed.database.read(escalation.UNRECOVERED_BREACHES)
    assert_same_rows(
        escalated_df.select("sensor_id", "escalated_at"), [("t", datetime_at(5))]
    )


def test_shifts_are_detected_with_processing_time_trigger(feed):
    query_chain = shifts.detect_shifts(replace(feed, every="100 milliseconds"))
    try:
        arrivals = [
            (0, temperature_reading("t", 0, 9.0)),
            (600, temperature_reading("t", 600, 1.0)),
            (2 * HOUR, (None,) * 5),
        ]
        publish_messages(feed, as_messages(arrivals))
        query_chain.processAllAvailable()
        assert collect_tuples(
            feed.database.read(shifts.TEMPERATURE_SHIFTS).select("direction")
        ) == [("down",)]
    finally:
        query_chain.queries[0].stop()
        query_chain.awaitTermination()
    assert not any(query.isActive for query in query_chain.queries)
