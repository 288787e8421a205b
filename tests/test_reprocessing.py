"""Test the repair of quarantined messages. All malformed payloads here are synthetic."""

import json
import math
import re
from datetime import datetime, timedelta

import pytest

from frostline import model
from frostline.sources.reports import create_local_dataframe
from frostline.streaming.ingestion import (
    COMPLETE_READINGS,
    QUARANTINED_MESSAGES,
    ingest_with_quarantine,
)
from frostline.streaming.reprocessing import (
    repair_messages,
    reprocess_quarantine,
    reprocess_quarantined_messages,
)
from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    make_messages_df,
    datetime_at,
    read_rows,
)
from tests.test_crash_safety import CRASH_POINTS, crashing

READING = ("r", "s", "2025-03-25T00:00:00Z", 1.5, "°C")
VALID_PAYLOAD = json.dumps(dict(zip(model.READING_COLUMNS, READING)))
UNIX_TIME_PAYLOAD = VALID_PAYLOAD.replace('"2025-03-25T00:00:00Z"', "1742860800")
REPAIRABLE_PAYLOADS = [
    f" [ {VALID_PAYLOAD} ]",
    f'{{"data": {VALID_PAYLOAD}}}',
    f'[{{"data": {UNIX_TIME_PAYLOAD.replace("value", "VALUE")}}}]',
    VALID_PAYLOAD.replace("reading_id", "Reading_ID"),
    VALID_PAYLOAD.replace("1.5", '"15e-1"'),
    UNIX_TIME_PAYLOAD.replace("1742860800", '"1742860800"'),
]
UNREPAIRABLE_PAYLOADS = [
    *(
        None,
        "",
        "[]",
        "[null]",
        "7",
        VALID_PAYLOAD[:-9],
        f"[[{VALID_PAYLOAD}]]",
        f"[{VALID_PAYLOAD}, {VALID_PAYLOAD}]",
    ),
    *(
        json.dumps([VALID_PAYLOAD]),
        json.dumps({"data": VALID_PAYLOAD}),
        f'{{"data": [{VALID_PAYLOAD}]}}',
    ),
    *(
        f'{{"Data": {VALID_PAYLOAD}}}',
        f'{{"data": {VALID_PAYLOAD}, "more": 1}}',
        '{"unit": 1, "unit": 2}',
    ),
    *(
        VALID_PAYLOAD.replace("1.5", v)
        for v in ('"01"', '"1."', '" 1"', '"1,5"', '"1e999"', "NaN", "null")
    ),
    *(
        UNIX_TIME_PAYLOAD.replace("0800", suffix)
        for suffix in ("080", "08000", "0800.0")
    ),
    VALID_PAYLOAD.replace("unit", "unİt"),
]


def test_repairs_only_known_payload_errors(spark):
    numeric_id_payload = UNIX_TIME_PAYLOAD.replace(
        '"r"', "12345678901234567890123"
    ).replace('"s"', '" S\\n"')
    expected = [(payload, True, *READING) for payload in REPAIRABLE_PAYLOADS]
    expected += [
        (numeric_id_payload, True, "12345678901234567890123", " S\n", *READING[2:])
    ]
    expected += [(payload, False, *[None] * 5) for payload in UNREPAIRABLE_PAYLOADS]
    repaired_df = repair_messages(
        create_local_dataframe(spark, "payload STRING", [row[:1] for row in expected])
    )
    assert_same_rows(
        repaired_df.select("payload", "recovered", *model.READING_COLUMNS), expected
    )


def reference_parse_reading(fields):
    """Return the reading from a parsed payload, or None if it is invalid."""
    if not isinstance(fields, dict) or None in map(fields.get, model.READING_COLUMNS):
        return None
    value = fields["value"]
    timestamp = parse_timestamp(str(fields["timestamp"]))
    if type(value) in (int, float) and math.isfinite(value) and timestamp:
        return tuple(
            float(value) if c == "value" else str(fields[c])
            for c in model.READING_COLUMNS
        )
    return None


def reference_repair(fields):
    fields = fields[0] if isinstance(fields, list) and len(fields) == 1 else fields
    fields = (
        fields["data"]
        if isinstance(fields, dict) and list(fields) == ["data"]
        else fields
    )
    if not isinstance(fields, dict):
        return None
    fields = {name.lower(): value for name, value in fields.items()}
    if re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", str(fields.get("value"))):
        fields["value"] = float(fields["value"])
    if re.fullmatch(r"\d{10}", str(fields.get("timestamp"))):
        timestamp = datetime(1970, 1, 1) + timedelta(seconds=int(fields["timestamp"]))
        fields["timestamp"] = timestamp.isoformat() + "Z"
    return reference_parse_reading(fields)


def test_reprocessing_recorded_messages_matches_python_reference(spark, sample_dirs):
    sample_dir = str(sample_dirs / "sf0.01")
    expected = []
    for offset, partition, _, payload in read_rows(sample_dir, "reading_messages"):
        try:
            fields = json.loads((payload or b"").decode(errors="replace"))
        except ValueError:
            fields = None
        if not reference_parse_reading(fields):
            repaired = reference_repair(fields)
            expected.append(
                (partition, offset, bool(repaired), *(repaired or [None] * 5))
            )
    assert {row[2] for row in expected} == {True, False}
    assert_same_rows(reprocess_quarantined_messages(spark, sample_dir), expected)


@pytest.mark.parametrize("when", CRASH_POINTS)
def test_each_message_is_stored_exactly_once_after_crash(feed, when):
    def ingest(*payloads):
        feed.topic.store(
            make_messages_df(
                feed.spark, [(0, 0, datetime_at(0), p.encode()) for p in payloads]
            )
        )
        ingest_with_quarantine(feed)

    def assert_tables(valid_count, quarantined):
        assert_same_rows(
            feed.database.read(COMPLETE_READINGS).drop("batch_id"),
            [READING] * valid_count,
        )
        payloads_df = feed.database.read(QUARANTINED_MESSAGES).select("payload")
        assert_same_rows(payloads_df, [(payload.encode(),) for payload in quarantined])

    ingest(VALID_PAYLOAD, REPAIRABLE_PAYLOADS[0], "junk")
    with crashing(when):
        reprocess_quarantine(feed.database)
    assert_tables(
        *((2, ["junk"]) if when == "after" else (1, ["junk", REPAIRABLE_PAYLOADS[0]]))
    )
    ingest(REPAIRABLE_PAYLOADS[1])
    for _ in range(2):
        reprocess_quarantine(feed.database)
    assert_tables(3, ["junk"])
