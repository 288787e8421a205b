"""Edge-case rows for every table: nulls, duplicates, ties, day/bucket boundaries, malformed text.

All rows, including the corrupted payloads, are synthetic test data.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostline import model
from tests.helpers import (
    INF,
    NAN,
    temperature_reading,
    humidity_reading,
    datetime_at,
    encode_payload,
    timestamp_at,
)

DAY = 86_400
# Start times of the hour skipped by Central European DST and of the recorded topic, respectively.
DST_GAP_START = 5 * DAY + 2 * 3_600
TOPIC_START = 6 * DAY + 21 * 3_600

SENSORS = [
    ("cold", "depot", "temperature"),
    ("cold", "depot", "temperature"),
    ("cold", "Depot ", "temperature"),
    ("twin", "depot", "temperature"),
    ("flood", "depot", "temperature"),
    ("damp", "depot", "humidity"),
    ("both", "depot", "temperature"),
    ("both", "depot", "humidity"),
    ("homeless", None, "temperature"),
    ("blank", "attic", "temperature"),
    ("mute", "cellar", "temperature"),
    ("shouted", "cellar", "Temperature"),
    ("untyped", "cellar", None),
    ("", "", "temperature"),
    (None, "depot", "temperature"),
    (None, None, None),
]
NEXT_SENSORS = [
    ("cold", "yard", "temperature"),
    ("twin", "depot", "humidity"),
    ("homeless", None, "temperature"),
    ("both", None, None),
    ("new", "yard", "temperature"),
    (None, None, None),
]
BAD_TIMESTAMPS = [
    None,
    "",
    "yesterday",
    "1742860800",
    "2025-02-29T00:00:00Z",
    "2025-04-31T00:00:00Z",
    "2025-03-25T24:00:00Z",
    "2025-03-25T00:00:60Z",
    "2025-03-25T00:00:00",
    "2025-03-25 00:00:00Z",
    "2025-03-25T00:00:00.5Z",
    "2025-03-25T00:00:00+00:00",
    "2025-03-25T00:00:00Z\n",
    "2025-3-25T00:00:00Z",
]
EXTREME_TIMESTAMPS = [
    "0001-01-01T00:00:00Z",
    "1582-10-10T12:00:00Z",
    "1969-12-31T23:59:59Z",
    "1970-01-01T00:00:00Z",
    "2036-02-29T06:28:16Z",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"12",
    b"{}",
    b"not json",
    b"\xff\xfe",
    b'{"reading_id": "cut", "value":',
    b'[{"reading_id": "listed"}]',
    b'{"Reading_ID": "cased", "extra": {"nested": [1]}, "flag": true}',
    b'{"reading_id": 7, "sensor_id": "cold", "timestamp": 1743455000, "value": 3, "unit": "C"}',
    b'{"reading_id": "q", "sensor_id": "cold", "timestamp": "x", "value": "1.5", "unit": "C"}',
]
CHANGES = [
    (9_001, datetime_at(DAY), "upsert", "cold", "yard", "temperature"),
    (9_001, datetime_at(DAY), "upsert", "cold", "yard", "temperature"),
    (9_002, datetime_at(DAY + 600), "upsert", "cold", "yard", "temperature"),
    (9_003, datetime_at(2 * DAY), "delete", "cold", None, None),
    (9_004, datetime_at(DST_GAP_START + 0.5), "upsert", "cold", None, "temperature"),
    (9_005, datetime_at(DAY - 600), "upsert", "cold", "back-dated", "temperature"),
    (9_006, datetime_at(3 * DAY), "upsert", "twin", "yard", "temperature"),
    (9_007, datetime_at(3 * DAY), "delete", "twin", None, None),
    (9_008, datetime_at(0), "delete", "never-listed", None, None),
    (-1, datetime_at(4 * DAY), "upsert", "flood", "depot", "humidity"),
]
INSPECTIONS = [
    (9_001, "cold", datetime(2025, 4, 3), True),
    (9_002, "cold", datetime(2025, 4, 3), False),
    (9_003, "blank", datetime(2025, 4, 8), None),
    (9_004, None, datetime(2025, 4, 8), True),
]


def edge_case_readings(boundary_times: list[int], seed: int) -> list[tuple]:
    """Generate series spanning each of ``boundary_times``, then readings with invalid fields."""
    rng = random.Random(seed)
    rows = []
    for boundary in boundary_times:
        for second in range(boundary - 7_200, boundary + 7_200, 600):
            temperature = rng.choice([-5.01, -5.0, 0.0, 2.5, 10.0, 10.01, 12.0])
            rows += [
                temperature_reading("cold", second, temperature),
                temperature_reading("twin", second, temperature / 2),
            ]
            rows += [
                humidity_reading(
                    "damp",
                    second + rng.choice([0, 300]),
                    rng.choice([0.0, 55.5, 101.0]),
                )
            ]
            rows += [
                temperature_reading("homeless", second, 4.0),
                temperature_reading("blank", second, None),
            ]
        for _ in range(150):
            second = boundary + rng.randrange(-4_000, 4_000)
            rows.append(
                temperature_reading("flood", second, round(rng.uniform(8, 11), 2))
            )
        rows += [
            temperature_reading("both", boundary + offset, 11.0)
            for offset in (0, 900, 1_801, 5_401, 9_002)
        ]
    rows = [row for row in rows if rng.random() > 0.1]
    rows += rng.sample(rows, 30)

    event_time = boundary_times[0]
    rows += [
        temperature_reading("flood", event_time, value)
        for value in (None, INF, -INF, -127.0, 327.67)
    ]
    rows += [
        temperature_reading(sensor_id, event_time, 1.0)
        for sensor_id in ("", "shouted", " Sensor_0042 ", "SENSOR1" * 2)
    ]
    rows += [
        temperature_reading("shouted", event_time, NAN),
        humidity_reading("both", event_time, 50.0),
        (None,) * 5,
    ]
    rows += [
        (reading_id, "cold", timestamp_at(event_time), 1.0, "°C")
        for reading_id in (None, None, "", "")
    ]
    rows += [
        ("unit", "cold", timestamp_at(event_time), 41.0, unit)
        for unit in (None, "°F", "°c", "%RH")
    ]
    rows += [
        ("time", "twin", timestamp, 11.0, "°C")
        for timestamp in BAD_TIMESTAMPS + EXTREME_TIMESTAMPS
    ]
    return rows


def edge_case_messages() -> list[tuple]:
    """Generate on-time, early, late and simultaneous messages, mixed with malformed payloads."""
    rng = random.Random(3)
    readings = edge_case_readings(
        [TOPIC_START + 3 * 3_600, TOPIC_START + 6 * 3_600], seed=4
    )
    messages = [
        (rng.uniform(0, 30_000) + TOPIC_START, payload)
        for payload in MALFORMED_PAYLOADS
    ]
    for reading in readings:
        if reading[3] in (INF, -INF):
            continue
        sensor_id, _, second = (reading[0] or "").rpartition("@")
        delay = rng.choice([0, 0, 0, 0.25, -1, 600, 601, 3_600, 3_601])
        messages.append(
            (
                (int(second) if sensor_id else TOPIC_START) + delay,
                encode_payload(reading),
            )
        )

    rows, next_offsets = [], {901: 4_000, 902: 0}
    for arrival_time, payload in sorted(messages, key=lambda message: message[0]):
        partition = rng.choice(list(next_offsets))
        next_offsets[partition] += 1 if rng.random() > 0.02 else rng.choice([2, 5_000])
        rows.append(
            (partition, next_offsets[partition], datetime_at(arrival_time), payload)
        )
    return rows


def copy_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    edge_cases_by_table = {
        "sensors": (model.SENSOR_SCHEMA, SENSORS),
        "sensors_next": (model.SENSOR_SCHEMA, NEXT_SENSORS),
        "readings": (
            model.READING_SCHEMA,
            edge_case_readings([DAY, DST_GAP_START, 7 * DAY], seed=1),
        ),
        "readings_next": (
            model.READING_SCHEMA,
            edge_case_readings([7 * DAY, 2 * DAY], seed=2),
        ),
        "reading_messages": (model.MESSAGE_SCHEMA, edge_case_messages()),
        "sensor_changes": (model.SENSOR_CHANGE_SCHEMA, CHANGES),
        "sensor_inspections": (model.INSPECTION_SCHEMA, INSPECTIONS),
    }
    for name, (ddl, rows) in edge_cases_by_table.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        source_table = (
            pq.read_table(source_dir / f"{name}.parquet")
            .select(schema.names)
            .cast(schema)
        )
        edge_case_table = pa.table(list(zip(*rows, strict=True)), schema=schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{name}.parquet",
        )
