"""Column expressions: time arithmetic, payload decoding, seeded randomness and climate formulas."""

import uuid
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from frostline.functions import climate, draws, instants, payloads
from frostline.sources.reports import create_local_dataframe
from tests import simulator
from tests.helpers import NAN, assert_same_rows, collect_tuples
from tests.odd_rows import BAD_TIMESTAMPS

NULL_READING = (None,) * 5


def test_invalid_or_nonstandard_timestamps_parse_to_null(spark):
    raw_df = create_local_dataframe(
        spark, "text STRING", [(text,) for text in BAD_TIMESTAMPS]
    )
    assert set(
        collect_tuples(raw_df.select(instants.parse_instant(F.col("text"))))
    ) == {(None,)}


def test_timestamps_keep_utc_time_and_date_in_any_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 30, 2, 30),
        datetime(2025, 10, 26, 2, 30),
        datetime(2025, 3, 25, 23, 59, 59),
        datetime(2024, 2, 29),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    raw_df = create_local_dataframe(
        spark, "text STRING", [(f"{ts.isoformat()}Z",) for ts in timestamps]
    )
    epoch_seconds = instants.parse_instant(F.col("text"))
    assert_same_rows(
        raw_df.select(
            instants.format_instant(epoch_seconds) == F.col("text"),
            instants.as_timestamp(epoch_seconds),
            instants.as_day(epoch_seconds),
            instants.as_timestamp(instants.floor_to(epoch_seconds, instants.HOUR)),
        ),
        [(True, ts, ts.date(), ts.replace(minute=0, second=0)) for ts in timestamps],
    )


def test_round_trip_preserves_microseconds(spark):
    rows = [
        (datetime(2025, 3, 30, 2, 30, 0, 1),),
        (datetime(1969, 12, 31, 23, 59, 59, 999),),
    ]
    micros = instants.epoch_micros(F.col("at"))
    timestamps_df = create_local_dataframe(spark, "at TIMESTAMP_NTZ", rows)
    assert_same_rows(timestamps_df.select(instants.micros_as_timestamp(micros)), rows)


def test_interval_expands_to_all_days_including_both_endpoints(spark):
    days = instants.midnights_between(F.lit(-1), F.lit(instants.DAY))
    midnights_df = spark.range(1).select(F.explode(days).alias("midnight"))
    assert_same_rows(
        midnights_df.select(instants.as_day(F.col("midnight"))),
        [(date(1969, 12, 31),), (date(1970, 1, 1),), (date(1970, 1, 2),)],
    )


def test_decoding_yields_one_row_per_payload_and_nulls_only_invalid_fields(spark):
    # The malformed payloads are synthetic test data.
    cases = {
        '{"reading_id":"a","value":1.5,"unit":"°C"}'.encode(): (
            "a",
            None,
            None,
            1.5,
            "°C",
        ),
        b'{"unit":"\\u00b0C","value":3,"x":{"value":4}}': (None, None, None, 3.0, "°C"),
        b'{"reading_id":"a","value":"warm","unit":"u"}': ("a", None, None, None, "u"),
        b'{"reading_id":"a","value":"1.5"}': ("a", None, None, None, None),
        b'{"reading_id":"a","value":"+INF"}': ("a", None, None, None, None),
        b'{"value" : "-INF","unit":"-INF"}': (None, None, None, None, "-INF"),
        b'{"reading_id":7,"value":NaN}': ("7", None, None, NAN, None),
        b'{"Reading_ID":"a"}': NULL_READING,
        b'{"reading_id":"a","value":': NULL_READING,
        b'[{"reading_id":"a"}]': NULL_READING,
        b"not json": NULL_READING,
        b"null": NULL_READING,
        b"\xff\xfe": NULL_READING,
        b"": NULL_READING,
        None: NULL_READING,
    }
    messages_df = create_local_dataframe(
        spark, "payload BINARY", [(payload,) for payload in cases]
    )
    fields = payloads.expand_struct(payloads.decode_reading(F.col("payload")))
    assert_same_rows(
        messages_df.select("payload", fields),
        [(payload, *expected) for payload, expected in cases.items()],
    )


def test_random_draws_are_uniform_and_independent_of_partitioning(spark):
    def generate_rows(num_partitions: int, seed: int = 1) -> list[tuple]:
        return collect_tuples(
            spark.range(0, 3_000, 1, num_partitions).select(
                draws.uniform(seed, "fraction", "id"),
                simulator.choice(["a", "b", "c"], seed, "letter", "id"),
                simulator.uuid4(seed, "name", "id"),
            )
        )

    rows = generate_rows(1)
    assert rows == generate_rows(7) != generate_rows(1, seed=2)
    fractions, letters, uuids = zip(*rows, strict=True)
    assert 0 <= min(fractions) and max(fractions) < 1
    assert sum(fractions) / len(rows) == pytest.approx(0.5, abs=0.03)
    assert Counter(letters) == pytest.approx(
        {"a": 1_000, "b": 1_000, "c": 1_000}, abs=130
    )
    assert len(set(uuids)) == len(rows)
    assert all(str(uuid.UUID(value, version=4)) == value for value in uuids)


def test_climate_formulas_match_reference_values(spark):
    result_df = spark.range(1).select(
        climate.dew_point(F.lit(20.0), F.lit(50.0)),
        climate.dew_point(F.lit(4.0), F.lit(100.0)),
        climate.dew_point(F.lit(4.0), F.lit(0.0)),
        climate.dew_point(F.lit(-243.12), F.lit(50.0)),
        climate.kinetic_temperature(climate.degradation_rate(F.lit(5.0))),
        climate.fahrenheit_to_celsius(F.lit(212.0)),
    )
    assert tuple(result_df.first()) == pytest.approx(
        (9.26, 4.0, None, None, 5.0, 100.0), abs=0.01
    )
