"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostline import model
from frostline.sources.reports import create_local_dataframe

NAN = float("nan")
INF = float("inf")
START = datetime(2025, 3, 25)


def datetime_at(seconds: float) -> datetime:
    """Returns the datetime ``seconds`` after the start of the test week."""
    return START + timedelta(seconds=seconds)


def timestamp_at(seconds: int) -> str:
    """Returns the ISO 8601 timestamp ``seconds`` after the start of the test week."""
    return datetime_at(seconds).isoformat() + "Z"


def temperature_reading(sensor_id: str, seconds: int, value: float | None) -> tuple:
    """Builds a temperature reading."""
    return (f"{sensor_id}@{seconds}", sensor_id, timestamp_at(seconds), value, "°C")


def humidity_reading(sensor_id: str, seconds: int, value: float | None) -> tuple:
    """Builds a humidity reading."""
    return (f"{sensor_id}@{seconds}", sensor_id, timestamp_at(seconds), value, "%RH")


def encode_payload(reading: Sequence) -> bytes:
    """Serializes a reading as a JSON message payload."""
    return json.dumps(dict(zip(model.READING_COLUMNS, reading, strict=True))).encode()


def make_sensors_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, model.SENSOR_SCHEMA, rows)


def readings_of(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, model.READING_SCHEMA, rows)


def make_messages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, model.MESSAGE_SCHEMA, rows)


def write_rows(path: Path, schema_ddl: str, rows: Sequence[Sequence]) -> str:
    """Overwrites the Parquet file at ``path`` with ``rows``, and returns the path."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    """Reads the rows of an input table without Spark."""
    return collect_tuples(pq.read_table(Path(data_dir) / f"{table}.parquet"))


def parse_timestamp(text: str | None) -> datetime | None:
    """Parses a reading timestamp without Spark; returns None if it is invalid."""
    try:
        parsed = datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None
    return parsed if parsed.isoformat() + "Z" == text else None


def is_temperature(reading: Sequence) -> bool:
    """Returns whether a reading has a sensor ID and a finite Celsius value."""
    _, sensor_id, _, value, unit = reading
    return (
        sensor_id is not None
        and unit == "°C"
        and value is not None
        and math.isfinite(value)
    )


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    """Runs a statement in DuckDB, with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collects the rows of a result as tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    """Sorts by non-float values first, so that floating-point error cannot change the order."""
    non_floats = [repr(cell) if not isinstance(cell, float) else "" for cell in row]
    floats = [
        INF if math.isnan(cell) else cell for cell in row if isinstance(cell, float)
    ]
    return non_floats, floats, repr(row)


def _cells_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Asserts that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual, expected = (
        sorted(collect_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
