"""Core star schema tables, maintained by both the batch and streaming jobs."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.model import READING_SCHEMA, SENSOR_SCHEMA
from frostline.operators.selection import select_sensor_locations
from frostline.sources.database import Database, Table

DIM_SENSORS = Table("dim_sensors", "Sensors dimensional table", SENSOR_SCHEMA)
FACT_READINGS = Table(
    "fact_readings", "Fact table with sensors readings", READING_SCHEMA
)
WAREHOUSE_TEMPERATURE = Table(
    "fact_warehouse_temperature",
    "Fact table of temperature statistics per location",
    "location STRING, max_temperature DOUBLE",
)
# Created by the first retention run, and committed atomically with the readings table.
HOURLY_SUMMARY = Table(
    "hourly_reading_summary",
    "Counts and extremes of the retired readings per sensor, unit and UTC clock hour",
    "sensor_id STRING, unit STRING, hour_start TIMESTAMP_NTZ, row_count BIGINT, "
    "finite_count BIGINT, min_value DOUBLE, mean_value DOUBLE, max_value DOUBLE, day DATE",
    partition_by=("day",),
    family=FACT_READINGS.name,
)


def max_temperature_by_location(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the maximum value from each location's temperature sensors, regardless of unit.

    Nulls are ignored and NaN sorts above every number. Pre-aggregating by sensor reduces the join
    input to one row per sensor, however many readings it sent.
    """
    sensor_maxima = readings.groupBy("sensor_id").agg(F.max("value").alias("peak"))
    return (
        sensor_maxima.join(select_sensor_locations(sensors), "sensor_id")
        .groupBy("location")
        .agg(F.max("peak").alias("max_temperature"))
    )


def replace_core_table(database: Database, table: Table, df: DataFrame) -> None:
    """Overwrite a table with ``df``. Overwriting the readings also drops the hourly summary."""
    database.replace(table, df)
    if table == FACT_READINGS:
        database.drop(HOURLY_SUMMARY)


def rebuild_temperatures(database: Database) -> None:
    """Recompute the maxima from the stored registry, raw readings and hourly summary."""
    values = database.read(FACT_READINGS).select("sensor_id", "value")
    if database.partitions(HOURLY_SUMMARY):
        values = values.union(
            database.read(HOURLY_SUMMARY).select("sensor_id", "max_value")
        )
    maxima = max_temperature_by_location(values, database.read(DIM_SENSORS))
    database.replace(WAREHOUSE_TEMPERATURE, maxima)


def refresh_in_order(
    spark: SparkSession,
    steps: Mapping[Table, Callable[[], object]],
    table_names: Collection[str] | None,
) -> None:
    """Run the refresh step of each table in ``table_names``, or of every table if it is None.

    The registry and readings are independent, so they load concurrently. The maxima are refreshed
    only if both loads succeed, so nothing is derived from a failed input.
    """
    known_tables = [table.name for table in steps]
    unknown_tables = sorted(set(table_names or ()) - set(known_tables))
    if unknown_tables:
        raise ValueError(
            f"cannot refresh {unknown_tables}; this job's tables are {known_tables}"
        )
    selected_steps = {
        table: step
        for table, step in steps.items()
        if table_names is None or table.name in table_names
    }
    refresh_maxima = selected_steps.pop(WAREHOUSE_TEMPERATURE, None)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step))
            for step in selected_steps.values()
        ]
    for future in futures:
        future.result()
    if refresh_maxima:
        refresh_maxima()
