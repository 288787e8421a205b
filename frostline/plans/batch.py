"""Main batch job: compute the maximum temperature per location from two Parquet exports.

The DataFrame and SQL implementations write the same three tables. Every run fully overwrites the
tables. A failed run never leaves a table partially written and is safe to retry.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from frostline.plans.star import (
    DIM_SENSORS,
    FACT_READINGS,
    HOURLY_SUMMARY,
    WAREHOUSE_TEMPERATURE,
    rebuild_temperatures,
    refresh_in_order,
    replace_core_table,
)
from frostline.sources.database import Database, Table, quote_name
from frostline.sources.exports import Exports
from frostline.sql_files import read_sql


def run_batch_job(
    database: Database,
    sensors_path: str,
    readings_path: str,
    refresh: Collection[str] | None = None,
) -> None:
    """Load both exports into tables and compute the maximum temperatures from those tables.

    If ``refresh`` is given, only the named tables are rewritten, even if the others are stale.
    """

    def load_export(table: Table, path: str) -> None:
        replace_core_table(database, table, database.spark.read.parquet(path))

    steps = {
        DIM_SENSORS: partial(load_export, DIM_SENSORS, sensors_path),
        FACT_READINGS: partial(load_export, FACT_READINGS, readings_path),
        WAREHOUSE_TEMPERATURE: partial(rebuild_temperatures, database),
    }
    refresh_in_order(database.spark, steps, refresh)


@dataclass(frozen=True)
class SqlDataset:
    """A table defined by a name, a comment and a Spark SQL query."""

    table: Table
    query: str

    def store(self, database: Database) -> None:
        """Overwrite the table with the query result."""
        replace_core_table(database, self.table, database.spark.sql(self.query))


def dataset_from_export(table: Table, path: str) -> SqlDataset:
    """Define ``table`` as an unmodified copy of the Parquet dataset at ``path``."""
    query = read_sql("plans", "definitions/copy_of_export.sql")
    return SqlDataset(table, query.format(path=quote_name(str(path))))


def _build_maxima_dataset(database: Database) -> SqlDataset:
    """Define the maximum temperature dataset over the current raw readings and hourly rollups."""
    readings_source = database.qualified(FACT_READINGS)
    if database.partitions(HOURLY_SUMMARY):
        union_query = read_sql("plans", "definitions/raw_and_retired.sql")
        readings_source = f"({union_query.format(raw=readings_source, retired=database.qualified(HOURLY_SUMMARY))})"
    query = read_sql("plans", "definitions/warehouse_temperature.sql")
    query = query.format(
        readings=readings_source, sensors=database.qualified(DIM_SENSORS)
    )
    return SqlDataset(WAREHOUSE_TEMPERATURE, query)


def run_batch_sql_job(
    database: Database,
    sensors_path: str,
    readings_path: str,
    refresh: Collection[str] | None = None,
) -> None:
    """Run the SQL version of :func:`run_batch_job`, using the query files in ``definitions``."""
    datasets = dataset_from_export(DIM_SENSORS, sensors_path), dataset_from_export(
        FACT_READINGS, readings_path
    )
    steps = {dataset.table: partial(dataset.store, database) for dataset in datasets}
    steps[WAREHOUSE_TEMPERATURE] = lambda: _build_maxima_dataset(database).store(
        database
    )
    refresh_in_order(database.spark, steps, refresh)


def create_loaded_database(exports: Exports) -> Database:
    """Create a scratch database and populate it by running the batch job once."""
    database = Database.scratch(exports.spark)
    run_batch_job(database, exports.path("sensors"), exports.path("readings"))
    return database


def batch_warehouse_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job in a new database and return the maximum temperature per location."""
    return create_loaded_database(Exports(spark, data_dir)).read(WAREHOUSE_TEMPERATURE)


def batch_warehouse_temperature_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL batch job in a new database and return the maximum temperature per location."""
    exports = Exports(spark, data_dir)
    database = Database.scratch(spark)
    run_batch_sql_job(database, exports.path("sensors"), exports.path("readings"))
    return database.read(WAREHOUSE_TEMPERATURE)
