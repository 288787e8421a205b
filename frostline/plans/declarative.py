"""Spark Declarative Pipelines definitions for the three core tables.

Call one of these functions from a source file listed in the pipeline spec. Spark's pipeline runner
then orders, materializes and refreshes the tables in place of this library's own jobs.
"""

from collections.abc import Callable

from pyspark import pipelines
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.payloads import decode_reading, expand_struct
from frostline.plans.star import (
    DIM_SENSORS,
    FACT_READINGS,
    WAREHOUSE_TEMPERATURE,
    max_temperature_by_location,
)
from frostline.sources.database import Table
from frostline.sources.topics import Topic


def declare_batch_tables(
    spark: SparkSession, sensors_path: str, readings_path: str
) -> None:
    """Declare all three tables as materialized views over the two exports."""
    _declare(
        pipelines.materialized_view,
        FACT_READINGS,
        lambda: spark.read.parquet(readings_path),
    )
    _declare_registry_and_maxima(spark, sensors_path)


def declare_stream_tables(spark: SparkSession, sensors_path: str, topic: Topic) -> None:
    """Declare the readings as a streaming table on ``topic`` and the rest as materialized views."""
    declare_streamed_readings(spark, topic)
    _declare_registry_and_maxima(spark, sensors_path)


def declare_streamed_readings(spark: SparkSession, topic: Topic) -> None:
    """Declare only the readings, as a streaming table on ``topic``."""

    def stream_readings() -> DataFrame:
        return topic.stream(spark).select(expand_struct(decode_reading(F.col("value"))))

    _declare(pipelines.table, FACT_READINGS, stream_readings)


def _declare_registry_and_maxima(spark: SparkSession, sensors_path: str) -> None:
    def compute_maxima() -> DataFrame:
        return max_temperature_by_location(
            spark.table(FACT_READINGS.name), spark.table(DIM_SENSORS.name)
        )

    _declare(
        pipelines.materialized_view,
        DIM_SENSORS,
        lambda: spark.read.parquet(sensors_path),
    )
    _declare(pipelines.materialized_view, WAREHOUSE_TEMPERATURE, compute_maxima)


def _declare(
    decorator: Callable, table: Table, query_fn: Callable[[], DataFrame]
) -> None:
    decorator(name=table.name, comment=table.comment)(query_fn)
