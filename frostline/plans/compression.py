"""Lossy compression of each sensor's time series using the swinging door algorithm.

Hourly summaries lose event timing. This module keeps individual points instead, fewer where a
series is stable and more where it fluctuates, so that every original point can be reconstructed
within a given error bound.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import DAY, as_timestamp, epoch_second
from frostline.operators.selection import (
    select_measurements,
    select_timestamped_readings,
)
from frostline.operators.swinging_door import compress, decompress
from frostline.sources.database import Database, Table
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize, temporary_tables

log = logging.getLogger(__name__)

COMPRESSED_HISTORY = Table(
    "compressed_history",
    "The points of each sensor and unit between which straight lines restore all others",
    "sensor_id STRING, unit STRING, measured_at TIMESTAMP_NTZ, value DOUBLE",
)
COMPRESSION_REPORT = Table(
    "compression_report",
    "How many points compressed_history keeps, and the greatest error measured in the others",
)
# Expressed in each series' own unit; roughly the accuracy of a typical sensor probe.
MAX_ERROR = 0.5

_SERIES_KEYS = ["sensor_id", "unit"]


def compress_history(
    database: Database, readings: DataFrame, max_error: float = MAX_ERROR
) -> DataFrame:
    """Compress the readings to within ``max_error`` and overwrite ``compressed_history``.

    A point is the maximum finite value per sensor, unit and valid timestamp. The first and last
    points of each UTC day are always kept. All points are then reconstructed from the stored table,
    and the resulting metrics are written to ``compression_report``. Returns every point, with
    ``kept`` and ``rebuilt`` columns.
    """
    with temporary_tables() as materialize_result:
        valid_df = select_timestamped_readings(
            select_measurements(readings.filter(F.col("unit").isNotNull()))
        )
        series_df = valid_df.groupBy(*_SERIES_KEYS, "second").agg(
            F.max("value").alias("value")
        )
        series_df = materialize(series_df, "points")
        compressed_df = compress(series_df, _SERIES_KEYS, "second", max_error, DAY)
        database.replace(COMPRESSED_HISTORY, _with_measured_at(compressed_df))
        reconstructed_df = materialize_result(
            reconstruct_values(database, _with_measured_at(series_df)), "rebuilt-points"
        )

    report_df = reconstructed_df.agg(
        F.count("*").alias("point_count"),
        F.count_if("kept").alias("kept_count"),
        F.avg(F.col("kept").cast("int")).alias("kept_share"),
        F.lit(float(max_error)).alias("allowed_error"),
        F.max(F.abs(F.col("rebuilt") - F.col("value"))).alias("greatest_error"),
    )
    database.replace(COMPRESSION_REPORT, report_df)
    log.info(
        "Compressed the history: %s", database.read(COMPRESSION_REPORT).first().asDict()
    )
    return reconstructed_df


def reconstruct_values(database: Database, points: DataFrame) -> DataFrame:
    """Add ``kept`` and ``rebuilt`` to rows that have ``sensor_id``, ``unit`` and a whole-second
    ``measured_at``. Values outside a series' time range are not extrapolated."""
    probe_df, compressed_df = (
        df.withColumn("_second", epoch_second(F.col("measured_at")))
        for df in (points, database.read(COMPRESSED_HISTORY))
    )
    return decompress(
        probe_df, compressed_df.drop("measured_at"), _SERIES_KEYS, "_second", DAY
    ).drop("_second")


def _with_measured_at(series_df: DataFrame) -> DataFrame:
    return series_df.select(
        *_SERIES_KEYS, as_timestamp(F.col("second")).alias("measured_at"), "value"
    )


def compress_sensor_history(
    spark: SparkSession, data_dir: str, max_error: float = MAX_ERROR
) -> DataFrame:
    """Compress each sensor's history and return every point with its reconstructed value."""
    return compress_history(
        Database.scratch(spark), Exports(spark, data_dir).readings, max_error
    )
