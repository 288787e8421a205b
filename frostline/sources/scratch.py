"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from frostline.sources.files import resolve_hadoop_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"

_Folders = list[tuple[SparkSession, str]]
# Folders created by this thread in its innermost ``temporary_tables`` block.
_temporary: ContextVar[_Folders | None] = ContextVar("temporary", default=None)


class BucketSpec(NamedTuple):
    """Hash bucketing on one column. Tables with the same spec can be joined without a shuffle.

    By default, rows are repartitioned to produce one file per bucket. If each task has few distinct
    values of the column, disable ``gather``: each task then writes one file per bucket it contains.
    """

    column: str
    count: int
    gather: bool = True


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="frostline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/frostline/{purpose}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(
    rows: DataFrame,
    purpose: str,
    compression: str = "snappy",
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics
    for join planning. Inside :func:`temporary_tables`, the data is scoped to the block.
    If ``buckets`` is given, the output is bucketed accordingly.
    """
    return _store(rows, _temporary.get(), purpose, compression, buckets)


@contextmanager
def temporary_tables() -> Iterator[Callable[..., DataFrame]]:
    """Delete all data written by :func:`materialize` in this block when it exits successfully.

    DataFrames that read those tables must not be used outside the block. To keep a result,
    materialize it with the yielded function, which scopes it to the enclosing block, if any.
    """
    outer_folders, temp_folders = _temporary.get(), []
    token = _temporary.set(temp_folders)
    try:
        yield lambda rows, *args, **kwargs: _store(rows, outer_folders, *args, **kwargs)
    finally:
        _temporary.reset(token)
    for spark, folder in temp_folders:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _store(
    rows: DataFrame,
    made: _Folders | None,
    purpose: str,
    compression: str = "snappy",
    buckets: BucketSpec | None = None,
) -> DataFrame:
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    if buckets:
        materialized_df = _write_bucketed(rows, folder, compression, buckets)
    else:
        rows.write.parquet(folder, compression=compression)
        materialized_df = spark.read.schema(rows.schema).parquet(folder)
    if made is not None:
        made.append((spark, folder))
    return materialized_df


def _write_bucketed(
    rows: DataFrame, folder: str, compression: str, buckets: BucketSpec
) -> DataFrame:
    """Write bucketed Parquet and read it back. Bucketing metadata requires a catalog table, but
    the DataFrame retains it, so the external table is dropped as soon as it is resolved.
    """
    spark = rows.sparkSession
    table_name = f"frostline_{uuid.uuid4().hex}"
    bucket_args = (
        min(buckets.count, int(spark.conf.get(_MAX_BUCKETS_KEY))),
        buckets.column,
    )
    empty_writer = rows.limit(0).write.bucketBy(*bucket_args)
    empty_writer.saveAsTable(
        table_name, "parquet", path=folder, compression=compression
    )
    # An insert is a plain write, so ``releasing_shuffles`` can clean up its shuffle files.
    (rows.repartition(*bucket_args) if buckets.gather else rows).write.insertInto(
        table_name
    )
    bucketed_df = spark.table(table_name).select("*")
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write instead of waiting for garbage collection.
    A job with several large passes then only needs enough disk space for the largest one.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
