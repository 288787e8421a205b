"""Corpus table reader and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet dataset ``<table>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that collides with no column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def is_held_out(doc_id: Column, num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds`` folds.

    Fold assignment depends only on a hash of the id. A null id is never held out.
    """
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % num_folds == 1, F.lit(False)
    )
