"""Helpers for searches that broadcast blocks of queries to avoid shuffling the shards."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each shard is one multi-megabyte row, so give it its own row group to be read independently.
SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

_ROW_BYTES = 32


def split_by_size(
    df: DataFrame, key: str, row_size: Column, max_bytes: int
) -> list[DataFrame]:
    """Hash-partition rows of ``row_size`` bytes by ``key`` into one or more blocks.

    Block sizes are measured, so no block exceeds ``max_bytes`` once its largest key is excluded.
    """
    if max_bytes < 1:
        raise ValueError("a block must have room for a byte")
    key_sizes = df.groupBy(key).agg(F.sum(row_size + _ROW_BYTES).alias("size"))
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64(key), F.lit(n_blocks))
        block_sizes = key_sizes.groupBy(block_id).agg(
            (F.sum("size") - F.max("size")).alias("size")
        )
        largest_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return [df.filter(block_id == i) for i in range(n_blocks)]
        n_blocks = ceil(n_blocks * largest_size / max_bytes)
