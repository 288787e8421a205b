"""An inner join for keys that may be skewed on both sides at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators.joins import join_lookup, row_hash
from frostline.sources.scratch import materialize, get_shuffle_partitions

PAIRS_PER_TILE = 4_000_000


def join_tiled(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equi-join on ``keys``, splitting a skewed key's row pairs into tiles for separate tasks.

    Salting one side would replicate the other once per task. Nearly square tiles replicate each
    side only about the square root of that many times. The keys of both sides are read several
    times, so materialize inputs that are expensive to compute.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    # Add one so that a skewed key with no match on the other side is also spread across tasks.
    left_count = F.count_if("_left") + 1.0
    right_count = F.count_if(~F.col("_left")) + 1.0
    tile_count = left_count * right_count / PAIRS_PER_TILE
    grid_rows = F.ceil(
        F.least(F.sqrt(tile_count * left_count / right_count), tile_count)
    )
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        grid_rows.alias("_rows"), F.ceil(tile_count / grid_rows).alias("_columns")
    )
    skewed_keys = materialize(grid_sizes.filter("_rows > 1 OR _columns > 1"), "crowded")
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))

    tile_keys = [*keys, "_rows", "_columns"]

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            join_lookup(df.withColumn("_hash", row_hash(df)), skewed_keys, keys, "left")
            .fillna(1, [salt_column, replica_column])
            .withColumn(salt_column, F.pmod("_hash", salt_column))
            .withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1)),
            )
            .drop("_hash")
            # Use a fixed partition count, since AQE would coalesce by input size, not pair count.
            .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        )

    joined = salt_and_replicate(left, "_rows", "_columns").join(
        salt_and_replicate(right, "_columns", "_rows"), tile_keys
    )
    return joined.drop("_rows", "_columns")
