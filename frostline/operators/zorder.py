"""Z-order clustering, so that Parquet statistics allow data skipping on several columns at once.

Sorting by one column and then another lets a reader skip by the first only. Interleaving the bits
of both puts rows that are close in every column into the same files and pages: of ``n`` pages, a
point lookup on either of two columns reads about ``sqrt(n)``. The bits come from each value's
quantile rank, not the value itself, so none are wasted on a common prefix or a skewed column.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from frostline.operators.joins import row_hash

QUANTILE_BITS = 10
# The quantiles affect only the data layout, never query results, so a sample is sufficient.
_SAMPLE_ROWS = 100_000
_SAMPLED_CHARACTERS = 64


def cluster_by_zorder(
    df: DataFrame, columns: Sequence[str], partitions: int
) -> DataFrame:
    """Cluster rows into ``partitions`` sorted Z-order ranges over string or numeric columns.

    Nulls sort first. Rows that are equal in all of the columns are still distributed evenly.
    """
    if not 0 < len(columns) * QUANTILE_BITS < 64:
        raise ValueError(f"a curve takes 1 to {63 // QUANTILE_BITS} columns")
    rank_columns = [f"_rank{index}" for index in range(len(columns))]
    ranked = df.withColumn("_spread", row_hash(df))
    for name, boundaries, rank_column in zip(
        columns, _sample_quantiles(df, columns), rank_columns
    ):
        ranked = _with_rank(ranked, name, boundaries, rank_column)
    interleave_expr = " | ".join(
        f"shiftleft(bigint(getbit({rank_column}, {bit})), {bit * len(rank_columns) + index})"
        for index, rank_column in enumerate(rank_columns)
        for bit in range(QUANTILE_BITS)
    )
    return (
        ranked.withColumn("_z", F.expr(interleave_expr))
        .drop(*rank_columns)
        .repartitionByRange(partitions, "_z", *columns, "_spread")
        .sortWithinPartitions("_z", *columns)
        .drop("_z", "_spread")
    )


def _sample_quantiles(df: DataFrame, columns: Sequence[str]) -> list[list]:
    """Return each column's ascending quantile boundaries from a sample; empty if all null."""

    def truncate_if_string(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return F.left(name, F.lit(_SAMPLED_CHARACTERS)) if is_string else F.col(name)

    fraction = min(1.0, _SAMPLE_ROWS / max(df.count(), 1))
    sample = (
        df.select(*map(truncate_if_string, columns)).sample(fraction, seed=0).toArrow()
    )
    num_bins = 1 << QUANTILE_BITS
    sorted_samples = (
        column.drop_null().sort().to_pylist() for column in sample.columns
    )
    return [
        values and [values[len(values) * n // num_bins] for n in range(1, num_bins)]
        for values in sorted_samples
    ]


def _with_rank(
    df: DataFrame, value_column: str, boundaries: list, rank_column: str
) -> DataFrame:
    """Add ``rank_column``, the number of boundaries at or below the value, using binary search.

    One projection per step lets Spark generate code for the search, which it would not for a fold.
    """
    array_type = ArrayType(df.schema[value_column].dataType)
    df = df.withColumn(rank_column, F.lit(0))
    for bit in reversed(range(QUANTILE_BITS)):
        pivots = F.from_json(
            F.lit(json.dumps(boundaries[(1 << bit) - 1 :: 2 << bit])), array_type
        )
        in_upper_half = F.when(
            F.get(pivots, rank_column) <= F.col(value_column), 1
        ).otherwise(0)
        df = df.withColumn(rank_column, 2 * F.col(rank_column) + in_upper_half)
    return df
