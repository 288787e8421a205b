"""Exact quantiles per group, without collecting a group's values in a single task.

Spark's ``percentile`` and ``median`` keep all of a group's distinct values in one task's memory.
Here the distinct values of all groups are range-partitioned into bands of about equal size, so a
dense cluster of values spans many bands. The band counts identify which band contains a rank,
and only that band is sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.operators.ordered import running_frame
from frostline.sources.scratch import materialize

RankFunction = Callable[[Column], Column]


def value_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: Column | None = None
) -> DataFrame:
    """Materialize each group's distinct values with their frequency (``copies``) and ``band``.

    Every row counts once, or ``weight`` times. Within a group, bands increase with the values.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    value_counts = df.groupBy(*keys, value_column).agg(frequency.alias("copies"))
    banded = value_counts.repartitionByRange(*keys, value_column).withColumn(
        "band", F.spark_partition_id()
    )
    return materialize(banded, "histogram")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return, per group, ``value_count`` and one quantile column per probability.

    A quantile is the smallest value with at least that fraction of the group at or below it.
    Values must be finite and keys non-null; wrap nullable keys in a struct.
    """
    rank_functions = {
        name: lambda count, probability=probability: F.greatest(
            F.ceil(count * probability), F.lit(1)
        )
        for name, probability in probabilities.items()
    }
    return _values_at_ranks(
        value_histogram(df, keys, value_column), keys, value_column, rank_functions
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str = "median"
) -> DataFrame:
    """Return each group's ``value_count`` and median, averaging the middle two for even counts."""
    return histogram_median(
        value_histogram(df, keys, value_column), keys, value_column, output_column
    )


def histogram_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    output_column: str = "median",
) -> DataFrame:
    """Compute :func:`exact_median` from the result of :func:`value_histogram`."""
    rank_functions = {
        "_lower": lambda count: F.ceil(count / 2),
        "_upper": lambda count: F.floor(count / 2) + 1,
    }
    median = F.col("_lower") / 2 + F.col("_upper") / 2
    return _values_at_ranks(histogram, keys, value_column, rank_functions).select(
        *keys, "value_count", median.alias(output_column)
    )


def _values_at_ranks(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rank_functions: Mapping[str, RankFunction],
) -> DataFrame:
    """Return, per group, the value at each 1-based rank, given as a function of the group size."""
    ranks = {
        name: rank_fn(F.col("value_count")) for name, rank_fn in rank_functions.items()
    }

    group_window = Window.partitionBy(*keys)
    band_offset = F.col("_below")
    band_size = F.col("_size")
    contains_rank = F.array_contains(
        F.array(
            *(
                rank.between(band_offset + 1, band_offset + band_size)
                for rank in ranks.values()
            )
        ),
        True,
    )
    target_bands = (
        histogram.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("_size"))
        .withColumns(
            {
                "value_count": F.sum(band_size).over(group_window),
                "_below": F.sum(band_size).over(
                    running_frame(group_window.orderBy("band"))
                )
                - band_size,
            }
        )
        .filter(contains_rank)
    )

    band_window = running_frame(Window.partitionBy(*keys, "band").orderBy(value_column))
    return (
        histogram.join(target_bands, [*keys, "band"])
        .withColumn("_reached", band_offset + F.sum("copies").over(band_window))
        .groupBy(*keys, "value_count")
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value_column))).alias(
                    name
                )
                for name, rank in ranks.items()
            )
        )
    )
