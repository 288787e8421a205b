"""Interval joins implemented as equi-joins whose cost scales with the output size.

A range condition alone makes Spark compare every pair of rows with the same key, and fixed-width
bins fail when a bad timestamp stretches an interval over decades. This module uses hierarchical
bins, with each level eight times as wide as the one below. An interval is decomposed into the
widest bins that fit, as in a segment tree: at most 14 per level. A point probes one bin per level,
so it matches each containing interval exactly once. Only the two narrow bins at an interval's ends
can produce false positives.

Where intervals are dense, the number of overlapping pairs grows quadratically. Most callers only
need a total per interval or an existence check, and both can be computed from running sums over
the endpoints without generating pairs.

Intervals are half-open, ``[start, end)``, with integer bounds. Rows with a null key, a null bound
or an empty interval match nothing. The two sides must share no column names except the join keys.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.instants import floor_to
from frostline.operators.joins import join_lookup
from frostline.operators.ordered import with_running_sums
from frostline.operators.tiles import join_tiled
from frostline.sources.scratch import materialize

_FANOUT_BITS = 3
_BIN_COLUMNS = ["_level", "_bin"]
# Bucket size for running sums, measured in level-0 (narrowest) bins.
_BINS_PER_BUCKET = 128


class Span(NamedTuple):
    """The names of the columns that hold an interval's bounds."""

    start: str
    end: str

    @property
    def is_filled(self) -> Column:
        """Whether the interval is non-empty."""
        return F.col(self.start) < F.col(self.end)

    def shared_with(self, other: "Span") -> Column:
        """Return the length of the overlap with ``other``, assuming the intervals overlap."""
        return F.least(self.end, other.end) - F.greatest(self.start, other.start)


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    width: int,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal ``keys`` and overlapping intervals, returning each pair once.

    ``width`` is the narrowest bin width and only affects performance; use the length of a short
    interval. When two intervals overlap, one starts inside the other, so this runs as two
    point-in-interval joins. The first join handles equal starts.

    ``how`` is inner, left, left_semi or left_anti. The last two do not generate pairs.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"an interval join cannot be '{how}'")
    left = materialize(left, "intervals")
    right = materialize(right.filter(right_span.is_filled), "intervals")
    join_args = (right, keys, left_span, right_span, width)
    if how == "inner":
        return _find_overlapping_pairs(left.filter(left_span.is_filled), *join_args)
    totals_df = with_overlap_totals(left, *join_args, name="_overlaps")
    has_match = F.col("_overlaps.count") > 0
    filtered_df = totals_df.filter(
        has_match if how == "left_semi" else ~has_match
    ).drop("_overlaps")
    if how != "left":
        return filtered_df
    pairs = _find_overlapping_pairs(left.filter(left_span.is_filled), *join_args)
    return pairs.unionByName(filtered_df, allowMissingColumns=True)


def with_overlap_totals(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    width: int,
    name: str = "overlaps",
) -> DataFrame:
    """Add a struct column ``name`` to each left row with the ``count`` of overlapping right
    intervals that share its ``keys`` and the total overlap ``length``. Both are 0 if none overlap.

    The count is the number of right intervals that start before the left end, minus those that end
    at or before the left start. The length is their cumulative coverage at the left end minus that
    at the left start. Cost is linear in the row count, and a task sorts at most one row per
    position in a bucket, regardless of key skew.

    ``width`` is as for :func:`join_overlapping`. Here the sides may share column names or be the
    same table. Both are read several times, so materialize expensive inputs first.
    """
    if width < 1:
        raise ValueError("the bins need a positive width")
    endpoints = _explode_endpoints(left, keys, left_span, 0).union(
        _explode_endpoints(right, keys, right_span, 1)
    )
    prefix_sums = materialize(
        _prefix_sums_at_endpoints(endpoints, keys, width), "interval-sums"
    )
    joined = left
    for endpoint_col, sums_col in zip(left_span, ("_first", "_last")):
        lookup = prefix_sums.withColumnsRenamed(
            {"_at": endpoint_col, "_sums": sums_col}
        )
        joined = join_lookup(joined, lookup, [*keys, endpoint_col], "left")

    def diff_sums(start_field: str, end_field: str) -> Column:
        difference = F.col("_last")[end_field] - F.col("_first")[start_field]
        return F.coalesce(
            F.when(left_span.is_filled, difference.cast("long")), F.lit(0)
        )

    count = diff_sums("ended", "begun_before")
    length = diff_sums("covered", "covered")
    totals = F.struct(count.alias("count"), length.alias("length"))
    return joined.select(*left.columns, totals.alias(name))


def _explode_endpoints(
    intervals: DataFrame, keys: Sequence[str], span: Span, weight: int
) -> DataFrame:
    """Emit one row per endpoint. Weight 0 marks query points, which do not affect the sums."""
    endpoints = F.array(*span).cast("array<long>")
    return (
        intervals.filter(span.is_filled)
        .select(*keys, F.posexplode(endpoints).alias("_is_end", "_at"))
        .withColumn("_weight", F.lit(weight))
    )


def _prefix_sums_at_endpoints(
    endpoints: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    # Position times count can overflow 64 bits, even when the final differences do not.
    position = F.col("_at").cast("decimal(38, 0)")
    weight = F.col("_weight")
    moment = position * (F.col("_begun") - F.col("_ended"))
    deltas = endpoints.groupBy(*keys, "_at").agg(
        F.sum(weight * (1 - F.col("_is_end"))).alias("_begun"),
        F.sum(weight * F.col("_is_end")).alias("_ended"),
        F.bool_or(weight == 0).alias("_is_asked"),
    )
    deltas = deltas.withColumns({"_begun_here": F.col("_begun"), "_moment": moment})
    bucket = floor_to(F.col("_at"), width * _BINS_PER_BUCKET)
    prefix_sums = F.struct(
        (F.col("_begun") - F.col("_begun_here")).alias("begun_before"),
        F.col("_ended").alias("ended"),
        (moment - F.col("_moment")).alias("covered"),
    )
    return (
        with_running_sums(deltas, keys, "_at", bucket, ["_begun", "_ended", "_moment"])
        .filter("_is_asked")
        .select(*keys, "_at", prefix_sums.alias("_sums"))
    )


def _find_overlapping_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    width: int,
) -> DataFrame:
    left_starts_in_right = join_containing(
        left, right, keys, left_span.start, right_span, width
    )
    right_starts_in_left = join_containing(
        right, left, keys, right_span.start, left_span, width
    )
    is_right_later = F.col(right_span.start) > F.col(left_span.start)
    return left_starts_in_right.unionByName(right_starts_in_left.filter(is_right_later))


def join_containing(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    span: Span,
    width: int,
) -> DataFrame:
    """Join each point to every interval with equal ``keys`` that contains its ``at`` value.

    Both sides are read several times, so materialize expensive inputs first.
    """
    if width < 1:
        raise ValueError("the bins need a positive width")
    if conflicting_cols := set(points.columns) & set(intervals.columns) - set(keys):
        raise ValueError(f"both sides have the columns {sorted(conflicting_cols)}")
    binned = _explode_to_bins(intervals.filter(span.is_filled), span, width)
    max_level = binned.agg(F.max("_level")).first()[0] or 0
    point_bins = (
        F.shiftright(_bin_index(F.col(at), width), _FANOUT_BITS * n)
        for n in range(max_level + 1)
    )
    probes = points.filter(F.col(at).isNotNull()).select(
        "*", F.posexplode(F.array(*point_bins)).alias(*_BIN_COLUMNS)
    )
    is_inside = (F.col(span.start) <= F.col(at)) & (F.col(at) < F.col(span.end))
    return (
        join_tiled(probes, binned, [*keys, *_BIN_COLUMNS])
        .filter(is_inside)
        .drop(*_BIN_COLUMNS)
    )


def _bin_index(position: Column, width: int) -> Column:
    return F.call_function("div", floor_to(position.cast("long"), width), F.lit(width))


def _explode_to_bins(intervals: DataFrame, span: Span, width: int) -> DataFrame:
    """Explode each interval into one row per covering bin."""
    start_bin = _bin_index(F.col(span.start), width)
    end_bin = _bin_index(F.col(span.end) - 1, width) + 1
    max_level = ((F.length(F.bin(end_bin - start_bin)) - 1) / _FANOUT_BITS).cast("int")

    def shift_to_level(bin_index: Column) -> Column:
        return F.call_function("shiftright", bin_index, F.col("_level") * _FANOUT_BITS)

    def list_bins(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())

    # Of the bins that fit at each level, keep those at either end not covered by the next level.
    low = F.col("_low")
    high = F.col("_high")
    fanout = 1 << _FANOUT_BITS
    covered_from = F.least(-floor_to(-low, fanout), high)
    covered_to = F.greatest(floor_to(high, fanout), covered_from)
    return (
        intervals.withColumn("_level", F.explode(F.sequence(F.lit(0), max_level)))
        .withColumns(
            {"_low": -shift_to_level(-start_bin), "_high": shift_to_level(end_bin)}
        )
        .withColumn(
            "_bin",
            F.explode(
                F.concat(list_bins(low, covered_from), list_bins(covered_to, high))
            ),
        )
        .drop("_low", "_high")
    )
