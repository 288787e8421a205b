"""Subsequence similarity search over regularly sampled series, using dynamic time warping (DTW).

The distance is computed by dynamic programming over a band around the diagonal (Sakoe and Chiba,
1978), using array functions. Most subsequences never need it. A first pass derives a pruning
threshold from the Euclidean distance, an upper bound on DTW. The second prunes every subsequence
whose lower bound (Keogh and Ratanamahatana, 2005) exceeds that threshold. The result is exact.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.instants import floor_to
from frostline.operators.ordered import running_frame
from frostline.sources.scratch import materialize

# Distances that differ by no more than this are treated as equal.
TIE_TOLERANCE = 1e-9
# A series is chunked into arrays of this many steps, plus the overlap that a subsequence needs.
CHUNK_STEPS = 256


@dataclass(frozen=True)
class Pattern:
    """A query ``curve``, compared after mean-centering, and a warping ``band``: how many steps a
    match may lead or lag it. The methods take mean-centered arrays of the curve's length.
    """

    curve: Sequence[float]
    band: int

    def __post_init__(self) -> None:
        if not self.curve or self.band < 0 or not all(map(math.isfinite, self.curve)):
            raise ValueError(
                "a pattern needs a finite curve and a band that is not negative"
            )

    @property
    def shape(self) -> list[float]:
        """The mean-centered curve."""
        mean = sum(self.curve) / len(self.curve)
        return [point - mean for point in self.curve]

    def distance(self, stretch: Column) -> Column:
        """Return the DTW distance: the square root of the minimum sum of squared differences along
        any warping path in the band."""
        shape = F.lit(self.shape)
        band = min(self.band, len(self.curve) - 1)
        offsets = F.lit(list(range(2 * band + 1)))

        # A cost matrix row holds only the cells in the band; unreachable cells are null.
        def compute_row(previous_row: Column, index: Column) -> Column:
            def append_cell(row: Column, offset: Column) -> Column:
                diff = stretch[index] - F.get(shape, index + offset - band)
                previous_cost = F.least(
                    F.get(row, offset - 1),
                    previous_row[offset],
                    F.get(previous_row, offset + 1),
                )
                return F.concat(row, F.array(diff * diff + previous_cost))

            return F.aggregate(offsets, F.array().cast("array<double>"), append_cell)

        initial_row = F.transform(offsets, lambda offset: F.when(offset == band, 0.0))
        return F.sqrt(
            F.aggregate(F.lit(list(range(len(self.curve)))), initial_row, compute_row)[
                band
            ]
        )

    def upper_bound(self, stretch: Column) -> Column:
        """Return the Euclidean distance, an upper bound on the DTW distance."""
        return _l2_norm(F.zip_with(stretch, F.lit(self.shape), lambda x, y: x - y))

    def range_bound(self, stretch: Column) -> Column:
        """Return a lower bound from the subsequence's min and max, to prune those that are too
        flat. It holds because every point of the curve must align with one of the subsequence.
        """
        extremes = F.array(F.struct(F.array_min(stretch), F.array_max(stretch)))

        def distances_to_range(bounds: Column) -> Column:
            return F.transform(
                F.lit(self.shape),
                lambda x: _distance_outside_bounds(x, bounds.col1, bounds.col2),
            )

        return _l2_norm(F.transform(extremes, distances_to_range)[0])

    def envelope_bound(self, stretch: Column) -> Column:
        """Return the LB_Keogh lower bound. It holds because every point of the subsequence must
        align with a curve point within the band, and the endpoints must align with each other.
        """
        shape = self.shape
        last_index = len(self.curve) - 1
        warping_windows = [
            (
                shape[max(i - self.band, 0) : i + self.band + 1]
                if 0 < i < last_index
                else [point]
            )
            for i, point in enumerate(shape)
        ]
        low, high = (
            F.lit([agg_fn(window) for window in warping_windows])
            for agg_fn in (min, max)
        )
        return _l2_norm(
            F.transform(
                stretch, lambda x, i: _distance_outside_bounds(x, low[i], high[i])
            )
        )


def _distance_outside_bounds(value: Column, low: Column, high: Column) -> Column:
    return F.greatest(value - high, low - value, F.lit(0.0))


def _l2_norm(values: Column) -> Column:
    return F.sqrt(
        F.aggregate(values, F.lit(0.0), lambda total, value: total + value * value)
    )


def find_nearest_subsequences(
    series: DataFrame,
    keys: Sequence[str],
    at: str,
    step: int,
    pattern: Pattern,
    matches: int,
) -> DataFrame:
    """Find the ``matches`` series nearest to the pattern, each with its nearest subsequence.

    A series has at most one finite ``value`` per ``at``, which is a multiple of ``step``. A
    subsequence has as many consecutive steps as the curve, with no gaps. Returns the 1-based
    ``rank_no``, the keys, the ``at`` of the subsequence's first step and its ``distance``. Ties are
    broken by the earlier subsequence within a series, and by the smaller key between series.
    """
    if matches < 1:
        raise ValueError("a search returns one match at least")
    subsequences = extract_subsequences(series, keys, at, step, len(pattern.curve))
    shape = F.col("shape")
    distance = F.col("distance")
    upper_bounds = subsequences.groupBy(*keys).agg(
        F.min(pattern.upper_bound(shape)).alias("distance")
    )
    # Apply the tolerance twice: once for ties between series and once for ties within a series.
    threshold = _kth_smallest_distance(upper_bounds, matches) + 2 * TIE_TOLERANCE
    candidates = subsequences.filter(pattern.range_bound(shape) <= threshold)
    candidates = candidates.filter(pattern.envelope_bound(shape) <= threshold)
    candidates = materialize(
        candidates.select(*keys, at, pattern.distance(shape).alias("distance")),
        "warped",
    )
    candidates = candidates.filter(distance <= threshold)

    min_distances = candidates.groupBy(*keys).agg(F.min(distance).alias("least"))
    tied = candidates.join(min_distances, list(keys)).filter(
        distance <= F.col("least") + TIE_TOLERANCE
    )
    best_matches = tied.groupBy(*keys).agg(
        F.min(at).alias(at), F.min_by(distance, at).alias("distance")
    )
    return _rank_matches(materialize(best_matches, "best-stretches"), keys, matches)


def extract_subsequences(
    series: DataFrame, keys: Sequence[str], at: str, step: int, length: int
) -> DataFrame:
    """Return the keys, first ``at`` and ``shape`` of each gap-free subsequence of ``length`` steps.

    The series are materialized once, in bounded chunks, and the subsequences are sliced from those
    on read.
    """
    span = (length - 1) * step
    chunk_width = max(CHUNK_STEPS, length) * step
    first_chunk, last_chunk = (
        floor_to(F.col(at).cast("long") - lookback, chunk_width)
        for lookback in (span, 0)
    )
    chunks = (
        series.withColumn(
            "_chunk",
            F.explode(
                F.sequence(first_chunk, last_chunk, F.lit(chunk_width).cast("long"))
            ),
        )
        .groupBy(*keys, "_chunk")
        .agg(F.sort_array(F.collect_list(F.struct(at, "value"))).alias("steps"))
        .filter(F.size("steps") >= length)
        .select(
            *keys,
            F.col("steps")[at].alias("times"),
            F.col("steps.value").alias("values")
        )
    )
    times = F.col("times")

    def build_subsequence(start: Column) -> Column:
        values = F.slice("values", start + 1, length)
        shape = F.aggregate(
            values,
            F.lit(0.0),
            lambda total, value: total + value,
            lambda total: F.transform(values, lambda value: value - total / length),
        )
        return F.struct(times[start].alias(at), shape.alias("shape"))

    start_indices = F.sequence(F.lit(0), F.size(times) - length)
    gap_free_starts = F.filter(
        start_indices, lambda start: times[start + length - 1] - times[start] == span
    )
    return materialize(chunks, "chunks").select(
        *keys, F.inline(F.transform(gap_free_starts, build_subsequence))
    )


def _kth_smallest_distance(rows: DataFrame, count: int) -> float:
    return (
        rows.orderBy("distance").limit(count).agg(F.max("distance")).first()[0] or 0.0
    )


def _rank_matches(
    best_matches: DataFrame, keys: Sequence[str], matches: int
) -> DataFrame:
    """Rank the nearest rows. At most ``2 * matches`` rows reach one task, regardless of ties."""
    distance = F.col("distance")
    cutoff = _kth_smallest_distance(best_matches, matches)
    tied_at_cutoff = best_matches.filter(
        distance.between(cutoff - TIE_TOLERANCE, cutoff + TIE_TOLERANCE)
    ).orderBy(*keys)
    distance_window = Window.orderBy(distance)
    return (
        best_matches.filter(distance < cutoff - TIE_TOLERANCE)
        .union(tied_at_cutoff.limit(matches))
        .withColumn(
            "_is_further",
            distance > F.lag(distance).over(distance_window) + TIE_TOLERANCE,
        )
        .withColumn(
            "_tie", F.count_if("_is_further").over(running_frame(distance_window))
        )
        .withColumn("rank_no", F.row_number().over(Window.orderBy("_tie", *keys)))
        .filter(F.col("rank_no") <= matches)
        .select("rank_no", *best_matches.columns)
    )
