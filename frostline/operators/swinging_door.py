"""Swinging door compression: drop points that linear interpolation restores within an error bound.

Starting from the last retained point, each skipped point narrows the range of slopes that stay
within the bound. A point is retained as soon as the slope to its successor falls outside that
range. One pass with two slope limits thus avoids checking every skipped point against each segment.

Points have an integer time and a finite ``value``, and are unique per key and time.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.udtf import UserDefinedTableFunction

from frostline.functions.instants import floor_to
from frostline.operators.ordered import (
    BUCKET_COLUMN,
    running_frame,
    with_carry_forward,
    with_previous,
)

# Pickle this module's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A deviation of exactly the allowed error, up to floating-point rounding, is within the bound.
_ERROR_TOLERANCE = 5e-10
_ROUNDING_TOLERANCE = 8 * sys.float_info.epsilon


def compress(
    points: DataFrame, keys: Sequence[str], at: str, max_error: float, bucket_width: int
) -> DataFrame:
    """Return the retained points, with their keys, ``at`` and ``value``.

    Each series is compressed in time buckets, whose first and last points are always retained.
    That bounds the memory per task and lets each bucket be compressed independently.
    """
    if not 0 <= max_error < math.inf:
        raise ValueError("the allowed error must be finite and not negative")
    points = points.select(*keys, at, "value")
    partitioned = points.repartition(*keys, floor_to(F.col(at), bucket_width))
    compress_udtf = swinging_door(
        points.schema.toNullable().toDDL(), max_error, bucket_width
    )
    # With PARTITION BY, Spark would detect bucket boundaries row by row in Python.
    return compress_udtf(partitioned.sortWithinPartitions(*keys, at).asTable())


def swinging_door(
    schema_ddl: str, max_error: float, bucket_width: int
) -> UserDefinedTableFunction:
    """Create a UDTF that returns the retained points; it can be registered for SQL.

    Its table argument has the schema ``schema_ddl``: any keys, then the time and the value. The
    points of each key and bucket must be contiguous and sorted by time.
    """

    @F.arrow_udtf(returnType=schema_ddl)
    class SwingingDoor:
        def __init__(self) -> None:
            self.unfinished: list[pa.RecordBatch] = []

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            points = pa.concat_batches([*self.unfinished, batch])
            boundaries = _bucket_starts(points, bucket_width)
            self.unfinished = [points[boundaries[-1] :]]
            yield _compress_batch(points, boundaries, max_error)

        def terminate(self) -> Iterator[pa.RecordBatch]:
            for points in self.unfinished:
                yield _compress_batch(points, [0, len(points)], max_error)

    return SwingingDoor.asDeterministic()


def _bucket_starts(points: pa.RecordBatch, bucket_width: int) -> list[int]:
    *keys, times, _ = points.columns
    encoded_keys = (
        pc.dictionary_encode(key, null_encoding="encode").indices for key in keys
    )
    group_labels = np.stack([*encoded_keys, times.to_numpy() // bucket_width])
    return [0, *(np.flatnonzero(np.diff(group_labels).any(axis=0)) + 1).tolist()]


def _compress_batch(
    points: pa.RecordBatch, boundaries: list[int], max_error: float
) -> pa.RecordBatch:
    times, values = (column.to_numpy().tolist() for column in points.columns[-2:])
    retained_indices = (
        start + index
        for start, end in pairwise(boundaries)
        for index in select_retained_indices(
            times[start:end], values[start:end], max_error
        )
    )
    return points.take(np.fromiter(retained_indices, np.int64))


def select_retained_indices(
    times: Sequence[int], values: Sequence[float], max_error: float
) -> Iterator[int]:
    """Yield the indices to retain from a non-empty series, including the first and the last."""
    anchor = 0
    min_slope = -math.inf
    max_slope = math.inf
    yield anchor
    for i in range(1, len(times) - 1):
        anchor_time = times[anchor]
        anchor_value = values[anchor]
        run = times[i] - anchor_time
        rise = values[i] - anchor_value
        # Always retain a value so large that its rounding error alone exceeds the bound.
        tolerance = (
            max_error
            + _ERROR_TOLERANCE
            - _ROUNDING_TOLERANCE * (abs(anchor_value) + abs(values[i]))
        )
        min_slope = max(min_slope, (rise - tolerance) / run)
        max_slope = min(max_slope, (rise + tolerance) / run)
        if (
            tolerance < 0
            or not min_slope
            <= (values[i + 1] - anchor_value) / (times[i + 1] - anchor_time)
            <= max_slope
        ):
            anchor = i
            min_slope = -math.inf
            max_slope = math.inf
            yield anchor
    if len(times) > 1:
        yield len(times) - 1


def decompress(
    probes: DataFrame,
    retained_points: DataFrame,
    keys: Sequence[str],
    at: str,
    bucket_width: int,
) -> DataFrame:
    """Add ``kept`` (whether the point was retained) and ``rebuilt`` to rows with keys and ``at``.

    ``rebuilt`` is interpolated from the retained points alone, and is null before a series' first
    point and after its last."""
    time = F.col(at)
    endpoint_columns = ["_start", "_start_value", "_end", "_end_value"]
    segments = with_previous(retained_points, keys, [at], floor_to(time, bucket_width))
    segments = segments.select(
        *keys, at, F.col("previous")[at], "previous.value", time, "value"
    )
    merged = probes.unionByName(
        segments.toDF(*keys, at, *endpoint_columns), allowMissingColumns=True
    )

    # In descending time order, the last segment seen is the earliest to end at or after the probe.
    is_probe = F.col("_end").isNull()
    segment = F.col("_line")
    descending_window = running_frame(
        Window.partitionBy(*keys, BUCKET_COLUMN).orderBy(time.desc(), is_probe)
    )
    is_retained = segment["_end"].eqNullSafe(time)
    fraction = (time - segment["_start"]) / (segment["_end"] - segment["_start"])
    interpolated = (
        segment["_start_value"]
        + (segment["_end_value"] - segment["_start_value"]) * fraction
    )
    return (
        with_carry_forward(
            merged, keys, -floor_to(time, bucket_width), rank=-F.col("_end")
        )
        .withColumn(
            "_line",
            F.last(F.when(~is_probe, F.struct(*endpoint_columns)), True).over(
                descending_window
            ),
        )
        .filter(is_probe)
        .select(
            *probes.columns,
            is_retained.alias("kept"),
            F.when(is_retained, segment["_end_value"])
            .otherwise(interpolated)
            .alias("rebuilt"),
        )
    )
