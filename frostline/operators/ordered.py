"""Order-dependent operators for skewed data, where one series may hold a large share of all rows.

``Window.partitionBy(key)`` sorts a whole series in one task. These operators split each series
into buckets, such as days, and sort only within a bucket. State that crosses a bucket boundary
goes through a second window that sees one or two rows per bucket. The results are exact.

In every function ``bucket`` must be non-decreasing in the series' sort order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BUCKET_COLUMN = "_bucket"
IS_ORIGINAL_COLUMN = "_is_own"
_RUN_COLUMNS = (
    "state",
    "first_at",
    "last_at",
    "next_at",
    "row_count",
    "least",
    "greatest",
)


def running_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame from its first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_carry_forward(
    df: DataFrame, keys: Sequence[str], bucket: Column, rank: Column
) -> DataFrame:
    """Add to each bucket a copy of the row with the greatest ``rank`` in the earlier buckets.

    A window over ``keys`` and ``BUCKET_COLUMN`` then has the history it needs: the last row if
    ``rank`` is the series' sort order, or the running maximum if it is a value. Rows with a null
    rank are never carried forward. ``IS_ORIGINAL_COLUMN`` is false for the copies.
    """
    value_columns = [name for name in df.columns if name not in keys]
    preceding_buckets = preceding_frame(
        Window.partitionBy(*keys).orderBy(BUCKET_COLUMN)
    )
    ranked_row = F.when(F.col("_rank").isNotNull(), F.struct("_rank", *value_columns))
    bucketed = df.withColumn(BUCKET_COLUMN, bucket)
    carried_forward = (
        bucketed.groupBy(*keys, BUCKET_COLUMN)
        # Separate numeric columns allow hash aggregation; a struct would need a sort.
        .agg(
            F.max(rank).alias("_rank"),
            *(F.max_by(name, rank).alias(name) for name in value_columns),
        )
        .withColumn("_best", F.max(ranked_row).over(preceding_buckets))
        .filter(F.col("_best").isNotNull())
        .select(
            *keys,
            BUCKET_COLUMN,
            *(f"_best.{name}" for name in value_columns),
            F.lit(False).alias(IS_ORIGINAL_COLUMN),
        )
    )
    return bucketed.withColumn(IS_ORIGINAL_COLUMN, F.lit(True)).unionByName(
        carried_forward
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the series; null for the first row."""
    value_columns = [name for name in df.columns if name not in keys]
    bucket_window = Window.partitionBy(*keys, BUCKET_COLUMN).orderBy(*order)
    rank = F.struct(*order) if len(order) > 1 else F.col(order[0])
    return (
        with_carry_forward(df, keys, bucket, rank)
        .withColumn("previous", F.lag(F.struct(*value_columns)).over(bucket_window))
        .filter(IS_ORIGINAL_COLUMN)
        .drop(BUCKET_COLUMN, IS_ORIGINAL_COLUMN)
    )


def with_running_sums(
    df: DataFrame, keys: Sequence[str], at: str, bucket: Column, columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` with its running sum over the series, including the current row.

    Rows must be unique per key and ``at``. Each bucket starts from the total of the earlier ones.
    """
    bucketed = df.withColumn(BUCKET_COLUMN, bucket)
    preceding_buckets = preceding_frame(
        Window.partitionBy(*keys).orderBy(BUCKET_COLUMN)
    )
    bucket_totals = bucketed.groupBy(*keys, BUCKET_COLUMN).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    carried_forward = bucket_totals.withColumns(
        {name: F.sum(name).over(preceding_buckets) for name in columns}
    )
    bucket_window = running_frame(
        Window.partitionBy(*keys, BUCKET_COLUMN).orderBy(IS_ORIGINAL_COLUMN, at)
    )
    return (
        bucketed.withColumn(IS_ORIGINAL_COLUMN, F.lit(True))
        .unionByName(
            carried_forward.withColumn(IS_ORIGINAL_COLUMN, F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumns({name: F.sum(name).over(bucket_window) for name in columns})
        .filter(IS_ORIGINAL_COLUMN)
        .drop(BUCKET_COLUMN, IS_ORIGINAL_COLUMN)
    )


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    bucket: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``latest`` to each probe row: a struct of its series' last event at or before ``at``.

    It is null if there is no such event. Events must be unique per key and ``at``. Both inputs
    are unioned into one sorted series, so no probe is ever paired with several events. A caller
    that knows the probe count can set the parallelism of that sort with ``num_partitions``.
    """
    event = F.struct(*(name for name in events.columns if name not in keys))
    is_probe = F.col("_event").isNull()
    bucketed_probes = probes.withColumn(BUCKET_COLUMN, bucket)
    # Carrying a struct forward needs a sort, so reduce each bucket's probes to one placeholder.
    placeholders = (
        bucketed_probes.groupBy(*keys, BUCKET_COLUMN)
        .agg(F.min(at).alias(at))
        .drop(BUCKET_COLUMN)
    )
    timeline = events.select(*keys, at, event.alias("_event")).unionByName(
        placeholders, allowMissingColumns=True
    )
    bucketed_events = with_carry_forward(
        timeline, keys, bucket, rank=F.when(~is_probe, F.col(at))
    ).filter(~is_probe)
    merged = bucketed_probes.unionByName(
        bucketed_events.drop(IS_ORIGINAL_COLUMN), allowMissingColumns=True
    )
    if num_partitions:
        merged = merged.repartition(num_partitions, *keys, BUCKET_COLUMN)
    bucket_window = running_frame(
        Window.partitionBy(*keys, BUCKET_COLUMN).orderBy(at, is_probe)
    )
    return (
        merged.withColumn(
            "latest", F.last("_event", ignorenulls=True).over(bucket_window)
        )
        .filter(is_probe)
        .select(*probes.columns, "latest")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    at: str,
    bucket: Column,
    state: Column,
    value: Column | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null ``state``.

    Rows must be unique per key and ``at``. Besides the keys, a run has ``state``, ``first_at``,
    ``last_at``, ``next_at`` (where the next run starts, null for the last), ``row_count``, and
    the ``least`` and ``greatest`` of ``value``. ``keep`` is a predicate on those columns; rejected
    runs that lie entirely inside a bucket are dropped before the second shuffle.
    """
    value = F.lit(None).cast("double") if value is None else value
    keep = F.lit(True) if keep is None else keep
    df = df.select(
        *keys,
        bucket.alias(BUCKET_COLUMN),
        at,
        state.alias("state"),
        value.alias("_value"),
    )
    partial_runs = _find_partial_runs(df, keys, at)

    # Only a bucket's first and last partial runs can merge with another bucket's. They share one
    # window partition per series (null ``_lane``), while interior runs stay partitioned by bucket.
    is_first = F.col("_piece") == 1
    is_boundary = is_first | F.col("next_at").isNull()
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first_at")
    flagged_runs = (
        partial_runs.filter(is_boundary | keep)
        .withColumn("_lane", F.when(~is_boundary, F.col(BUCKET_COLUMN)))
        .withColumns(
            {
                "next_at": F.coalesce("next_at", F.lead("first_at").over(merge_window)),
                "_continues": is_first
                & (F.lag("state").over(merge_window) == F.col("state")),
            }
        )
    )
    return (
        _merge_partial_runs(flagged_runs, [*keys, "_lane"], merge_window)
        .filter(keep)
        .drop("_lane", "_piece")
    )


def _find_partial_runs(df: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """Return the runs within each bucket, numbered in ``_piece``.

    A run's statistics are read at its last row from running windows, which share one sort. An
    aggregation would hold a hash entry for every run in its task, and most runs may be single rows.
    """
    bucket_window = Window.partitionBy(*keys, BUCKET_COLUMN).orderBy(at)
    running_window = running_frame(bucket_window)
    is_run_start = F.col("_starts")
    value = F.col("_value")
    same_as_previous = F.lag("state").over(bucket_window) == F.col("state")
    same_as_next = F.lead("state").over(bucket_window) == F.col("state")
    flagged = df.withColumns(
        {
            "_starts": ~F.coalesce(same_as_previous, F.lit(False)),
            "_ends": ~F.coalesce(same_as_next, F.lit(False)),
            "_row": F.row_number().over(bucket_window),
            "next_at": F.lead(at).over(bucket_window),
        }
    )
    numbered = flagged.withColumns(
        {
            "_piece": F.count_if(is_run_start).over(running_window),
            "first_at": F.max(F.when(is_run_start, F.col(at))).over(running_window),
            "row_count": F.col("_row")
            - F.max(F.when(is_run_start, F.col("_row"))).over(running_window)
            + 1,
        }
    )
    # The structs compare by run number first, so the min and max come from the current run.
    run_min = F.min(F.struct(-F.col("_piece"), value.isNull(), value)).over(
        running_window
    )
    run_max = F.max(F.struct("_piece", value)).over(running_window)
    return (
        numbered.withColumns(
            {"least": run_min["_value"], "greatest": run_max["_value"]}
        )
        .filter("_ends")
        .withColumn("last_at", F.col(at))
        .select(*keys, BUCKET_COLUMN, "_piece", *_RUN_COLUMNS)
    )


def _merge_partial_runs(
    partial_runs: DataFrame, group_keys: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Merge each partial run into the previous one if ``_continues``, and renumber the results."""
    is_run_start = ~F.coalesce("_continues", F.lit(False))
    return (
        partial_runs.withColumn(
            "_piece", F.count_if(is_run_start).over(running_frame(window))
        )
        .groupBy(*group_keys, "_piece", "state")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max_by("next_at", "last_at").alias("next_at"),
            F.sum("row_count").alias("row_count"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Add ``session_start`` to intervals from ``first_at`` to ``last_at``, which may overlap.

    An interval at most ``gap`` after the earlier ones continues their session. Callers
    pre-aggregate their rows to one interval per time slot of width ``gap``, within which no
    session can break. That bounds the row count of the busiest series like that of any other.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    idle_time = F.col("first_at") - F.max("last_at").over(preceding_frame(window))
    return intervals.withColumn(
        "session_start",
        F.when(idle_time.isNull() | (idle_time > gap), F.col("first_at")),
    ).withColumn("session_start", F.max("session_start").over(running_frame(window)))
