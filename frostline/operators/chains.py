"""Traces event chains through a temporal graph, where each event links to those soon after it.

Edges are never materialized: a thousand events at each of two steps would produce a million. Events
at the same step share their predecessors, except those from their own source, so all but at most
one share the same best path. Three representatives per step therefore cover every path that a
later event can extend, and the search runs only on them.

The search is a recursive CTE. Traversing one edge at a time would take one Spark job per hop of the
longest chain. Since edges only point forward, each recursion level instead processes a whole block
of steps in order and passes its last representatives to the next. Chains separated by an
inactivity gap are processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.operators.joins import join_lookup
from frostline.operators.ordered import with_session_start
from frostline.sources.scratch import materialize
from frostline.sources.settings import settings_applied

BLOCK_STEPS = 256

_NUM_REPRESENTATIVES = 3
# The recursion terminates at the last block, so Spark's recursion limits can be disabled.
_UNLIMITED_RECURSION_CONF = {
    "spark.sql.cteRecursionLevelLimit": "-1",
    "spark.sql.cteRecursionRowLimit": "-1",
}

_TRACED_EVENT_TYPE = "STRUCT<step: BIGINT, source: STRING, trail: STRUCT<step: BIGINT, source: STRING, hops: INT>>"
# Best path to ``event`` via the traced events in ``{earlier}``, or a zero-hop path if none exists.
_BEST_PATH_SQL = """
coalesce(
    array_min(transform(
        filter({earlier}, other -> event.step - other.step BETWEEN 1 AND {reach}
                                   AND event.source != other.source),
        other -> struct(other.trail.step AS step, other.trail.source AS source,
                        other.trail.hops + 1 AS hops))),
    struct(event.step AS step, event.source AS source, 0 AS hops))
"""
# Each array of traced representatives is ordered newest first.
_RECURSIVE_SEARCH_SQL = """
WITH RECURSIVE settled (graph, session_start, block, traced) AS (
    SELECT graph, session_start, block - 1, CAST(array() AS ARRAY<{traced}>)
    FROM {{blocks}}
    WHERE block = 0
    UNION ALL
    SELECT next.graph, next.session_start, next.block,
           aggregate(next.events, slice(settled.traced, 1, {recent}), (traced, event) -> concat(
               array(struct(event.step AS step, event.source AS source, {trail} AS trail)), traced))
    FROM settled
    JOIN {{blocks}} AS next
      ON next.graph = settled.graph AND next.session_start = settled.session_start
     AND next.block = settled.block + 1
)
SELECT graph,
       explode(filter(traced, own -> own.step >= session_start + block * {steps})) AS delegate
FROM settled
"""


def trace_chains(
    events: DataFrame, keys: Sequence[str], step: str, source: str, reach: int
) -> DataFrame:
    """Find each event's earliest origin and the length of the shortest path from that origin.

    Events must be unique by ``keys``, a non-null integer ``step`` and a non-null string ``source``.
    An event links to every event with the same keys and a different source that is 1 to ``reach``
    steps later. An origin is an event with no incoming edges; ties at the same step go to the
    smallest source. Returns those columns plus ``origin_step``, ``origin_source`` and ``hops``.
    """
    if reach < 1:
        raise ValueError("a link reaches one step at least")
    event_cols = (F.col(step).cast("long").alias("step"), F.col(source).alias("source"))
    events = materialize(
        events.select(F.struct(*keys).alias("graph"), *event_cols), "events"
    )
    reachable_steps = F.sequence(
        F.col("delegate.step") + 1, F.col("delegate.step") + reach
    )
    candidate_predecessors = (
        _trace_representatives(events, reach)
        .withColumn("step", F.explode(reachable_steps))
        .groupBy("graph", "step")
        .agg(F.collect_list("delegate").alias("offers"))
    )
    return (
        join_lookup(
            events,
            materialize(candidate_predecessors, "offers"),
            ["graph", "step"],
            "left",
        )
        .withColumn("event", F.struct("step", "source"))
        .withColumn(
            "trail", F.expr(_BEST_PATH_SQL.format(earlier="offers", reach=reach))
        )
        .select(
            "graph.*",
            F.col("step").alias(step),
            F.col("source").alias(source),
            F.col("trail.step").alias("origin_step"),
            F.col("trail.source").alias("origin_source"),
            "trail.hops",
        )
    )


def _trace_representatives(events: DataFrame, reach: int) -> DataFrame:
    block_steps = max(BLOCK_STEPS, reach)
    lookback = _NUM_REPRESENTATIVES * (reach + 1)
    # Spark also applies the row_number limit before the shuffle.
    rank = F.row_number().over(Window.partitionBy("graph", "step").orderBy("source"))
    representatives = events.withColumn("place", rank).filter(
        F.col("place") <= _NUM_REPRESENTATIVES
    )
    spans = representatives.withColumns(
        {"first_at": F.col("step"), "last_at": F.col("step")}
    )
    blocks = (
        with_session_start(spans, ["graph"], reach)
        .withColumn("block", F.expr(f"(step - session_start) DIV {block_steps}"))
        .groupBy("graph", "session_start", "block")
        .agg(F.sort_array(F.collect_list(F.struct("step", "source"))).alias("events"))
    )
    path_sql = _BEST_PATH_SQL.format(
        earlier=f"slice(traced, 1, {lookback})", reach=reach
    )
    query = _RECURSIVE_SEARCH_SQL.format(
        traced=_TRACED_EVENT_TYPE, trail=path_sql, recent=lookback, steps=block_steps
    )
    spark = events.sparkSession
    with settings_applied(spark, _UNLIMITED_RECURSION_CONF):
        return materialize(
            spark.sql(query, blocks=materialize(blocks, "blocks")), "delegates"
        )
