"""Row-level joins of a large, skewed table to a lookup table.

Jobs that can pre-aggregate per sensor do so and then use a plain join, because the aggregation
removes the skew. This module is for jobs that must keep every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType

from frostline.sources.scratch import materialize

ROWS_PER_TASK = 1_000_000
SAMPLE_FRACTION = 0.01
DEFAULT_SALT_FACTOR = 16

_ROW_OVERHEAD_BYTES = 32
_FIELD_OVERHEAD_BYTES = 8


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``keys`` without sending a hot key to a single task.

    The lookup is broadcast only if its estimated size is within the session's
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise a shuffle join is used and hot keys are
    salted. ``how`` is inner, left, left_semi or left_anti. The lookup is evaluated twice, as are
    the fact keys in a shuffle join, so materialize expensive inputs first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join keeps only rows of the facts, which '{how}' does not"
        )
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return join_salted(
        facts, lookup, keys, how, _estimate_key_loads(facts, keys), row_hash(facts)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; non-positive if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(lookup: DataFrame) -> bool:
    """Return whether the estimated uncompressed size is within the broadcast threshold."""
    threshold = get_broadcast_threshold(lookup.sparkSession)
    if threshold <= 0:
        return False
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_OVERHEAD_BYTES * len(lookup.columns))
    for field in lookup.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(lookup[field.name].cast("string")), F.lit(0)
            )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def row_hash(rows: DataFrame) -> Column:
    """Hash the atomic columns and partition id, so duplicates in different partitions differ."""
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.xxhash64(F.spark_partition_id(), *(rows[name] for name in atomic_cols))


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    key_loads: DataFrame,
    salt_source: Column,
) -> DataFrame:
    """Run a salted shuffle join that spreads each hot key's fact rows across several tasks and
    replicates its lookup rows for every salt value.

    ``key_loads`` gives the number of ``tasks`` needed per key, including null keys. All keys that
    need more than one task are salted, however many there are. ``salt_source`` determines each
    row's salt.
    """
    salt_factor = F.ceil("tasks").cast("int").alias("_ways")
    # Materialize so that both sides of the join see the same hot keys.
    hot_keys = materialize(
        key_loads.filter("tasks > 1").select(
            F.struct(*keys).alias("_key"), salt_factor
        ),
        "hot",
    )
    if hot_keys.isEmpty():
        return facts.join(lookup, list(keys), how)

    facts = facts.withColumn("_spread", salt_source)
    if can_broadcast(hot_keys):
        facts, lookup = (
            _with_salt_factor(df, F.broadcast(hot_keys), keys) for df in (facts, lookup)
        )
    else:
        # Too many hot keys to broadcast, so shuffle join them with a fixed salt factor for all keys.
        replicated_keys = hot_keys.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.lit(DEFAULT_SALT_FACTOR - 1)))
        )
        presalted = facts.withColumn(
            "_lane", F.pmod("_spread", F.lit(DEFAULT_SALT_FACTOR)).cast("int")
        )
        facts = _with_salt_factor(presalted, replicated_keys, keys, "_lane").drop(
            "_lane"
        )
        lookup = _with_salt_factor(lookup, hot_keys, keys)
    salted = facts.withColumn("_salt", F.pmod("_spread", "_ways").cast("int")).drop(
        "_spread"
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _estimate_key_loads(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    estimated_tasks = F.count("*") / SAMPLE_FRACTION / ROWS_PER_TASK
    sampled = facts.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    return sampled.groupBy(*keys).agg(estimated_tasks.alias("tasks"))


def _with_salt_factor(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], *extra_keys: str
) -> DataFrame:
    return (
        rows.withColumn("_key", F.struct(*keys))
        .join(hot_keys, ["_key", *extra_keys], "left")
        .withColumn("_ways", F.coalesce("_ways", F.lit(1)))
        .drop("_key")
    )
