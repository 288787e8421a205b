"""Idempotent micro-batch writes to tables.

After a crash, Spark retries the in-flight batch. Each writer here detects or overwrites the output
of the first attempt: appended rows go to a per-batch partition, and state is committed atomically
with its batch ID.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.sources.database import (
    StagedChange,
    Database,
    Table,
    is_in_partitions,
    collect_partition_values,
)
from frostline.sources.settings import settings_applied
from frostline.streaming.feed import BATCH_ID, LAST_BATCH_PROPERTY

# Without this, a small batch would be cached and written with as many partitions as the largest.
_MERGE_SMALL_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def batched_table(
    name: str, comment: str, columns: str, *partition_by: str, family: str | None = None
) -> Table:
    """Defines a table with a column for the ID of the micro-batch that last wrote each row."""
    return Table(name, comment, f"{columns}, {BATCH_ID} BIGINT", partition_by, family)


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Persists ``rows`` for reuse within one batch, and unpersists them on exit."""
    with settings_applied(rows.sparkSession, _MERGE_SMALL_PARTITIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Adds the batch ID column to ``rows``."""
    return rows.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))


def append_batch(
    database: Database, table: Table, batch_id: int, rows: DataFrame
) -> None:
    """Appends to a table that is partitioned by ``batch_id``."""
    database.overwrite_partitions(table, with_batch_id(rows, batch_id))


def is_batch_committed(database: Database, table: Table, batch_id: int) -> bool:
    """Returns whether this batch, or a later one, has been committed to the table."""
    return int(database.properties(table).get(LAST_BATCH_PROPERTY, -1)) >= batch_id


def commit_batch(
    database: Database,
    batch_id: int,
    *changes: StagedChange,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Atomically commits a batch's staged changes and records its batch ID."""
    database.commit(
        *changes, properties={LAST_BATCH_PROPERTY: str(batch_id), **(properties or {})}
    )


def read_state_before_batch(
    database: Database, table: Table, batch_id: int
) -> DataFrame | None:
    """Returns the state written by earlier batches, or None if this batch is already committed."""
    return (
        None
        if is_batch_committed(database, table, batch_id)
        else database.read(table).drop(BATCH_ID)
    )


def save_state(
    database: Database, table: Table, batch_id: int, rows: DataFrame
) -> None:
    """Overwrites a table with its state after the batch. This must be the batch's last write."""
    commit_batch(
        database, batch_id, database.stage(table, with_batch_id(rows, batch_id))
    )


def merge_by_day(
    database: Database,
    table: Table,
    batch_id: int,
    partials: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merges a batch's partial aggregates into a table that is partitioned by ``day``.

    ``combine`` reduces existing and new rows to one per key. Only the affected day partitions are
    read and rewritten, so the table itself is the state, no watermark is needed to bound it, and
    late messages are never dropped.
    """
    state = read_state_before_batch(database, table, batch_id)
    if state is None:
        return
    with reused(partials):
        affected = state.filter(
            is_in_partitions(table, collect_partition_values(partials, table))
        )
        merged = with_batch_id(combine(affected.unionByName(partials)), batch_id)
        commit_batch(database, batch_id, database.stage_partitions(table, merged))
