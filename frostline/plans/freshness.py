"""Detect stale days in a derived table without rescanning the stored history.

A digest is a sum of row hashes. It is independent of row order and file layout, and partial digests
add up to the digest of the full dataset. Each segment of ``fact_readings`` is therefore hashed only
once, when it is new, and compaction never makes a day stale. A job stores the digests of its
inputs, and the next run recomputes the days whose digests have changed.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.instants import as_day
from frostline.operators.selection import select_temperatures
from frostline.plans.segments import SEGMENT_COLUMN, SEGMENTED_READINGS, read_segments
from frostline.sources.database import (
    TABLE_ID_KEY,
    Database,
    Table,
    is_in_partitions,
    collect_partition_values,
)

DIGEST_SCHEMA = "input STRING, lasting BOOLEAN, day DATE, digest DECIMAL(38, 0)"
SEGMENT_DAYS = Table(
    "reading_segment_days",
    "The days on which each segment of the readings has temperatures, with a digest of those",
)

# The id of the indexed readings table and the high-water mark of its indexed segments.
_DIGESTED_TABLE_KEY = "frostline.digested_table"
_DIGESTED_THROUGH_KEY = "frostline.digested_through"
# Days that a run started recomputing but has not finished.
_UNFINISHED_DAYS_KEY = "frostline.unfinished_days"


def digest(*columns: str) -> Column:
    """Return an aggregate checksum of ``columns`` that changes on any insert, update or delete."""
    # Spark's hash skips nulls, so add null flags to detect a value moving between columns.
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
    return F.sum(row_hash.cast("decimal(38, 0)")).alias("digest")


def temperature_digests(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``digest`` of valid temperatures per UTC ``day`` and any additional ``keys``."""
    by_day = select_temperatures(readings).groupBy(
        *keys, as_day(F.col("second")).alias("day")
    )
    return by_day.agg(digest("sensor_id", "second", "value"))


@dataclass(frozen=True)
class SegmentDays:
    """An index mapping each ``fact_readings`` segment to the days it has temperatures for."""

    database: Database

    @classmethod
    def update(cls, database: Database) -> "SegmentDays":
        """Index the segments written since the last update and drop entries for removed ones."""
        table = SEGMENTED_READINGS
        index_properties = database.properties(SEGMENT_DAYS)
        table_id = database.properties(table)[TABLE_ID_KEY]
        current_segments = database.partitions(table)
        is_same_table = index_properties.get(_DIGESTED_TABLE_KEY) == table_id
        # Within one table, segment numbers increase monotonically with every write.
        high_water_mark = (
            int(index_properties[_DIGESTED_THROUGH_KEY]) if is_same_table else 0
        )
        new_segments = [
            segment for segment in current_segments if int(segment) > high_water_mark
        ]
        new_readings_df = database.read(table).filter(
            is_in_partitions(table, new_segments)
        )
        index_df = temperature_digests(new_readings_df, SEGMENT_COLUMN)
        if is_same_table:
            index_df = index_df.union(
                database.read(SEGMENT_DAYS).filter(
                    is_in_partitions(table, current_segments)
                )
            )
        last_segment = max(map(int, new_segments), default=high_water_mark)
        database.commit(
            database.stage(SEGMENT_DAYS, index_df),
            properties={
                _DIGESTED_TABLE_KEY: table_id,
                _DIGESTED_THROUGH_KEY: str(last_segment),
            },
        )
        return cls(database)

    @property
    def digests(self) -> DataFrame:
        """The ``digest`` of all stored temperatures for each ``day``."""
        return (
            self.database.read(SEGMENT_DAYS)
            .groupBy("day")
            .agg(F.sum("digest").alias("digest"))
        )

    def readings_of(self, days: Sequence[str]) -> DataFrame:
        """Return all rows from the segments that contain a temperature on any of ``days``."""
        segments_df = self.database.read(SEGMENT_DAYS).filter(
            F.col("day").cast("string").isin(days)
        )
        return read_segments(
            self.database, collect_partition_values(segments_df, SEGMENTED_READINGS)
        )


def union_input_digests(
    daily: Mapping[str, DataFrame], lasting: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the digests of a job's named inputs into one DataFrame.

    A ``daily`` digest affects only its own ``day``. A ``lasting`` digest also affects all later
    days, or every day if it has no ``day``.
    """
    labeled_dfs = (
        digests.withColumns({"input": F.lit(name), "lasting": F.lit(name in lasting)})
        for name, digests in {**daily, **lasting}.items()
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labeled_dfs,
    )
    return combined_df.select("input", "lasting", "day", "digest")


@contextmanager
def stale_days(
    database: Database, ledger: Table, digests: DataFrame
) -> Iterator[list[str]]:
    """Yield the days, as strings, whose ``digests`` differ from those in the ``ledger`` table.

    The new digests are committed to the ledger only after the ``with`` block succeeds. If it fails,
    its days stay stale even if the inputs are reverted, because some may already have been
    rewritten. Collects one row per calendar day to the driver.
    """
    database.create(ledger)
    digest_counts_df = (
        digests.union(database.read(ledger)).groupBy(*digests.columns).count()
    )
    by_day = digest_counts_df.groupBy(
        "lasting", F.coalesce(F.col("day").cast("string"), F.lit(""))
    )
    change_flags = by_day.agg(F.bool_or(F.col("count") == 1)).collect()

    changed_days = {
        day for lasting, day, has_changed in change_flags if has_changed and not lasting
    }
    if start_days := [
        day for lasting, day, has_changed in change_flags if has_changed and lasting
    ]:
        changed_days.update(
            day
            for lasting, day, _ in change_flags
            if not lasting and day >= min(start_days)
        )
    days = sorted(
        changed_days.union(
            database.properties(ledger).get(_UNFINISHED_DAYS_KEY, "").split()
        )
    )
    if days:
        database.set_property(ledger, _UNFINISHED_DAYS_KEY, " ".join(days))
    yield days
    if days or start_days:
        database.commit(
            database.stage(ledger, digests), properties={_UNFINISHED_DAYS_KEY: ""}
        )
