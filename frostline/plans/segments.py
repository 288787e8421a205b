"""Storage layout of ``fact_readings``, shared by streaming, compaction, corrections and retention.

Each data file is an immutable partition, called a ``segment``. A job writes new segments alongside
the existing ones, and a single commit adds them and drops those they replace. As a result, appends
rewrite nothing, corrections rewrite only the affected files, and no job interferes with the
stream's progress.

Dropped segments are released rather than deleted, because in-flight queries may still read them.
Every job returns and logs its released folders so that the storage owner can delete them.
"""

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.model import READING_SCHEMA
from frostline.plans.star import FACT_READINGS, HOURLY_SUMMARY
from frostline.sources.database import StagedChange, Database, is_in_partitions

log = logging.getLogger(__name__)

SEGMENT_COLUMN = "segment"
SEGMENTED_READINGS = replace(
    FACT_READINGS,
    columns=f"{READING_SCHEMA}, {SEGMENT_COLUMN} BIGINT",
    partition_by=(SEGMENT_COLUMN,),
)


def overwrite_readings(database: Database, readings: DataFrame) -> list[str]:
    """Overwrite all readings and drop the hourly summary; return the released folders."""
    database.drop(HOURLY_SUMMARY)
    return swap_segments(
        database, "load", readings, database.partitions(SEGMENTED_READINGS)
    )


def append_export(database: Database, export: DataFrame) -> list[str]:
    """Append all rows of an export to the stored readings without rewriting existing segments."""
    return ensure_segmented(database) + swap_segments(database, "append", export)


def read_stored_readings(database: Database) -> DataFrame:
    """Read ``fact_readings`` without the segment column."""
    return database.read(FACT_READINGS).drop(SEGMENT_COLUMN)


def ensure_segmented(database: Database) -> list[str]:
    """Migrate the batch job's unpartitioned readings table to the segmented layout, if needed."""
    if database.is_partitioned(SEGMENTED_READINGS):
        return []
    readings = database.read(FACT_READINGS)
    old_location = database.location(FACT_READINGS)
    swap_segments(database, "load", readings)
    return _log_released_folders(database, [old_location])


def read_segments(database: Database, segments: Collection[str]) -> DataFrame:
    """Read the given segments, using partition pruning to skip all other files."""
    table = SEGMENTED_READINGS
    return (
        database.read(table)
        .filter(is_in_partitions(table, segments))
        .drop(SEGMENT_COLUMN)
    )


def swap_segments(
    database: Database,
    job_name: str,
    df: DataFrame,
    segments_to_drop: Collection[str] = (),
    *extra_changes: StagedChange,
) -> list[str]:
    """Replace ``segments_to_drop`` with ``df``, in the same commit as ``extra_changes``.

    ``job_name`` is included in the new folder paths. Returns the released folders.
    """
    folders = database.partition_folders(SEGMENTED_READINGS) if segments_to_drop else {}
    database.commit(
        database.stage_segments(SEGMENTED_READINGS, df, job_name, segments_to_drop),
        *extra_changes,
    )
    return _log_released_folders(
        database, [folders[segment] for segment in segments_to_drop]
    )


def get_segment_file_sizes(database: Database) -> dict[str, list[int]]:
    """Return the data file sizes of each active segment, using a single file listing."""
    files = database.spark.read.load(
        database.location(SEGMENTED_READINGS), "binaryFile", recursiveFileLookup=True
    )
    folder = F.substring_index(F.regexp_replace("path", "/[^/]*$", ""), "/", -2)
    sizes_by_folder = dict(
        files.groupBy(folder).agg(F.collect_list("length")).collect()
    )
    active_folders = database.partition_folders(SEGMENTED_READINGS)
    return {
        segment: sizes_by_folder["/".join(path.split("/")[-2:])]
        for segment, path in active_folders.items()
    }


def _log_released_folders(database: Database, released: list[str]) -> list[str]:
    if released:
        log.info(
            "Released from %s: %s",
            database.qualified(FACT_READINGS),
            ", ".join(released),
        )
    return released
