"""Deduplicate readings by id within an export, and upsert them across exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.values import is_filled
from frostline.model import READING_COLUMNS, READING_SCHEMA
from frostline.operators.sieve import Sieve
from frostline.plans import segments
from frostline.sources.database import Database, Table, collect_partition_values
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize, temporary_tables

REJECTED_READINGS = Table(
    "rejected_readings",
    "Readings that could not be merged for lack of an id, by the export they came in",
    f"{READING_SCHEMA}, export_name STRING",
    partition_by=("export_name",),
)


def get_latest_row_per_id(readings: DataFrame) -> DataFrame:
    """Return the latest row for each non-null, non-empty id, with the id's row count as ``copies``.

    Timestamp ties are broken by value, sensor and unit, so the result is independent of row order.
    Unlike a window, an aggregation reduces heavily duplicated ids before the shuffle.
    """
    return (
        readings.filter(is_filled(F.col("reading_id")))
        .groupBy("reading_id")
        .agg(
            F.max(F.struct("timestamp", "value", "sensor_id", "unit")).alias("best"),
            F.count("*").alias("copies"),
        )
        .select("reading_id", "best.*", "copies")
        .select(*READING_COLUMNS, "copies")
    )


def deduplicate(readings: DataFrame) -> DataFrame:
    """Deduplicate by reading id. Rows without an id cannot be matched, so all of them are kept."""
    rows_without_id = readings.filter(~is_filled(F.col("reading_id")))
    return get_latest_row_per_id(readings).unionByName(
        rows_without_id.withColumn("copies", F.lit(1).cast("long"))
    )


@temporary_tables()
def merge_export(database: Database, export: DataFrame, export_name: str) -> list[str]:
    """Upsert an export into the stored readings, replacing all rows that have a matching id.

    Rows without an id go to ``rejected_readings`` under ``export_name``. Matching scans only the
    stored ids, only candidates for replacement are shuffled, and only files containing a matched
    id are rewritten. The readings are committed atomically as the last step, and the merge is
    idempotent for both tables. Returns the released folders.
    """
    rejected_rows = export.filter(~is_filled(F.col("reading_id")))
    database.create(REJECTED_READINGS)
    database.overwrite_partitions(
        REJECTED_READINGS, rejected_rows.withColumn("export_name", F.lit(export_name))
    )

    released = segments.ensure_segmented(database)
    table = segments.SEGMENTED_READINGS
    rows_to_write = materialize(
        get_latest_row_per_id(export).drop("copies"), "incoming-readings"
    )
    id_filter = Sieve.of(rows_to_write.select("reading_id"))
    stored_ids = database.read(table).select("reading_id", segments.SEGMENT_COLUMN)
    if affected_segments := collect_partition_values(
        id_filter.matching(stored_ids), table
    ):
        retained_rows = id_filter.others(
            segments.read_segments(database, affected_segments)
        )
        rows_to_write = retained_rows.unionByName(
            rows_to_write, allowMissingColumns=True
        )
    return released + segments.swap_segments(
        database, "merge", rows_to_write, affected_segments
    )


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings deduplicated by id, with each id's original row count."""
    return deduplicate(Exports(spark, data_dir).readings)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings, upsert the next export by id, and return the resulting table."""
    exports = Exports(spark, data_dir)
    database = Database.scratch(spark)
    segments.overwrite_readings(database, exports.readings)
    merge_export(database, exports.next_readings, "readings_next")
    return segments.read_stored_readings(database)
