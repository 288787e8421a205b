"""Table maintenance between runs of the streaming job.

Each step updates the readings in a single commit, logs the directories that are no longer
referenced, and recomputes the maximum temperatures from both raw and retired readings. No step
modifies the streaming checkpoint.
"""

import uuid
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans.retention import retire_readings, count_readings_by_tier
from frostline.plans.star import WAREHOUSE_TEMPERATURE, rebuild_temperatures
from frostline.plans.upserts import merge_export
from frostline.sources.database import Database, Table
from frostline.sources.reports import create_local_dataframe
from frostline.sources.scratch import materialize
from frostline.streaming.compaction import compact_readings
from frostline.streaming.replay import FIRST_RUN_TIME, Replay
from frostline.streaming.warehouse import run_stream_job

RELEASED_FOLDERS = Table(
    "released_folders",
    "Folders that fact_readings no longer reads, to be removed once no query is under way",
    "step STRING, folder STRING, released_at TIMESTAMP, run_id STRING",
    partition_by=("run_id",),
)
# Default retention cutoff for replay scenarios.
CUTOFF = datetime(2025, 4, 1)


def run_maintenance_step(
    database: Database, step: Callable[..., list[str]], *args: object
) -> list[str]:
    """Run ``compact_readings``, ``merge_export`` or ``retire_readings`` with ``args``.

    Return the directories that are no longer referenced, and log them in ``released_folders``.
    """
    released_paths = step(database, *args)
    released_df = create_local_dataframe(
        database.spark, "folder STRING", zip(released_paths)
    ).coalesce(1)
    audit_columns = {
        "step": F.lit(step.__name__),
        "run_id": F.lit(uuid.uuid4().hex),
        "released_at": F.now(),
    }
    database.create(RELEASED_FOLDERS)
    database.overwrite_partitions(
        RELEASED_FOLDERS, released_df.withColumns(audit_columns)
    )
    if database.exists(WAREHOUSE_TEMPERATURE):
        rebuild_temperatures(database)
    return released_paths


def maintain_history(
    database: Database, export: DataFrame, export_name: str, cutoff: datetime
) -> list[str]:
    """Upsert an export's corrections, retire rows older than ``cutoff``, and compact the rest.

    This order ensures corrections are applied before readings are irreversibly aggregated.
    """
    return [
        *run_maintenance_step(database, merge_export, export, export_name),
        *run_maintenance_step(database, retire_readings, cutoff),
        *run_maintenance_step(database, compact_readings),
    ]


def maintain_streaming_history(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_RUN_TIME,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Run a readings table through its lifecycle and return maxima and counts at five stages.

    The earlier messages are ``ingested`` and expire. The table is ``compacted``, the later export
    is ``merged``, old rows are ``retired``, and the stream is ``resumed`` for the remaining
    messages.
    """
    replay = Replay(spark, data_dir, first_run)
    database = replay.database
    waves = replay.waves(first_run - timedelta(hours=3))
    snapshots = []

    def ingest_next_wave() -> None:
        next(waves)
        run_stream_job(
            replay.topic, replay.exports.path("sensors"), database, replay.progress_dir
        )

    def take_snapshot(stage: str) -> None:
        count_columns = (
            F.lit(n).cast("long").alias(name)
            for name, n in count_readings_by_tier(database).items()
        )
        snapshot_df = database.read(WAREHOUSE_TEMPERATURE).select(
            F.lit(stage).alias("stage"), "*", *count_columns
        )
        snapshots.append(materialize(snapshot_df, "snapshot"))

    ingest_next_wave()
    ingest_next_wave()
    replay.expire()
    take_snapshot("ingested")
    run_maintenance_step(database, compact_readings)
    take_snapshot("compacted")
    run_maintenance_step(
        database, merge_export, replay.exports.next_readings, "readings_next"
    )
    take_snapshot("merged")
    run_maintenance_step(database, retire_readings, cutoff)
    take_snapshot("retired")
    ingest_next_wave()
    take_snapshot("resumed")
    return reduce(DataFrame.unionByName, snapshots)
