"""Replay scenarios for the streaming job: message expiry, full refresh and registry updates."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans.audit import audit_database
from frostline.plans.rehearsals import FACT_COUNT, snapshot_maxima
from frostline.sources.database import Database
from frostline.sources.scratch import materialize
from frostline.streaming.replay import FIRST_RUN_TIME, Replay
from frostline.streaming.warehouse import run_stream_job


def _run_replay_job(
    replay: Replay, registry_name: str = "sensors", full_refresh: bool = False
) -> None:
    run_stream_job(
        replay.topic,
        replay.exports.path(registry_name),
        replay.database,
        replay.progress_dir,
        full_refresh=full_refresh,
    )


def stream_history_after_expiry(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Show that stored readings survive message expiry; return the maxima after each of three runs.

    Run 1 ingests the earlier messages and run 2 finds no new data. Those messages then expire, and
    run 3 appends the later ones to the stored readings.
    """
    replay = Replay(spark, data_dir, first_run)
    waves = replay.waves()

    def run_and_snapshot(run_no: int) -> DataFrame:
        _run_replay_job(replay)
        return snapshot_maxima(replay.database, FACT_COUNT, run_no=run_no)

    next(waves)
    snapshots = [run_and_snapshot(1), run_and_snapshot(2)]
    replay.expire()
    next(waves)
    return reduce(DataFrame.unionByName, [*snapshots, run_and_snapshot(3)])


def stream_full_refresh(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Show that a full refresh loses expired messages; return the maxima of the retained ones.

    All messages are ingested, but the earlier ones expire between runs. A full refresh follows,
    then one more incremental run, which adds no rows.
    """
    replay = Replay(spark, data_dir, first_run)
    for run_no in replay.waves():
        _run_replay_job(replay)
        if run_no == 1:
            replay.expire()
    _run_replay_job(replay, full_refresh=True)
    _run_replay_job(replay)
    return snapshot_maxima(replay.database, FACT_COUNT)


def stream_refresh_after_sensor_move(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Show that a moved sensor's past readings are attributed to its new location.

    Return the maxima after each of two runs. The second run uses the later registry export.
    """
    replay = Replay(spark, data_dir, first_run)
    snapshots = []
    for run_no, registry_name in zip(
        replay.waves(), ("sensors", "sensors_next"), strict=True
    ):
        _run_replay_job(replay, registry_name)
        snapshots.append(snapshot_maxima(replay.database, {}, run_no=run_no))
    return reduce(DataFrame.unionByName, snapshots)


def resume_and_audit_across_processes(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Show that tables and checkpoints survive a restart; return an audit after each of two runs.

    Each run and each audit opens the database under a name that is new to the catalog, so it relies
    only on the stored files. The first run's messages expire before the second run.
    """
    replay = Replay(spark, data_dir, first_run)

    def reopen_database() -> Database:
        return Database.scratch(spark, replay.database.folder)

    audits = []
    for run_no in replay.waves():
        run_stream_job(
            replay.topic,
            replay.exports.path("sensors"),
            reopen_database(),
            replay.progress_dir,
        )
        replay.expire()
        audit_df = audit_database(spark, reopen_database().name)
        audits.append(
            materialize(audit_df.select(F.lit(run_no).alias("run_no"), "*"), "audit")
        )
    return reduce(DataFrame.unionByName, audits)
