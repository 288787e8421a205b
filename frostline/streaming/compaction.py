"""Small-file compaction for a streaming job, between micro-batches or between runs."""

from datetime import datetime, timedelta
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.plans import segments
from frostline.sources.database import Database
from frostline.sources.scratch import materialize
from frostline.streaming.feed import Feed
from frostline.streaming.ingestion import ingest_readings
from frostline.streaming.replay import FIRST_RUN_TIME, Replay


def ingest_and_compact(feed: Feed, compact_every: int = 100) -> StreamingQuery:
    """Append one row per message to ``fact_readings`` and periodically compact its small files.

    Wraps ``ingest_readings``, sharing its table and checkpoint, and compacts after every
    ``compact_every`` micro-batches.
    """

    def compact_if_due(batch_id: int) -> None:
        if (batch_id + 1) % compact_every == 0:
            compact_readings(feed.database)

    return ingest_readings(feed, after_batch=compact_if_due)


def compact_readings(
    database: Database, large_bytes: int = 32 << 20, target_bytes: int = 128 << 20
) -> list[str]:
    """Compact the small files of ``fact_readings`` while its stream is stopped.

    Files of at least ``large_bytes`` are left in place. The rest are coalesced into files of about
    ``target_bytes``, without a shuffle. The readings and the stream's progress are unaffected, and
    a failure leaves the table unchanged. Returns the released directories.
    """
    released = segments.ensure_segmented(database)
    file_sizes = segments.get_segment_file_sizes(database)
    small_segments = {
        segment: sizes
        for segment, sizes in file_sizes.items()
        if max(sizes) < large_bytes
    }
    target_file_count = ceil(sum(map(sum, small_segments.values())) / target_bytes)
    if sum(map(len, small_segments.values())) <= target_file_count:
        return released
    compacted = segments.read_segments(database, small_segments).coalesce(
        target_file_count
    )
    return released + segments.swap_segments(
        database, "compact", compacted, small_segments
    )


def _snapshot_table_stats(database: Database, stage: str) -> DataFrame:
    """Snapshot each sensor's row count and maximum value, plus the table's file count and size."""
    sizes = segments.get_segment_file_sizes(database).values()
    per_sensor = segments.read_stored_readings(database).groupBy("sensor_id")
    stats = per_sensor.agg(
        F.count("*").alias("row_count"), F.max("value").alias("max_value")
    )
    stats = stats.select(
        F.lit(stage).alias("stage"),
        "*",
        F.lit(sum(map(len, sizes))).cast("long").alias("file_count"),
        F.lit(sum(map(sum, sizes))).cast("long").alias("byte_count"),
    )
    return materialize(stats, "census")


def compact_streaming_readings(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Return table stats at three stages, showing that compaction keeps the data in fewer files.

    Three runs, two hours apart, ingest the earlier messages, which then expire (``before``). The
    table is ``compacted``, and one more run appends the later messages (``resumed``).
    """
    replay = Replay(spark, data_dir, first_run)
    waves = replay.waves(first_run - timedelta(hours=4), first_run - timedelta(hours=2))

    def ingest_next_wave() -> None:
        next(waves)
        ingest_readings(replay.feed)

    for _ in range(3):
        ingest_next_wave()
    replay.expire()
    snapshots = [_snapshot_table_stats(replay.database, "before")]
    compact_readings(replay.database)
    snapshots.append(_snapshot_table_stats(replay.database, "compacted"))
    ingest_next_wave()
    return reduce(
        DataFrame.unionByName,
        [*snapshots, _snapshot_table_stats(replay.database, "resumed")],
    )
