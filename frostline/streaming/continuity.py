"""Ingestion that fails on data loss, when messages expired before they could be read.

The Kafka connector has the same check, but can only fail or ignore the loss. This job tracks
offsets itself, so it works on any topic and still counts lost messages once a loss is accepted. It
is not suitable for compacted or transactional topics, whose offsets have gaps by design.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.model import READING_SCHEMA
from frostline.operators.selection import decode_messages
from frostline.sources.reports import create_local_dataframe
from frostline.streaming.feed import BATCH_ID, Feed
from frostline.streaming.replay import Replay
from frostline.streaming.sinks import (
    append_batch,
    batched_table,
    reused,
    save_state,
    read_state_before_batch,
)

ACCOUNTED_READINGS = batched_table(
    "accounted_readings",
    "Readings with the position of the message that each came in",
    f"msg_partition BIGINT, msg_offset BIGINT, {READING_SCHEMA}",
    BATCH_ID,
)
TOPIC_POSITIONS = batched_table(
    "topic_positions",
    "Per partition, the offsets reached and how many messages between them were stored or lost",
    "msg_partition BIGINT, first_offset BIGINT, last_offset BIGINT, "
    "stored_count BIGINT, expired_count BIGINT",
)


_LOSS_SCHEMA = "msg_partition BIGINT, stopped_at_offset BIGINT, lost_count BIGINT"


class MessagesExpired(RuntimeError):
    """Raised when messages expired from the topic before the job read them.

    ``losses`` holds ``(partition, first missing offset, lost count)`` for each affected partition.
    """

    def __init__(self, losses: list[tuple[int, int, int]]):
        details = ", ".join(
            f"partition {partition} from offset {offset}"
            for partition, offset, _ in losses
        )
        super().__init__(
            f"{sum(loss[2] for loss in losses)} messages expired unread: {details}"
        )
        self.losses = losses


class OffsetsReset(RuntimeError):
    """Raised when a partition's offsets move backwards, indicating that the topic was replaced."""


def ingest_without_gaps(feed: Feed, accept_loss: bool = False) -> StreamingQuery:
    """Append every message to ``accounted_readings``, starting from the earliest available offset.

    A batch with an offset gap in any partition raises :class:`MessagesExpired` before anything is
    written, and does so on every run until ``accept_loss`` is set. A batch whose offsets move
    backwards raises :class:`OffsetsReset`, which requires a full refresh.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_state = read_state_before_batch(feed.database, TOPIC_POSITIONS, batch_id)
        if prev_state is None:
            return
        with reused(_advance_positions(prev_state, batch)) as positions:
            violations = positions.filter("went_back OR newly_expired != 0").collect()
            if reset_partitions := [
                row.msg_partition for row in violations if row.went_back
            ]:
                raise OffsetsReset(
                    f"the offsets of partitions {sorted(reset_partitions)} went back"
                )
            if violations and not accept_loss:
                first_missing = _find_first_missing_offsets(prev_state, batch)
                losses = (
                    (r.msg_partition, first_missing[r.msg_partition], r.newly_expired)
                    for r in violations
                )
                raise MessagesExpired(sorted(losses))
            append_batch(
                feed.database, ACCOUNTED_READINGS, batch_id, decode_messages(batch)
            )
            new_state = positions.drop("newly_expired", "went_back")
            save_state(feed.database, TOPIC_POSITIONS, batch_id, new_state)

    checkpoint = feed.open_tables(ACCOUNTED_READINGS, TOPIC_POSITIONS)
    return feed.for_each_batch(feed.messages(), checkpoint, process_batch)


def _advance_positions(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the partition positions after ``messages``. ``newly_expired`` counts the messages lost
    in this batch, and ``went_back`` flags partitions whose offsets moved backwards."""
    offset = F.col("msg_offset")
    is_new = F.col("is_new")
    incoming = messages.select(
        "msg_partition", offset, offset, F.lit(1), F.lit(0), F.lit(True)
    )
    expired = F.max("last_offset") - F.min("first_offset") + 1 - F.sum("stored_count")
    overlaps = F.min(F.when(is_new, F.col("first_offset"))) <= F.max(
        F.when(~is_new, F.col("last_offset"))
    )
    return (
        positions.withColumn("is_new", F.lit(False))
        .union(incoming)
        .groupBy("msg_partition")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("stored_count").alias("stored_count"),
            expired.alias("expired_count"),
            (expired - F.sum("expired_count")).alias("newly_expired"),
            (overlaps | (expired < F.sum("expired_count")))
            .eqNullSafe(True)
            .alias("went_back"),
        )
    )


def _find_first_missing_offsets(
    positions: DataFrame, messages: DataFrame
) -> dict[int, int]:
    """Return each partition's first unread offset that directly follows a consumed offset."""
    consumed = messages.select("msg_partition", "msg_offset")
    expected = consumed.union(
        positions.select("msg_partition", "last_offset")
    ).withColumn("msg_offset", F.col("msg_offset") + 1)
    missing = expected.join(consumed, consumed.columns, "left_anti")
    return dict(missing.groupBy("msg_partition").agg(F.min("msg_offset")).collect())


def stream_ingest_from_broker(
    spark: SparkSession, data_dir: str, accept_loss: bool = False
) -> DataFrame:
    """Replay the topic until data loss is detected and return the ingestion progress.

    Returns one row per partition that was ingested or caused the stop: ``stored_count``, whether
    the job ``stopped`` there, the first missing offset and ``lost_count``. With ``accept_loss``,
    the replay runs to the end. For a live broker, call :func:`ingest_without_gaps` with a feed
    backed by a ``KafkaTopic``.
    """
    replay, losses = Replay(spark, data_dir), []
    try:
        replay.run(ingest_without_gaps, accept_loss)
    except MessagesExpired as exc:
        losses = exc.losses
    return (
        replay.database.read(TOPIC_POSITIONS)
        .join(
            create_local_dataframe(spark, _LOSS_SCHEMA, losses), "msg_partition", "full"
        )
        .select(
            "msg_partition",
            F.coalesce("stored_count", F.lit(0)).alias("stored_count"),
            F.col("lost_count").isNotNull().alias("stopped"),
            "stopped_at_offset",
            F.coalesce("lost_count", "expired_count").alias("lost_count"),
        )
    )
