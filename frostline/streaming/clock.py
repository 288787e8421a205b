"""Helpers for append-only streaming jobs whose watermark is driven by broker time.

With a watermark on sensor timestamps, one wrong clock would advance it too far and drop all later
messages. These jobs instead limit a message's age on arrival at the broker, using a rule that
depends only on that message. No valid message can then fall behind a watermark of broker time minus
that limit, so results are independent of batch boundaries and Spark can evict all finalized state.

Every message advances the watermark, regardless of its payload. So does the heartbeat that a run
adds when its feed sets ``complete_until``. Timestamps before 1970 are behind any watermark.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.instants import MICROS, as_utc, epoch_micros, parse_instant
from frostline.functions.values import is_finite
from frostline.model import MESSAGE_SCHEMA, TEMPERATURE
from frostline.operators.selection import decode_messages
from frostline.sources.database import Table
from frostline.sources.reports import create_local_dataframe
from frostline.sources.settings import settings_applied
from frostline.sources.topics import FileTopic
from frostline.streaming.feed import ROCKSDB_STATE_CONF, Feed

log = logging.getLogger(__name__)

EVENT_TIME = "event_time"

_STATE_STORE_CONF = ROCKSDB_STATE_CONF | {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
    # An extra no-data micro-batch emits the rows finalized by a run's last messages.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


def broker_time() -> Column:
    """Return ``msg_time`` as the timestamp type that a watermark requires."""
    return F.timestamp_micros(epoch_micros(F.col("msg_time")))


def with_temperature_columns(messages: DataFrame) -> DataFrame:
    """Decode every message into ``sensor_id``, ``temperature``, ``second`` and ``age`` columns.

    ``temperature`` is null unless the message has a sensor ID and a finite Celsius value.
    ``second`` and ``age`` (in seconds) are null unless its timestamp is valid.
    """
    is_usable = F.col("sensor_id").isNotNull() & (F.col("unit") == TEMPERATURE.unit)
    return (
        decode_messages(messages)
        .withColumn("second", F.explode(F.array(parse_instant(F.col("timestamp")))))
        .select(
            *("msg_partition", "msg_offset", "msg_time", "sensor_id", "second"),
            F.when(is_usable & is_finite(F.col("value")), F.col("value")).alias(
                "temperature"
            ),
            (
                (epoch_micros(F.col("msg_time")) - F.col("second") * MICROS) / MICROS
            ).alias("age"),
        )
    )


def with_broker_watermark(
    df: DataFrame, event_time: Column, delay_seconds: int
) -> DataFrame:
    """Return the rows with a non-null ``event_time``, watermarked ``delay_seconds`` behind the
    latest ``msg_time`` of all input rows. An event time must not exceed its row's ``msg_time``.
    """
    event_and_broker_times = F.posexplode(F.array(event_time, broker_time()))
    watermarked = (
        df.select("*", event_and_broker_times.alias("_tick", EVENT_TIME))
        .filter(F.col(EVENT_TIME).isNotNull())
        .withWatermark(EVENT_TIME, f"{delay_seconds} seconds")
    )
    # Drop the broker-time rows with a generator: a filter would be pushed below the watermark and
    # remove them before they could advance it.
    event_rows = F.when(F.col("_tick") == 0, F.array(F.struct(*df.columns)))
    return watermarked.select(EVENT_TIME, F.inline(event_rows))


def append_finalized_rows(
    feed: Feed,
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    checkpoint: str,
) -> StreamingQuery:
    """Union ``source`` with heartbeats, apply ``transform`` and append the result to ``table``.

    ``source`` must have a ``msg_time`` column. Heartbeats are stored under the checkpoint so they
    cannot advance the watermark past the backlog of another job or of a full refresh. For the same
    reason, a rate-limited source is drained before the heartbeat is written.
    """
    heartbeat_topic = FileTopic(f"{checkpoint}/heartbeats")
    heartbeats = heartbeat_topic.stream(feed.spark).select("msg_time")
    output = transform(source.unionByName(heartbeats, allowMissingColumns=True))
    with settings_applied(feed.spark, _STATE_STORE_CONF):
        if feed.complete_until:
            if any(
                option.lower().endswith("pertrigger") for option in feed.topic.options
            ):
                _warn_on_dropped_rows(
                    replace(feed, every=None).append(output, table, checkpoint), table
                )
            heartbeat = (None, None, as_utc(feed.complete_until), None)
            heartbeat_topic.store(
                create_local_dataframe(feed.spark, MESSAGE_SCHEMA, [heartbeat])
            )
        query = feed.append(output, table, checkpoint)
    _warn_on_dropped_rows(query, table)
    return query


def _warn_on_dropped_rows(query: StreamingQuery, table: Table) -> None:
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    if any(operator.numRowsDroppedByWatermark for operator in operators):
        log.warning(
            "%s lacks messages that came out of order; allow more disorder", table.name
        )


class QueryChain:
    """Streaming queries managed as one, each reading the previous query's output table."""

    def __init__(self, queries: Sequence[StreamingQuery]):
        self.queries = queries

    def processAllAvailable(self) -> None:
        """Block until all available data has been processed by every query."""
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until any query terminates, stop the others, and propagate its error, if any."""
        try:
            while not any(query.awaitTermination(1) for query in self.queries):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()
