"""Checkpoint inspection and per-run metrics for streaming queries."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from frostline.functions.instants import as_utc
from frostline.sources.database import Database, Table
from frostline.sources.files import resolve_hadoop_path, list_names
from frostline.sources.reports import create_local_dataframe
from frostline.sources.topics import Topic

STREAM_RUNS = Table(
    "stream_runs",
    "What each run of a streaming query read, how long it took and how much state it left",
    "query STRING, started_at TIMESTAMP_NTZ, run_id STRING, batches BIGINT, input_rows BIGINT, "
    "duration_seconds DOUBLE, state_rows BIGINT, state_bytes BIGINT, dropped_rows BIGINT, "
    "error STRING",
    partition_by=("run_id",),
)

_EVENT_WAIT_SECONDS = 60


@dataclass(frozen=True)
class CheckpointProgress:
    """A view of a single-source query's checkpoint as of its last committed batch.

    Access is read-only, so it is safe whether the query is stopped, running or failed.
    """

    spark: SparkSession
    checkpoint: str

    @cached_property
    def last_batch(self) -> int | None:
        """The ID of the last committed batch, or None if no batch has been committed."""
        file_names = list_names(self.spark, f"{self.checkpoint}/commits")
        return max((int(name) for name in file_names if name.isdigit()), default=None)

    def unread(self, topic: Topic) -> DataFrame:
        """Return the messages in the topic that the query has not yet consumed."""
        if self.last_batch is None:
            return topic.read(self.spark)
        # An offset log entry has a version line, a metadata line, and then one line per source.
        offset_log_df = self.spark.read.text(
            f"{self.checkpoint}/offsets/{self.last_batch}", wholetext=True
        )
        _, _, source_offset = offset_log_df.first()[0].splitlines()
        return topic.after(self.spark, source_offset, f"{self.checkpoint}/sources/0")

    def operators(self) -> DataFrame:
        """Return stateful operator metadata: state stores, partitions and retained batches."""
        return self.spark.read.load(
            self.checkpoint, "state-metadata", batchId=self.last_batch
        )

    def state(self, operator_name: str) -> DataFrame:
        """Return the state ``key`` and ``value`` rows of an operator, whose name must be unique."""
        operator_rows = (
            self.operators().select("operatorId", "operatorName").distinct().collect()
        )
        (operator_id,) = (
            op_id for op_id, name in operator_rows if name == operator_name
        )
        reader = self.spark.read.options(
            batchId=self.last_batch, operatorId=operator_id
        )
        return reader.load(self.checkpoint, "statestore")

    def state_bytes(self) -> int:
        """Return the size of the state files in bytes, including retained earlier versions."""
        file_system, state_path = resolve_hadoop_path(
            self.spark, f"{self.checkpoint}/state"
        )
        if not file_system.exists(state_path):
            return 0
        return file_system.getContentSummary(state_path).getLength()


@dataclass
class _RunMetrics:
    started_at: datetime
    run_id: str
    batches: int = 0
    input_rows: int = 0
    duration_seconds: float = 0.0
    state_rows: int | None = None
    state_bytes: int | None = None
    dropped_rows: int = 0
    error: str | None = None


class _ProgressListener(StreamingQueryListener):
    """Listener that aggregates batch metrics for queries started while it is registered. Unlike
    ``recentProgress``, which has a size limit, it covers every batch."""

    def __init__(self) -> None:
        self.runs: dict[object, _RunMetrics] = {}
        self.ended = threading.Semaphore(0)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        started_at = as_utc(datetime.fromisoformat(event.timestamp))
        self.runs[event.runId] = _RunMetrics(started_at, str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        # Spark also reports progress for idle triggers that ran no batch; skip those.
        if (run := self.runs.get(progress.runId)) and "addBatch" in progress.durationMs:
            operators = progress.stateOperators
            run.batches += 1
            run.input_rows += sum(source.numInputRows for source in progress.sources)
            run.duration_seconds += progress.batchDuration / 1_000
            run.state_rows = sum(operator.numRowsTotal for operator in operators)
            run.state_bytes = sum(operator.memoryUsedBytes for operator in operators)
            run.dropped_rows += sum(
                operator.numRowsDroppedByWatermark for operator in operators
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if run := self.runs.get(event.runId):
            run.error = event.exception and event.exception.partition("\n")[0]
            self.ended.release()


@contextmanager
def recorded(database: Database, name: str) -> Iterator[None]:
    """Record metrics in ``stream_runs`` under ``name`` for each query in the session that starts
    and terminates inside the block, including failed ones. State size is null for runs that
    processed no batches."""
    spark = database.spark
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        # Listener events are asynchronous, so the last ones arrive after the query terminates.
        for _ in list(listener.runs):
            listener.ended.acquire(timeout=_EVENT_WAIT_SECONDS)
        spark.streams.removeListener(listener)
        rows = [(name, *astuple(run)) for run in listener.runs.values()]
        database.create(STREAM_RUNS)
        database.overwrite_partitions(
            STREAM_RUNS, create_local_dataframe(spark, STREAM_RUNS.columns, rows)
        )
