"""Shared runtime for streaming jobs: source topic, target tables and checkpoints."""

import hashlib
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from frostline.model import SENSOR_SCHEMA
from frostline.sources.database import TABLE_ID_KEY, Database, Table
from frostline.sources.exports import resolve_export_path
from frostline.sources.files import contains_data, list_names
from frostline.sources.scratch import materialize, temporary_tables
from frostline.sources.settings import settings_applied
from frostline.sources.topics import Topic

BATCH_ID = "batch_id"
# Table property that stores the ID of the last committed batch.
LAST_BATCH_PROPERTY = "frostline.last_batch"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Use RocksDB to keep unbounded state on executor disks instead of the JVM heap.
ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]
# The sensor registry: either a path that is reloaded for each batch, or a static DataFrame.
Registry = str | DataFrame

_DELIVERY_WAIT_SECONDS = 60
_FILE_NOT_EXIST_ERROR = "FAILED_READ_FILE.FILE_NOT_EXIST"


class ProgressLost(RuntimeError):
    """Raised when a job's tables contain streamed rows but its checkpoint is missing."""


@dataclass(frozen=True)
class Feed:
    """Configuration and helpers for streaming a topic into the tables of a database.

    By default, a job stops once it has processed all available messages. If ``every`` is a trigger
    interval such as ``"1 minute"``, it keeps running in the background. ``progress_dir`` is the
    checkpoint root; it must be shared across the cluster and outlive the session. ``full_refresh``
    resets the job's tables and restarts from the topic's earliest retained message. ``clock``
    supplies the current time when no message timestamp is available.

    Watermarked jobs rely on two more guarantees from the caller. No message is read after one whose
    broker timestamp is more than ``max_disorder`` seconds later; allow about a minute for a topic
    with multiple partitions. The topic also contains all messages up to ``complete_until``, which
    allows the last hourly windows of an idle topic to be finalized.
    """

    topic: Topic
    database: Database
    progress_dir: str
    every: str | None = None
    full_refresh: bool = False
    clock: Callable[[], datetime] = partial(datetime.now, timezone.utc)
    max_disorder: int = 0
    complete_until: datetime | None = None

    @property
    def spark(self) -> SparkSession:
        """The Spark session that runs the jobs."""
        return self.database.spark

    def messages(self) -> DataFrame:
        """Return the topic as a streaming DataFrame."""
        return self.topic.stream(self.spark)

    def registry(self, sensors: Registry) -> DataFrame:
        """Return the current sensor registry, waiting for any in-progress write to finish."""
        if isinstance(sensors, DataFrame):
            return sensors
        for _ in range(_DELIVERY_WAIT_SECONDS):
            path = resolve_export_path(self.spark, sensors)
            file_names = list_names(self.spark, path)
            if file_names and "_temporary" not in file_names:
                return self.spark.read.schema(SENSOR_SCHEMA).parquet(path)
            time.sleep(1)
        raise FileNotFoundError(f"no complete registry at {sensors}")

    @contextmanager
    def static(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize the static side of a join so every batch in a run sees the same snapshot.

        The snapshot is deleted on exit unless the job keeps running in the background.
        """
        with nullcontext() if self.every else temporary_tables():
            yield materialize(df, "static")

    def append(
        self, stream_df: DataFrame, table: Table, checkpoint: str
    ) -> StreamingQuery:
        """Append a stream to ``table``. The file sink commits batches atomically, exactly once."""
        writer = self._writer(stream_df, checkpoint).format("parquet")
        return self._wait(writer.toTable(self.database.qualified(table)))

    def for_each_batch(
        self,
        stream_df: DataFrame,
        checkpoint: str,
        handler: BatchHandler,
        output_mode: str = "append",
        spark_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch.

        The handler must be idempotent because the last batch may be replayed. Temporary tables are
        dropped after each batch. ``spark_conf`` applies to this query only.
        """
        errors = []

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                with temporary_tables():
                    _retry_on_replaced_file(partial(handler, batch_df, batch_id))
            except Exception as error:
                errors.append(error)
                raise

        writer = (
            self._writer(stream_df, checkpoint)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
        )
        # A query copies the session config on start, so the config can be restored immediately.
        with settings_applied(self.spark, spark_conf or {}):
            query = writer.start()
        try:
            return self._wait(query)
        except StreamingQueryException as query_error:
            # Spark propagates only the error message; re-raise the original to preserve its type.
            if errors:
                raise errors[-1] from query_error
            raise

    def open_tables(self, *tables: Table, upstream: Sequence[Table] = ()) -> str:
        """Create any missing target tables and return their checkpoint directory.

        ``upstream`` lists the job's streaming source tables, if any. The checkpoint path is derived
        from the table IDs, which change whenever a table is recreated, so tables and checkpoint are
        always reset together. A stale checkpoint would leave a new table empty, and a new
        checkpoint would duplicate or skip rows in an existing table.
        """
        existing_tables = []
        for table in tables:
            if self.full_refresh:
                self.database.drop(table)
            if self.database.properties(table) and not self.database.is_partitioned(
                table
            ):
                raise ValueError(
                    f"table {table.name} was partitioned differently by another job; "
                    "name another database or run a full refresh"
                )
            if self.database.exists(table):
                existing_tables.append(table)
            else:
                self.database.create(table)
        checkpoint = self.checkpoint_of(*tables, *upstream)
        if existing_tables and not contains_data(self.spark, f"{checkpoint}/offsets"):
            for table in existing_tables:
                self._require_no_streamed_rows(table, checkpoint)
        return checkpoint

    def checkpoint_of(self, *tables: Table) -> str:
        """Return a job's checkpoint path, given its target tables followed by any upstream ones."""
        table_ids = [
            self.database.properties(table).get(TABLE_ID_KEY, "") for table in tables
        ]
        digest = hashlib.sha256(" ".join(table_ids).encode()).hexdigest()[:16]
        return f"{self.progress_dir}/{tables[0].name}/{digest}"

    def as_first_run(self, table: Table, name: str, value: object) -> str:
        """Return the string value of a setting saved on the job's first run, saving ``value`` if
        this is the first run."""
        key = f"frostline.{name}"
        if (saved_value := self.database.properties(table).get(key)) is None:
            self.database.set_property(table, key, saved_value := str(value))
        return saved_value

    def require_unchanged(self, table: Table, name: str, value: object) -> None:
        """Raise ``ValueError`` if a setting that the job's saved state depends on has changed."""
        if (saved_value := self.as_first_run(table, name, value)) != str(value):
            raise ValueError(
                f"{table.name} was begun with {name} {saved_value}; run a full refresh"
            )

    def _require_no_streamed_rows(self, table: Table, checkpoint: str) -> None:
        df = self.database.read(table)
        if BATCH_ID in df.columns:
            df = df.filter(F.col(BATCH_ID) >= 0)
        if LAST_BATCH_PROPERTY in self.database.properties(table) or not df.isEmpty():
            raise ProgressLost(
                f"table {table.name} has rows but no progress at {checkpoint}; "
                "name the right progress folder or run a full refresh"
            )

    def _writer(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
        if self.every:
            return writer.trigger(processingTime=self.every)
        return writer.trigger(availableNow=True)

    def _wait(self, query: StreamingQuery) -> StreamingQuery:
        if not self.every:
            query.awaitTermination()
        return query


def _retry_on_replaced_file(action: Callable[[], None]) -> None:
    """Run ``action``, retrying once if an input such as the registry was replaced mid-read."""
    try:
        action()
    except Exception as error:
        if _FILE_NOT_EXIST_ERROR not in str(error):
            raise
        action()
