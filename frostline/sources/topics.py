"""Kafka and file-based implementations of the readings topic.

Both use the same message schema, ``msg_partition``, ``msg_offset``, ``msg_time`` (UTC) and the
payload ``value``, so every job can run on either.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import session_timestamp_to_utc, micros_as_timestamp
from frostline.model import MESSAGE_SCHEMA
from frostline.operators.joins import join_lookup
from frostline.sources.files import AtomicJsonFile, list_data_names, make_folder

# monotonically_increasing_id stores the row number within each partition in the lower 33 bits.
_ROW_NUMBER_RANGE = 2**33


class Topic(Protocol):
    """A message log. ``options`` are passed to the underlying Spark source."""

    options: Mapping[str, str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch."""

    def between(self, spark: SparkSession, start_us: int, end_us: int) -> DataFrame:
        """Read at least the messages from ``start_us`` to ``end_us``, in epoch microseconds."""

    def after(
        self, spark: SparkSession, offset_json: str, source_log: str
    ) -> DataFrame:
        """Read the messages not yet consumed as of the checkpointed ``offset_json``."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest available message."""

    def send(self, payloads: DataFrame) -> None:
        """Publish one message per row, using the binary ``value`` column as the payload."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package.

    A stream fails if messages expire before they are read, unless ``fail_on_data_loss`` is false.
    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger``, or
    ``minPartitions`` to split a hot partition across several tasks.
    """

    bootstrap_servers: str
    name: str = "readings"
    fail_on_data_loss: bool = True
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the common message schema."""
        return records.select(
            F.col("partition").cast("long").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            session_timestamp_to_utc(F.col("timestamp")).alias("msg_time"),
            "value",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch."""
        return self.as_messages(
            spark.read.load(format="kafka", **self.reader_options())
        )

    def range_options(self, start_us: int, end_us: int) -> dict[str, str]:
        """Return the Kafka source options for a time range, converted to milliseconds."""
        return self.reader_options() | {
            "startingTimestamp": str(max(start_us, 0) // 1_000),
            "endingTimestamp": str(end_us // 1_000 + 1),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def between(self, spark: SparkSession, start_us: int, end_us: int) -> DataFrame:
        """Read at least the messages from ``start_us`` to ``end_us``, in epoch microseconds."""
        return self.as_messages(
            spark.read.load(format="kafka", **self.range_options(start_us, end_us))
        )

    def after(
        self, spark: SparkSession, offset_json: str, source_log: str
    ) -> DataFrame:
        """Read from the checkpointed offsets onward. Partitions added since are read in full."""
        offsets = F.from_json(F.lit(offset_json), "MAP<STRING, MAP<STRING, BIGINT>>")[
            self.name
        ]
        start_offset = F.coalesce(
            offsets[F.col("msg_partition").cast("string")], F.lit(0)
        )
        return self.read(spark).filter(F.col("msg_offset") >= start_offset)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest available message."""
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def send(self, payloads: DataFrame) -> None:
        """Publish the payloads with at-least-once delivery: task retries can produce duplicates."""
        payloads.select("value").write.save(format="kafka", **self.writer_options())


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic with one subfolder per batch. Supports one producer at a time.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """

    folder: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch."""
        make_folder(spark, self.folder)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def between(self, spark: SparkSession, start_us: int, end_us: int) -> DataFrame:
        """Read the messages from ``start_us`` to ``end_us`` inclusive, in epoch microseconds."""
        bounds = (micros_as_timestamp(F.lit(micros)) for micros in (start_us, end_us))
        return self.read(spark).filter(F.col("msg_time").between(*bounds))

    def after(
        self, spark: SparkSession, offset_json: str, source_log: str
    ) -> DataFrame:
        """Read messages from files not in the source log as of the checkpointed offset."""
        log_entries = spark.read.schema("path STRING, batchId BIGINT").json(source_log)
        consumed_entries = log_entries.filter(
            F.col("batchId") <= json.loads(offset_json)["logOffset"]
        )
        messages = self.read(spark).withColumn(
            "file", _strip_scheme("_metadata.file_path")
        )
        consumed_files = consumed_entries.select(_strip_scheme("path").alias("file"))
        return join_lookup(messages, consumed_files, ["file"], "left_anti").drop("file")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest available message."""
        make_folder(spark, self.folder)
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**self.options)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def send(self, payloads: DataFrame) -> None:
        """Publish the payloads. Each task appends to one partition, starting at its end offset.

        End offsets are saved in a state file next to the messages, so offsets keep increasing even
        after all messages expire, and batches tracked in that file are never rescanned.
        """
        spark = payloads.sparkSession
        state_file = AtomicJsonFile(spark, f"{self.folder}/_ends")
        version, state = state_file.read()
        end_offsets, batches = state.get("ends", {}), list_data_names(
            spark, self.folder
        )
        # Recover offsets in case a producer crashed before updating the state file.
        if untracked_batches := set(batches) - set(state.get("deliveries", ())):
            recovered = _get_end_offsets(
                spark, *(f"{self.folder}/{name}" for name in untracked_batches)
            )
            end_offsets = {
                part: max(end_offsets.get(part, 0), recovered.get(part, 0))
                for part in end_offsets | recovered
            }
        offset_map = F.from_json(F.lit(json.dumps(end_offsets)), "MAP<STRING, BIGINT>")
        start_offset = F.coalesce(
            offset_map[F.spark_partition_id().cast("string")], F.lit(0)
        )
        messages = payloads.select(
            F.spark_partition_id().cast("long").alias("msg_partition"),
            (start_offset + F.monotonically_increasing_id() % _ROW_NUMBER_RANGE).alias(
                "msg_offset"
            ),
            session_timestamp_to_utc(F.current_timestamp()).alias("msg_time"),
            "value",
        )
        batch_path = self.store(messages)
        batches.append(batch_path.rpartition("/")[2])
        state_file.write(
            version + 1,
            {
                "ends": end_offsets | _get_end_offsets(spark, batch_path),
                "deliveries": batches,
            },
        )

    def store(self, messages: DataFrame) -> str:
        """Append messages with partition, offset and timestamp already set; return the batch path."""
        batch_path = f"{self.folder}/delivery-{uuid.uuid4().hex}"
        messages.write.parquet(batch_path)
        return batch_path


def _strip_scheme(path_col: str) -> Column:
    return F.regexp_replace(path_col, "^[^:]*:/+", "")


def _get_end_offsets(spark: SparkSession, *batch_paths: str) -> dict[str, int]:
    """Return each partition's exclusive end offset in the given batches, without reading payloads."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(
        *batch_paths, recursiveFileLookup=True
    )
    max_offsets = messages.groupBy("msg_partition").agg(F.max("msg_offset"))
    return {str(partition): offset + 1 for partition, offset in max_offsets.collect()}
