"""Streaming ingestion jobs: raw ingestion, enrichment, validation, deduplication and backfill
from historical files."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.instants import parse_instant
from frostline.functions.payloads import (
    decode_fields,
    inspect_reading,
    json_type,
    expand_struct,
)
from frostline.functions.values import is_filled, is_finite
from frostline.model import READING_COLUMNS, READING_SCHEMA
from frostline.operators.joins import join_lookup
from frostline.operators.selection import decode_messages
from frostline.plans.enrichment import with_sensor_details
from frostline.plans.segments import SEGMENTED_READINGS, read_stored_readings
from frostline.plans.star import HOURLY_SUMMARY
from frostline.sources.database import quote_name
from frostline.sources.files import make_folder
from frostline.streaming.feed import BATCH_ID, ROCKSDB_STATE_CONF, Feed, Registry
from frostline.streaming.replay import FIRST_RUN_TIME, Replay
from frostline.streaming.sinks import (
    append_batch,
    batched_table,
    commit_batch,
    is_batch_committed,
    reused,
    with_batch_id,
)

# Source label used in the directory names of streamed ``fact_readings`` segments.
STREAM_SOURCE = "stream"

ENRICHED_READINGS = batched_table(
    "fact_enriched_readings",
    "Readings with the location and type that their sensor had when they arrived",
    "sensor_id STRING, reading_id STRING, timestamp STRING, value DOUBLE, unit STRING, "
    "location STRING, sensor_type STRING",
    BATCH_ID,
)
COMPLETE_READINGS = batched_table(
    "complete_readings",
    "Readings from messages that passed every check",
    READING_SCHEMA,
    BATCH_ID,
)
QUARANTINED_MESSAGES = batched_table(
    "quarantined_messages",
    "Messages that failed a check, with their original bytes",
    "msg_partition BIGINT, msg_offset BIGINT, msg_time TIMESTAMP_NTZ, "
    "reason STRING, payload BINARY",
    BATCH_ID,
    family=COMPLETE_READINGS.name,
)
UNIQUE_READINGS = batched_table(
    "unique_readings",
    "Readings, each once however often it was sent",
    READING_SCHEMA,
    BATCH_ID,
)
BACKFILLED_READINGS = batched_table(
    "backfilled_readings",
    "Readings from the file history, followed by those from the topic",
    f"{READING_SCHEMA}, source STRING",
    BATCH_ID,
)

_HISTORY_BATCH_ID = -1
_HISTORY_LOADED_PROPERTY = "frostline.history_loaded"


def _decode_readings(messages_df: DataFrame) -> DataFrame:
    return decode_messages(messages_df.select("value"))


def ingest_readings(
    feed: Feed,
    added_fields: Mapping[str, str] | None = None,
    after_batch: Callable[[int], object] | None = None,
) -> StreamingQuery:
    """Append one row per message to ``fact_readings``, even if late, duplicate or malformed.

    ``added_fields`` maps additional payload fields to their data types. The schema evolves in
    place, preserving existing rows and the checkpoint; older rows are null in the new columns.
    Later runs keep populating every column in the table. ``after_batch`` is called with the ID of
    each committed batch, at a point where it can safely modify the table.
    """
    database = feed.database
    table = SEGMENTED_READINGS

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(database, table, batch_id):
            commit_batch(
                database,
                batch_id,
                database.stage_segments(table, batch_df, STREAM_SOURCE),
            )
        if after_batch:
            after_batch(batch_id)

    if feed.full_refresh:
        database.drop(HOURLY_SUMMARY)
    checkpoint = feed.open_tables(table)
    if added_fields:
        columns = (
            f"{quote_name(name)} {data_type}"
            for name, data_type in added_fields.items()
        )
        database.add_columns(table, ", ".join(columns))
    fields = decode_fields(F.col("value"), read_stored_readings(database).schema)
    return feed.for_each_batch(
        feed.messages().select(expand_struct(fields)), checkpoint, write_batch
    )


def ingest_enriched(feed: Feed, sensors: Registry) -> StreamingQuery:
    """Append registered sensors' readings, with location and type, to the enriched table."""

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            # Filter the registry to this batch's sensors to limit data movement when it is large.
            sensor_ids_df = batch_df.select("sensor_id").distinct()
            sensors_df = join_lookup(
                feed.registry(sensors), sensor_ids_df, ["sensor_id"], "left_semi"
            )
            with reused(sensors_df):
                enriched_df = with_sensor_details(batch_df, sensors_df)
                append_batch(feed.database, ENRICHED_READINGS, batch_id, enriched_df)

    checkpoint = feed.open_tables(ENRICHED_READINGS)
    return feed.for_each_batch(
        _decode_readings(feed.messages()), checkpoint, enrich_batch
    )


def with_rejection_reason(messages_df: DataFrame) -> DataFrame:
    """Return messages with their raw ``payload``, the parsed reading fields, and a ``reason``
    column that names the first failed check, or is null for valid messages."""
    value_type = json_type(F.col("value"))
    numeric_value = F.when(value_type == "number", F.col("value").try_cast("double"))
    has_missing_field = value_type == "null"
    for name in ("reading_id", "sensor_id", "timestamp", "unit"):
        has_missing_field |= F.col(name).isNull()
    reason = (
        F.when(~F.col("is_object"), "unreadable")
        .when(has_missing_field, "missing_field")
        .when(~is_finite(numeric_value), "bad_value")
        .when(parse_instant(F.col("timestamp")).isNull(), "bad_timestamp")
    )
    return (
        messages_df.withColumnRenamed("value", "payload")
        .select("*", expand_struct(inspect_reading(F.col("payload"))))
        .withColumns({"reason": reason, "value": numeric_value})
    )


def ingest_with_quarantine(feed: Feed) -> StreamingQuery:
    """Append valid messages to ``complete_readings`` and invalid ones to a quarantine table."""
    is_valid = F.col("reason").isNull()

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(feed.database, COMPLETE_READINGS, batch_id):
            return
        with reused(with_batch_id(batch_df, batch_id)) as df:
            staged_valid = feed.database.stage_partitions(
                COMPLETE_READINGS, df.filter(is_valid)
            )
            staged_invalid = feed.database.stage_partitions(
                QUARANTINED_MESSAGES, df.filter(~is_valid)
            )
        commit_batch(feed.database, batch_id, staged_valid, staged_invalid)

    validated_df = with_rejection_reason(feed.messages()).withColumn(
        "payload", F.when(~is_valid, F.col("payload"))
    )
    checkpoint = feed.open_tables(COMPLETE_READINGS, QUARANTINED_MESSAGES)
    return feed.for_each_batch(validated_df, checkpoint, route_batch)


def ingest_without_redeliveries(feed: Feed) -> StreamingQuery:
    """Deduplicate readings that have an ID and append the first occurrence of each.

    Duplicates can arrive at any time, so the state store retains every reading indefinitely. A
    batch costs one state lookup per message regardless of table size. Unlike ``dropDuplicates``,
    an aggregation collapses bursts of duplicates before the shuffle. ``current_timestamp`` is
    constant within a batch, so a reading is new if and only if its min and max ``seen_at`` match.
    """
    deduplicated_df = (
        _decode_readings(feed.messages())
        .filter(is_filled(F.col("reading_id")))
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(*READING_COLUMNS)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(feed.database, UNIQUE_READINGS, batch_id, batch_df)

    checkpoint = feed.open_tables(UNIQUE_READINGS)
    return feed.for_each_batch(
        deduplicated_df, checkpoint, write_batch, "update", ROCKSDB_STATE_CONF
    )


def backfill_and_follow(feed: Feed, history: DataFrame) -> StreamingQuery:
    """Backfill ``history`` on the first run, then append messages whose reading ID is not in it.

    Historical IDs are loaded into the state store with the first batch. Later batches cost one
    state lookup per incoming ID and never rescan the history.
    """
    database = feed.database
    checkpoint = feed.open_tables(BACKFILLED_READINGS)
    if _HISTORY_LOADED_PROPERTY not in database.properties(BACKFILLED_READINGS):
        backfill_df = history.withColumn("source", F.lit("file"))
        append_batch(database, BACKFILLED_READINGS, _HISTORY_BATCH_ID, backfill_df)
        database.set_property(BACKFILLED_READINGS, _HISTORY_LOADED_PROPERTY, "true")

    history_path = (
        f"{database.location(BACKFILLED_READINGS)}/{BATCH_ID}={_HISTORY_BATCH_ID}"
    )
    make_folder(feed.spark, history_path)
    history_ids_df = feed.spark.readStream.schema("reading_id STRING").parquet(
        history_path
    )
    readings_df = _decode_readings(feed.messages())
    # In update mode, the aggregation emits only the IDs updated by the current batch.
    overlap_df = (
        history_ids_df.withColumn("in_history", F.lit(True))
        .union(readings_df.select("reading_id", F.lit(False)))
        .filter(is_filled(F.col("reading_id")))
        .groupBy("reading_id")
        .agg((F.bool_or("in_history") & ~F.bool_and("in_history")).alias("is_overlap"))
        .filter("is_overlap")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            duplicate_ids_df = batch_df.filter("is_overlap").select("reading_id")
            new_df = join_lookup(
                batch_df.filter("is_overlap IS NULL"),
                duplicate_ids_df,
                ["reading_id"],
                "left_anti",
            )
            new_df = new_df.withColumn("source", F.lit("topic"))
            append_batch(database, BACKFILLED_READINGS, batch_id, new_df)

    stream_df = readings_df.unionByName(overlap_df, allowMissingColumns=True)
    return feed.for_each_batch(
        stream_df, checkpoint, write_batch, "update", ROCKSDB_STATE_CONF
    )


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into ``fact_readings``, one row per message, and return the table."""
    return read_stored_readings(Replay(spark, data_dir).run(ingest_readings))


def stream_add_payload_fields(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Add battery and firmware columns to ``fact_readings`` after one run and return the table.

    The first run's messages have expired by then, so a full refresh would lose them.
    """
    replay = Replay(spark, data_dir, first_run)
    for run_no in replay.waves():
        ingest_readings(
            replay.feed,
            {"battery": "DOUBLE", "firmware": "STRING"} if run_no > 1 else {},
        )
        replay.expire()
    return read_stored_readings(replay.database)


def stream_enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the readings enriched with sensor location and type."""
    replay = Replay(spark, data_dir)
    database = replay.run(ingest_enriched, replay.exports.path("sensors"))
    return database.read(ENRICHED_READINGS).drop(BATCH_ID)


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the invalid messages with raw payload and rejection reason."""
    database = Replay(spark, data_dir).run(ingest_with_quarantine)
    return database.read(QUARANTINED_MESSAGES).drop(BATCH_ID)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the deduplicated readings."""
    database = Replay(spark, data_dir).run(ingest_without_redeliveries)
    return database.read(UNIQUE_READINGS).drop(BATCH_ID)


def stream_backfill_then_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the file export, replay the topic without the overlap, and return all readings."""
    replay = Replay(spark, data_dir)
    database = replay.run(backfill_and_follow, replay.exports.readings)
    return database.read(BACKFILLED_READINGS).drop(BATCH_ID)
