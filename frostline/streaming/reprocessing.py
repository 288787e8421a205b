"""Recovers quarantined readings that only have formatting errors, without rereading the topic."""

import logging
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import format_instant, parse_instant
from frostline.functions.payloads import payload_text, expand_struct
from frostline.functions.values import is_finite
from frostline.model import READING_COLUMNS
from frostline.sources.database import (
    Database,
    is_in_partitions,
    collect_partition_values,
)
from frostline.sources.scratch import materialize
from frostline.streaming.ingestion import (
    COMPLETE_READINGS,
    QUARANTINED_MESSAGES,
    ingest_with_quarantine,
)
from frostline.streaming.replay import Replay
from frostline.streaming.sinks import with_batch_id

log = logging.getLogger(__name__)

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_UNIX_SECONDS = r"\A[0-9]{10}\z"
# Spark parses a nested object and a JSON-encoded string identically, so match on the raw text.
_OBJECT_IN_ARRAY = r"\A\s*\[\s*\{"
_OBJECT_IN_OBJECT = r'\A\s*\{\s*"[^"]*"\s*:\s*\{'


def repair_messages(messages: DataFrame) -> DataFrame:
    """Parses ``payload`` into a ``recovered`` flag and reading columns (null if not recovered).

    Unwraps a single-object array, then an envelope whose only field is ``data``. Accepts field
    names in any case, quoted numeric values, and ten-digit Unix timestamps.
    """
    text = payload_text(F.col("payload"))
    fields = F.col("_fields")
    elements = F.from_json(text, "ARRAY<STRING>")
    is_singleton_array = text.rlike(_OBJECT_IN_ARRAY) & (F.size(elements) == 1)
    is_wrapped = F.col("_text").rlike(_OBJECT_IN_OBJECT) & (
        F.map_keys(fields) == F.lit(["data"])
    )

    def extract_field(name: str) -> Column:
        def matches_name(key: Column, _: Column) -> Column:
            return (
                F.translate(key, string.ascii_uppercase, string.ascii_lowercase) == name
            )

        return F.try_element_at(
            F.map_values(F.map_filter(fields, matches_name)), F.lit(-1)
        ).alias(name)

    value = F.col("value")
    timestamp = F.col("timestamp")
    iso_timestamp = F.when(
        timestamp.rlike(_UNIX_SECONDS), format_instant(timestamp.try_cast("long"))
    )
    is_valid = is_finite(value) & parse_instant(timestamp).isNotNull()
    for name in ("reading_id", "sensor_id", "unit"):
        is_valid &= F.col(name).isNotNull()
    return (
        messages.withColumn(
            "_text", F.when(is_singleton_array, F.get(elements, 0)).otherwise(text)
        )
        .withColumn("_fields", _parse_fields_as_strings(F.col("_text")))
        .withColumn(
            "_fields",
            F.when(is_wrapped, _parse_fields_as_strings(fields["data"])).otherwise(
                fields
            ),
        )
        .select(
            *messages.columns,
            expand_struct(F.struct(*map(extract_field, READING_COLUMNS))),
        )
        .withColumn(
            "value", F.when(value.rlike(_JSON_NUMBER), value.try_cast("double"))
        )
        .withColumn("timestamp", iso_timestamp.otherwise(timestamp))
        .withColumn("recovered", is_valid)
        .withColumns(
            {name: F.when(F.col("recovered"), F.col(name)) for name in READING_COLUMNS}
        )
    )


def _parse_fields_as_strings(text: Column) -> Column:
    """Parses a JSON object into a map of field names to string values."""
    return F.from_json(text, "MAP<STRING, STRING>")


def reprocess_quarantine(database: Database) -> DataFrame:
    """Moves repairable messages from the quarantine table to ``complete_readings``.

    Both tables are updated in one atomic commit while their stream is stopped, so each message is
    always in one of them. Recovered readings get a negative batch ID, which no stream will use.
    Returns the repair result for each quarantined message.
    """
    repair_results = materialize(
        repair_messages(database.read(QUARANTINED_MESSAGES)), "repaired-messages"
    )
    recovered = repair_results.filter("recovered")
    if affected_batches := collect_partition_values(recovered, QUARANTINED_MESSAGES):
        batch_id = min([0, *map(int, database.partitions(COMPLETE_READINGS))]) - 1
        affected_rows = repair_results.filter(
            is_in_partitions(QUARANTINED_MESSAGES, affected_batches)
        )
        database.commit(
            database.stage_partitions(
                COMPLETE_READINGS, with_batch_id(recovered, batch_id)
            ),
            database.stage_partitions(
                QUARANTINED_MESSAGES,
                affected_rows.filter("NOT recovered"),
                affected_batches,
            ),
        )
    log.info(
        "Recovered %d of %d quarantined messages",
        recovered.count(),
        repair_results.count(),
    )
    return repair_results.select(
        "msg_partition", "msg_offset", "recovered", *READING_COLUMNS
    )


def reprocess_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the topic through validation, expires it, and reprocesses quarantined messages."""
    replay = Replay(spark, data_dir)
    database = replay.run(ingest_with_quarantine)
    replay.expire()
    return reprocess_quarantine(database)
