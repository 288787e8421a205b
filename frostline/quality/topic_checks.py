"""Topic health checks: schema drift, offset gaps, lateness and reconciliation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.instants import MICROS, epoch_micros, floor_to
from frostline.functions.payloads import json_type, payload_fields
from frostline.functions.values import is_filled
from frostline.model import READING_COLUMNS, REPORTING_INTERVAL_SECONDS
from frostline.operators.ordered import (
    BUCKET_COLUMN,
    IS_ORIGINAL_COLUMN,
    with_carry_forward,
    with_previous,
)
from frostline.operators.selection import decode_messages, select_timestamped_readings
from frostline.sources.exports import Exports

UNREADABLE = "unreadable"
# Bucket sizes that limit how much one task sorts: an offset range of a topic partition, or an
# arrival time range of a sensor's messages.
OFFSET_BUCKET_SIZE = 2**12
ARRIVAL_BUCKET_MICROS = 60 * MICROS


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times per top-level field and JSON type.

    ``in_schema`` is false for fields that ingestion drops. Payloads that are not a single JSON
    object are grouped into one row with a null field name and the type ``unreadable``.
    """
    fields = F.col("fields")
    return (
        messages.select("msg_time", payload_fields(F.col("value")).alias("fields"))
        .select(
            "msg_time",
            fields.isNull().alias("is_unreadable"),
            F.explode_outer(fields).alias("field_name", "field"),
        )
        .filter(F.col("is_unreadable") | F.col("field_name").isNotNull())
        .groupBy(
            "field_name",
            F.when(F.col("is_unreadable"), UNREADABLE)
            .otherwise(json_type(F.col("field")))
            .alias("json_type"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn(
            "in_schema", F.col("field_name").isin(*READING_COLUMNS).eqNullSafe(True)
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition."""
    offset = F.col("msg_offset")
    previous_offset = F.col("previous.msg_offset")
    return (
        with_previous(
            messages.select("msg_partition", "msg_offset", "msg_time"),
            keys=["msg_partition"],
            order=["msg_offset"],
            bucket=floor_to(offset, OFFSET_BUCKET_SIZE),
        )
        .filter(offset - previous_offset > 1)
        .select(
            "msg_partition",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing_count"),
            F.col("previous.msg_time").alias("before_time"),
            F.col("msg_time").alias("after_time"),
        )
    )


def compute_lateness_stats(
    messages: DataFrame, late_after_seconds: int = REPORTING_INTERVAL_SECONDS
) -> DataFrame:
    """Return each sensor's maximum arrival lag and its late, early and out-of-order message counts.

    A message is late if its lag exceeds ``late_after_seconds``, and early if it reached the topic
    before its event time. It is out of order if a newer reading arrived strictly before it.
    """
    arrivals = (
        select_timestamped_readings(decode_messages(messages))
        .groupBy(
            "sensor_id", epoch_micros(F.col("msg_time")).alias("arrived"), "second"
        )
        .agg(F.count("*").alias("copies"))
    )
    prior_arrivals_window = (
        Window.partitionBy("sensor_id", BUCKET_COLUMN)
        .orderBy("arrived")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    lag_seconds = (F.col("arrived") - F.col("second") * MICROS) / MICROS

    def count_where(condition):
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    bucket = floor_to(F.col("arrived"), ARRIVAL_BUCKET_MICROS)
    return (
        with_carry_forward(arrivals, ["sensor_id"], bucket, rank=F.col("second"))
        .withColumn("newest_before", F.max("second").over(prior_arrivals_window))
        .filter(IS_ORIGINAL_COLUMN)
        .groupBy("sensor_id")
        .agg(
            F.sum("copies").alias("message_count"),
            count_where(lag_seconds > late_after_seconds).alias("late_count"),
            count_where(lag_seconds < 0).alias("early_count"),
            F.max(lag_seconds).alias("max_lag_seconds"),
            count_where(F.col("second") < F.col("newest_before")).alias(
                "out_of_order_count"
            ),
        )
    )


def reconcile_readings(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each reading id's row counts in the file and the topic, and whether all rows match.

    An id's rows all match if and only if their min equals their max. This allows a single
    aggregation instead of a join, which would fan out on heavily duplicated ids.
    """
    content = F.struct("sensor_id", "timestamp", "value", "unit")
    file_readings = readings.select(
        "reading_id", content.alias("content"), F.lit(True).alias("filed")
    )
    topic_readings = decode_messages(messages).select(
        "reading_id", content, F.lit(False)
    )
    file_count = F.count_if("filed")
    topic_count = F.count_if(~F.col("filed"))
    status = (
        F.when(topic_count == 0, "file_only")
        .when(file_count == 0, "topic_only")
        .when(F.min("content") == F.max("content"), "same")
        .otherwise("differs")
    )
    return (
        file_readings.union(topic_readings)
        .filter(is_filled(F.col("reading_id")))
        .groupBy("reading_id")
        .agg(
            file_count.alias("file_rows"),
            topic_count.alias("topic_rows"),
            status.alias("status"),
        )
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the topic's payloads to detect schema drift."""
    return profile_payload_fields(Exports(spark, data_dir).messages)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's offset ranges that expired before they were consumed."""
    return offset_gaps(Exports(spark, data_dir).messages)


def reading_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor statistics on late and out-of-order messages in the topic."""
    return compute_lateness_stats(Exports(spark, data_dir).messages)


def reconcile_file_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file export against the topic by reading id."""
    exports = Exports(spark, data_dir)
    return reconcile_readings(exports.readings, exports.messages)
