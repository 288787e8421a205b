"""Writers for the landing folders and topics that the batch and streaming jobs read."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from frostline.functions.payloads import (
    decode_reading,
    encode_reading,
    payload_text,
    expand_struct,
)
from frostline.sources.exports import READY_SUFFIX, Exports, resolve_export_path
from frostline.sources.files import exists, contains_data, rename
from frostline.sources.reports import create_local_dataframe
from frostline.sources.scratch import new_scratch_path
from frostline.sources.topics import FileTopic, Topic

log = logging.getLogger(__name__)


def _write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Write ``rows`` and return the row count, computed in the same pass."""
    observation = Observation()
    write_fn(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def land(rows: DataFrame, path: str) -> int:
    """Replace the Parquet dataset at ``path`` with ``rows`` and return the row count.

    Data is written once to a staging path next to the target, then renamed into place. After a
    crash at any point, :class:`Exports` reads the complete old or new dataset, provided that folder
    renames are atomic. The old dataset is kept at a backup path, which is logged.
    """
    spark = rows.sparkSession
    path = str(path).rstrip("/")
    _promote_staged_dataset(spark, path)
    staging_path = f"{path}.draft-{uuid.uuid4().hex}"
    row_count = _write_and_count(rows, lambda df: df.write.parquet(staging_path))
    rename(spark, staging_path, path + READY_SUFFIX)
    _promote_staged_dataset(spark, path)
    log.info("Landed %d rows at %s", row_count, path)
    return row_count


def _promote_staged_dataset(spark: SparkSession, path: str) -> None:
    """Move the fully staged dataset, if any, to ``path``, backing up the existing one."""
    if not exists(spark, path + READY_SUFFIX):
        return
    if exists(spark, path):
        backup_path = f"{path}.replaced-{uuid.uuid4().hex}"
        rename(spark, path, backup_path)
        log.info("Released the earlier delivery, which is now at %s", backup_path)
    rename(spark, path + READY_SUFFIX, path)


def write_if_absent(rows: DataFrame, path: str) -> bool:
    """Write ``rows`` unless a dataset exists at ``path``, and return whether it was written.

    Spark's ``ignore`` mode would also skip the write for an empty folder or a failed write's files.
    """
    if contains_data(
        rows.sparkSession, resolve_export_path(rows.sparkSession, str(path))
    ):
        log.info("Kept the dataset at %s", path)
        return False
    row_count = _write_and_count(rows, lambda df: df.write.mode("append").parquet(path))
    log.info("Landed %d rows at %s", row_count, path)
    return True


def deliver(sensors: DataFrame, readings: DataFrame, target: Exports) -> dict[str, int]:
    """Replace both inputs of the batch job and return the row count per dataset."""
    return {
        "sensors": land(sensors, target.place_for("sensors")),
        "readings": land(readings, target.place_for("readings")),
    }


def publish(readings: DataFrame, topic: Topic) -> int:
    """Publish one keyless JSON message per reading to ``topic`` and return the message count."""
    message_count = _write_and_count(
        readings.select(encode_reading().alias("value")), topic.send
    )
    log.info("Published %d messages to %s", message_count, topic)
    return message_count


def land_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the initial exports and then the later ones in the same scratch folder.

    Return one row per delivery and dataset, with the number of rows written and read back.
    """
    source = Exports(spark, data_dir)
    target = Exports(spark, new_scratch_path(spark, "landing"))
    deliveries = [
        (source.sensors, source.readings),
        (source.next_sensors, source.next_readings),
    ]
    report = []
    for delivery_no, (sensors, readings) in enumerate(deliveries, start=1):
        row_counts = deliver(sensors, readings, target)
        report.append(
            (delivery_no, "sensors", row_counts["sensors"], target.sensors.count())
        )
        report.append(
            (delivery_no, "readings", row_counts["readings"], target.readings.count())
        )
    return create_local_dataframe(
        spark,
        "delivery_no INT, dataset STRING, rows_written BIGINT, rows_stored BIGINT",
        report,
    )


def land_sensors_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each registry export in turn to one scratch path if absent; return the stored rows."""
    source = Exports(spark, data_dir)
    target = Exports(spark, new_scratch_path(spark, "landing"))
    for sensors in (source.sensors, source.next_sensors):
        write_if_absent(sensors, target.place_for("sensors"))
    return target.sensors


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings to a new topic and read back the decoded fields and payload text."""
    topic = FileTopic(new_scratch_path(spark, "topic"))
    publish(Exports(spark, data_dir).readings, topic)
    return (
        topic.read(spark)
        .withColumnRenamed("value", "payload")
        .select(
            expand_struct(decode_reading(F.col("payload"))),
            payload_text(F.col("payload")).alias("payload"),
        )
    )
