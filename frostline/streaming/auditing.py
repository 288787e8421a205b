"""A streaming job that keeps its maxima in Spark's state, and an audit of its saved progress.

The result tables say what a job has written, but only its checkpoint says what it will do next. The
audit reads position and state from there, and then holds the tables against them.
"""

import logging
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.instants import MICROS, epoch_micros
from frostline.operators.joins import DEFAULT_SALT_FACTOR, can_broadcast
from frostline.operators.selection import decode_messages, select_sensor_locations
from frostline.plans.retention import count_readings_by_tier
from frostline.sources.database import Table
from frostline.sources.reports import create_local_dataframe
from frostline.sources.scratch import materialize
from frostline.streaming.feed import Feed, Registry
from frostline.streaming.ingestion import ingest_readings
from frostline.streaming.progress import STREAM_RUNS, CheckpointProgress, recorded
from frostline.streaming.replay import FIRST_RUN_TIME, Replay

log = logging.getLogger(__name__)

RUNNING_MAXIMUM = Table(
    "running_max_temperature",
    "The greatest value that each location's temperature sensors have sent so far",
    "location STRING, max_temperature DOUBLE",
)

# A row of the state tallies one topic partition or, if that is null, one location.
_TOTALS_SCHEMA = "msg_partition BIGINT, location STRING, messages BIGINT, last_offset BIGINT, peak DOUBLE"
_AGGREGATION_OPERATOR = "stateStoreSave"


class Disagreement(NamedTuple):
    """A figure that differs between the saved progress and a stored table."""

    figure: str
    saved: int
    stored: int


class Audit(NamedTuple):
    """One row per topic partition, and everything in which the tables contradict the progress."""

    partitions: DataFrame
    disagreements: list[Disagreement]


def keep_running_maximum(feed: Feed, sensors: Registry) -> StreamingQuery:
    """Keeps ``running_max_temperature`` current, with the maxima in Spark's state store.

    The state also counts each partition's messages, which the topic forgets when they expire.
    """

    def store(batch: DataFrame, _batch_id: int) -> None:
        feed.database.replace(RUNNING_MAXIMUM, _max_temperature_by_location(batch))

    def key(partition: Column, location: Column) -> Column:
        return F.struct(partition, location).cast(
            "STRUCT<msg_partition: BIGINT, location: STRING>"
        )

    places = select_sensor_locations(feed.registry(sensors)).groupBy("sensor_id")
    places = places.agg(
        F.collect_list(key(F.lit(None), F.col("location"))).alias("keys")
    )
    keys = F.array_append(
        F.coalesce("keys", F.array()), key(F.col("msg_partition"), F.lit(None))
    )
    with feed.static(places) as stored_places:
        tallies = (
            _join_locations(decode_messages(feed.messages()), stored_places)
            .select(F.inline(keys), "msg_offset", "value")
            .groupBy("msg_partition", "location")
            .agg(F.count("*"), F.max("msg_offset"), F.max("value").alias("peak"))
        )
        return feed.for_each_batch(
            tallies, feed.open_tables(RUNNING_MAXIMUM), store, "complete"
        )


def _join_locations(readings: DataFrame, places: DataFrame) -> DataFrame:
    """A stream's busy sensors cannot be measured ahead, so a shuffle spreads every sensor."""
    if can_broadcast(places):
        return readings.join(F.broadcast(places), "sensor_id", "left")
    laned = readings.withColumn(
        "lane", F.pmod(F.hash("msg_offset"), F.lit(DEFAULT_SALT_FACTOR))
    )
    lanes = places.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(DEFAULT_SALT_FACTOR - 1)))
    )
    return laned.join(lanes, ["sensor_id", "lane"], "left")


def _max_temperature_by_location(tallies: DataFrame) -> DataFrame:
    locations = tallies.filter(F.col("msg_partition").isNull())
    return locations.select("location", F.col("peak").alias("max_temperature"))


def run_audited_job(feed: Feed, sensors: Registry) -> StreamingQuery:
    """Ingests the new messages, raises the running maxima, and records both runs in a table."""
    if feed.every:
        raise ValueError(
            "a run is recorded when it ends, so this job cannot keep running"
        )
    with recorded(feed.database, ingest_readings.__name__):
        ingest_readings(feed)
    with recorded(feed.database, keep_running_maximum.__name__):
        return keep_running_maximum(feed, sensors)


def audit_progress(feed: Feed) -> Audit:
    """Tells how far :func:`run_audited_job` has got, without consuming or changing anything.

    Each partition has its ``consumed_count``, ``pending_count`` and ``last_offset``, and as its
    ``lag_seconds`` the time from its earliest waiting message to the topic's latest. The whole
    state's ``tracked_locations`` and ``state_bytes`` are on every row. Disagreements are logged
    too; a merge of corrections that adds or removes readings counts as one.
    """
    saved = CheckpointProgress(feed.spark, feed.checkpoint_of(RUNNING_MAXIMUM))
    tallies = create_local_dataframe(feed.spark, _TOTALS_SCHEMA)
    if saved.last_batch is not None:
        state = saved.state(_AGGREGATION_OPERATOR).select(
            "key.*", F.inline(F.array("value"))
        )
        tallies = materialize(state.toDF(*tallies.columns), "saved-state")
    waiting = saved.unread(feed.topic).groupBy("msg_partition")
    waiting = waiting.agg(
        F.count("*").alias("pending"), F.min("msg_time").alias("waits_since")
    )
    latest = feed.topic.read(feed.spark).agg(F.max("msg_time")).scalar()
    lag = (epoch_micros(latest) - epoch_micros(F.col("waits_since"))) / MICROS
    partitions = (
        tallies.filter(F.col("msg_partition").isNotNull())
        .join(waiting, "msg_partition", "full")
        .select(
            "msg_partition",
            F.coalesce("messages", F.lit(0)).alias("consumed_count"),
            F.coalesce("pending", F.lit(0)).alias("pending_count"),
            "last_offset",
            F.coalesce(lag, F.lit(0.0)).alias("lag_seconds"),
            F.lit(_max_temperature_by_location(tallies).count())
            .cast("long")
            .alias("tracked_locations"),
            F.lit(saved.state_bytes()).cast("long").alias("state_bytes"),
        )
    )
    return Audit(
        materialize(partitions, "progress-audit"), _find_discrepancies(feed, tallies)
    )


def _find_discrepancies(feed: Feed, tallies: DataFrame) -> list[Disagreement]:
    def stored(table: Table) -> DataFrame:
        exists = feed.database.exists(table)
        return (
            feed.database.read(table)
            if exists
            else create_local_dataframe(feed.spark, table.columns)
        )

    def total(rows: DataFrame, column: str) -> int:
        return rows.agg(F.sum(column)).first()[0] or 0

    consumed = total(tallies.filter(F.col("msg_partition").isNotNull()), "messages")
    runs = stored(STREAM_RUNS).filter(F.col("query") == keep_running_maximum.__name__)
    maxima = _max_temperature_by_location(tallies)
    stored_maxima = stored(RUNNING_MAXIMUM)
    locations = maxima.count()
    last_run = runs.filter("batches > 0").orderBy(F.desc("started_at")).limit(1)
    figures = [
        Disagreement(
            "readings", consumed, sum(count_readings_by_tier(feed.database).values())
        ),
        Disagreement("recorded input rows", consumed, total(runs, "input_rows")),
        Disagreement(
            "recorded state rows", tallies.count(), total(last_run, "state_rows")
        ),
        Disagreement("locations", locations, stored_maxima.count()),
        Disagreement(
            "equal maxima", locations, maxima.intersect(stored_maxima).count()
        ),
    ]
    found = [figure for figure in figures if figure.saved != figure.stored]
    for figure in found:
        log.warning("%s: %d by the saved progress, but %d in the tables", *figure)
    return found


def stream_progress_audit(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Audits a streaming job while the later messages wait, and once it has consumed them."""
    replay = Replay(spark, data_dir, first_run)
    waves, audits = replay.waves(), []
    next(waves)
    for run_no in (1, 2):
        run_audited_job(replay.feed, replay.exports.path("sensors"))
        next(waves, None)
        partitions = audit_progress(replay.feed).partitions
        audits.append(partitions.select(F.lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.unionByName, audits)
