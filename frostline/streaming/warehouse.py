"""The main streaming job, which computes the maximum temperature per location from the topic.

Both versions append every new message to ``fact_readings`` and stop when caught up. The DataFrame
version then recomputes the maxima over the full history, so a relocated sensor's past readings are
attributed to its new location. The SQL version is incremental, which is far cheaper, but keeps a
maximum attributed to the location where it was measured until the next full refresh.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from frostline.plans.batch import dataset_from_export
from frostline.plans.star import (
    DIM_SENSORS,
    FACT_READINGS,
    WAREHOUSE_TEMPERATURE,
    rebuild_temperatures,
    refresh_in_order,
)
from frostline.sources.database import Database
from frostline.sources.topics import Topic
from frostline.sql_files import read_sql
from frostline.streaming.feed import Feed
from frostline.streaming.ingestion import STREAM_SOURCE, ingest_readings
from frostline.streaming.replay import Replay


def run_stream_job(
    topic: Topic,
    sensors_path: str,
    database: Database,
    progress_dir: str,
    refresh: Collection[str] | None = None,
    full_refresh: bool = False,
) -> None:
    """Overwrites the sensor registry, appends new messages, and recomputes the maxima.

    With ``refresh``, only the named tables are refreshed. ``full_refresh`` rebuilds the readings
    from the messages the topic still retains, so history beyond its retention period is lost.
    """
    feed = Feed(topic, database, progress_dir, full_refresh=full_refresh)

    def load_sensors() -> None:
        database.replace(DIM_SENSORS, database.spark.read.parquet(sensors_path))

    steps = {
        DIM_SENSORS: load_sensors,
        FACT_READINGS: partial(ingest_readings, feed),
        WAREHOUSE_TEMPERATURE: partial(rebuild_temperatures, database),
    }
    refresh_in_order(database.spark, steps, refresh)


def run_stream_sql_job(
    topic: Topic,
    sensors_path: str,
    database: Database,
    progress_dir: str,
    refresh: Collection[str] | None = None,
    full_refresh: bool = False,
) -> None:
    """Like :func:`run_stream_job`, but defines the registry and the running maxima in SQL."""
    feed = Feed(topic, database, progress_dir, full_refresh=full_refresh)
    steps = {
        DIM_SENSORS: partial(
            dataset_from_export(DIM_SENSORS, sensors_path).store, database
        ),
        FACT_READINGS: partial(ingest_readings, feed),
        WAREHOUSE_TEMPERATURE: partial(track_running_maxima, feed),
    }
    refresh_in_order(database.spark, steps, refresh)


def track_running_maxima(feed: Feed) -> StreamingQuery:
    """Updates the stored maxima with the rows streamed into ``fact_readings`` since the last run.

    Files holding older rows rewritten by table maintenance are not read.
    """
    maxima_sql = read_sql("streaming", "definitions/running_temperature.sql")

    def update_maxima(batch: DataFrame, _batch_id: int) -> None:
        # The batch is only visible to SQL in its own SparkSession.
        database = Database(batch.sparkSession, feed.database.name)
        maxima = database.spark.sql(
            maxima_sql,
            new_readings=batch,
            sensors=database.read(DIM_SENSORS),
            stored_maxima=database.read(WAREHOUSE_TEMPERATURE),
        )
        database.replace(WAREHOUSE_TEMPERATURE, maxima)

    checkpoint = feed.open_tables(WAREHOUSE_TEMPERATURE, upstream=[FACT_READINGS])
    source_glob = f"{feed.database.location(FACT_READINGS)}/slot={STREAM_SOURCE}-*"
    reader = feed.spark.readStream.schema("sensor_id STRING, value DOUBLE")
    new_readings = reader.parquet(source_glob, recursiveFileLookup=True)
    return feed.for_each_batch(new_readings, checkpoint, update_maxima)


def stream_warehouse_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the topic through the streaming job; returns the maximum temperature per location."""
    replay = Replay(spark, data_dir)
    sensors_path = replay.exports.path("sensors")
    for _ in replay.waves():
        run_stream_job(replay.topic, sensors_path, replay.database, replay.progress_dir)
    return replay.database.read(WAREHOUSE_TEMPERATURE)


def stream_warehouse_temperature_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the topic through the SQL streaming job; returns the final running maxima."""
    replay = Replay(spark, data_dir)
    sensors_path = replay.exports.path("sensors")
    for _ in replay.waves():
        run_stream_sql_job(
            replay.topic, sensors_path, replay.database, replay.progress_dir
        )
    return replay.database.read(WAREHOUSE_TEMPERATURE)
