"""Interval join of over-temperature messages with humidity messages by location and arrival time.

High temperature with high humidity suggests an open door; with low humidity, a failing cooler.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.instants import HOUR, MICROS, MINUTE, epoch_micros, floor_to
from frostline.model import HUMIDITY, QUANTITIES, TEMPERATURE
from frostline.operators.joins import join_lookup, join_salted
from frostline.operators.selection import (
    decode_messages,
    select_sensors_with_location,
    select_measurements,
    select_typed_sensor_locations,
)
from frostline.sources.database import is_in_partitions, collect_partition_values
from frostline.streaming.feed import BATCH_ID, Feed, Registry
from frostline.streaming.replay import Replay
from frostline.streaming.sinks import (
    append_batch,
    batched_table,
    commit_batch,
    is_batch_committed,
    reused,
    with_batch_id,
)

PAIRING_SECONDS = 10 * MINUTE
PAIRS_PER_TASK = 1_000_000

WARM_HUMIDITY_PAIRS = batched_table(
    "warm_humidity_pairs",
    "Too-warm messages with the humidity messages of their location that arrived around them",
    "location STRING, warm_partition BIGINT, warm_offset BIGINT, temperature DOUBLE, "
    "humidity_partition BIGINT, humidity_offset BIGINT, humidity DOUBLE",
    BATCH_ID,
)
PAIRING_CANDIDATES = batched_table(
    "pairing_candidates",
    "Too-warm and humidity messages by location, with their arrival in microseconds",
    "location STRING, unit STRING, arrived BIGINT, msg_partition BIGINT, msg_offset BIGINT, "
    "value DOUBLE, hour BIGINT",
    "hour",
)


def pair_warm_with_humidity(
    feed: Feed, sensors: Registry, within_seconds: int = PAIRING_SECONDS
) -> StreamingQuery:
    """Append pairs of over-temperature and humidity messages from the same location whose broker
    timestamps are at most ``within_seconds`` apart.

    Each pair is emitted by the batch that contains its second message. Join candidates are stored
    in a table partitioned by hour, and each batch reads and rewrites only the relevant partitions.
    Unlike a stream-stream join, this needs no watermark, so a lagging topic partition loses no
    pairs.
    """
    database = feed.database
    table = PAIRING_CANDIDATES
    within_micros = within_seconds * MICROS

    def floor_to_hour(micros: Column) -> Column:
        return floor_to(micros, HOUR * MICROS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(database, table, batch_id):
            return
        locations_df = select_typed_sensor_locations(
            select_sensors_with_location(feed.registry(sensors))
        ).drop("sensor_type")
        enriched_df = join_lookup(batch_df, locations_df, ["sensor_id", "unit"]).drop(
            "sensor_id"
        )
        arrived = F.col("arrived")
        with reused(
            with_batch_id(
                enriched_df.withColumn("hour", floor_to_hour(arrived)), batch_id
            )
        ) as new_df:
            start, end = new_df.agg(
                F.min(arrived) - within_micros, F.max(arrived) + within_micros
            ).first()
            if start is None:
                return
            existing_df = database.read(table)
            in_range_df = existing_df.filter(
                F.col("hour").between(floor_to_hour(F.lit(start)), end)
                & arrived.between(start, end)
            )
            # Earlier batches already joined the existing candidates with each other.
            pairs_df = _join_warm_with_humidity(
                new_df, new_df.unionByName(in_range_df), within_micros
            ).unionByName(_join_warm_with_humidity(in_range_df, new_df, within_micros))
            append_batch(database, WARM_HUMIDITY_PAIRS, batch_id, pairs_df)
            affected_df = existing_df.filter(
                is_in_partitions(table, collect_partition_values(new_df, table))
            )
            staged_change = database.stage_partitions(
                table, affected_df.unionByName(new_df)
            )
            commit_batch(database, batch_id, staged_change)

    candidates_df = (
        select_measurements(decode_messages(feed.messages()), *QUANTITIES)
        .filter((F.col("unit") == HUMIDITY.unit) | (F.col("value") > TEMPERATURE.high))
        .withColumn("arrived", epoch_micros(F.col("msg_time")))
        .select("sensor_id", "unit", "arrived", "msg_partition", "msg_offset", "value")
    )
    checkpoint = feed.open_tables(WARM_HUMIDITY_PAIRS, PAIRING_CANDIDATES)
    return feed.for_each_batch(candidates_df, checkpoint, process_batch)


def _join_warm_with_humidity(
    warm_df: DataFrame, humidity_df: DataFrame, within_micros: int
) -> DataFrame:
    """Interval-join over-temperature messages with humidity messages. Only the same and adjacent
    time buckets are compared, and skewed buckets are salted across multiple tasks."""

    def select_join_side(
        df: DataFrame, unit: str, prefix: str, value_alias: str
    ) -> DataFrame:
        return df.filter(F.col("unit") == unit).select(
            "location",
            floor_to(F.col("arrived"), within_micros).alias("slot"),
            F.col("arrived").alias(f"{prefix}_arrived"),
            F.col("msg_partition").alias(f"{prefix}_partition"),
            F.col("msg_offset").alias(f"{prefix}_offset"),
            F.col("value").alias(value_alias),
        )

    join_keys = ["location", "slot"]
    slot = F.col("slot")
    humidity_df = select_join_side(humidity_df, HUMIDITY.unit, "humidity", "humidity")
    warm_df = select_join_side(
        warm_df, TEMPERATURE.unit, "warm", "temperature"
    ).withColumn(
        "slot", F.explode(F.array(slot - within_micros, slot, slot + within_micros))
    )
    pair_count = F.count("temperature") * F.count("humidity")
    task_counts_df = (
        warm_df.unionByName(humidity_df, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg((pair_count / PAIRS_PER_TASK).alias("tasks"))
    )
    salt_hash = F.xxhash64("warm_partition", "warm_offset")
    return join_salted(
        warm_df, humidity_df, join_keys, "inner", task_counts_df, salt_hash
    ).filter(F.abs(F.col("warm_arrived") - F.col("humidity_arrived")) <= within_micros)


def stream_warm_readings_with_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the matched over-temperature and humidity message pairs."""
    replay = Replay(spark, data_dir)
    database = replay.run(pair_warm_with_humidity, replay.exports.path("sensors"))
    return database.read(WARM_HUMIDITY_PAIRS).drop(BATCH_ID)
