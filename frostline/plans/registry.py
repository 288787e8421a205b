"""Change data capture (CDC) for the sensor registry: current state, SCD Type 2 history, and
point-in-time attribution of readings to locations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import (
    DAY,
    MICROS,
    epoch_micros,
    floor_to,
    micros_as_timestamp,
)
from frostline.model import SENSOR_COLUMNS, TEMPERATURE
from frostline.operators.joins import join_lookup
from frostline.operators.ordered import find_runs, join_as_of
from frostline.operators.selection import (
    select_sensor_locations,
    select_timestamped_readings,
)
from frostline.plans.star import DIM_SENSORS
from frostline.sources.database import Database, Table
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize

LATEST_CHANGES = Table(
    "latest_sensor_changes", "Each sensor's latest registry change, deletes included"
)
SENSOR_HISTORY = Table(
    "dim_sensor_history", "Where each sensor was, and as what type, from when to when"
)

_DAY_MICROS = DAY * MICROS


def _is_delete() -> Column:
    return F.col("change_type").eqNullSafe("delete")


def _get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per key by ``changed_at``, breaking ties by highest ``change_id``."""
    fields = ["changed_at", "change_id", "change_type", "location", "sensor_type"]
    latest_change = F.max(F.struct(*(name for name in fields if name not in keys)))
    return (
        changes.groupBy(*keys).agg(latest_change.alias("last")).select(*keys, "last.*")
    )


def get_effective_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate to one change per sensor and timestamp, with ``at`` in epoch microseconds."""
    return _get_latest_changes(changes, "sensor_id", "changed_at").select(
        "sensor_id",
        epoch_micros(F.col("changed_at")).alias("at"),
        _is_delete().alias("is_delete"),
        "location",
        "sensor_type",
    )


def apply_changes(database: Database, changes: DataFrame) -> None:
    """Merge a batch of change log upserts and deletes into the stored registry.

    A state table tracks each sensor's latest change, including tombstones. Batches can therefore
    arrive out of order or be replayed: a backdated change never overwrites a newer one or restores
    a deleted sensor. If the job fails between its two writes, reapply the batch to recover.
    """
    if database.exists(LATEST_CHANGES):
        changes = changes.unionByName(database.read(LATEST_CHANGES))
    database.replace(LATEST_CHANGES, _get_latest_changes(changes, "sensor_id"))

    latest_df = database.read(LATEST_CHANGES)
    unchanged_df = join_lookup(
        database.read(DIM_SENSORS),
        latest_df.select("sensor_id"),
        ["sensor_id"],
        "left_anti",
    )
    database.replace(
        DIM_SENSORS,
        unchanged_df.unionByName(
            latest_df.filter(~_is_delete()).select(*SENSOR_COLUMNS)
        ),
    )


def build_sensor_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a sensor's location and type.

    ``valid_to`` is exclusive, and null for the current version. A no-op change does not start a
    new version, but a reinsert after a delete does.
    """
    versions_df = find_runs(
        get_effective_changes(changes),
        keys=["sensor_id"],
        at="at",
        bucket=floor_to(F.col("at"), _DAY_MICROS),
        state=F.struct("is_delete", "location", "sensor_type"),
        keep=~F.col("state.is_delete"),
    )
    return versions_df.select(
        "sensor_id",
        micros_as_timestamp(F.col("first_at")).alias("valid_from"),
        micros_as_timestamp(F.col("next_at")).alias("valid_to"),
        "state.location",
        "state.sensor_type",
    )


def max_temperature_as_placed(
    readings: DataFrame, sensors: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the reading count and maximum temperature by sensor location as of each reading.

    Before a sensor's first change, its location comes from the registry export. Readings are
    dropped if their sensor was deleted or was not a temperature sensor at the time.
    """
    effective_changes = materialize(get_effective_changes(changes), "sensor-changes")
    day_bucket = floor_to(F.col("at"), _DAY_MICROS)
    changed_days_df = effective_changes.select(
        "sensor_id", day_bucket.alias("day")
    ).distinct()

    # On a day without a change, all of a sensor's readings match the same registry state, so
    # pre-aggregate them before the shuffle and look that state up once.
    timestamped_df = select_timestamped_readings(readings).select(
        "sensor_id", (F.col("second") * MICROS).alias("at"), "value"
    )
    flagged_df = join_lookup(
        timestamped_df.withColumn("day", day_bucket),
        changed_days_df.withColumn("changed", F.lit(True)),
        ["sensor_id", "day"],
        "left",
    )
    lookup_time = F.when(F.col("changed"), F.col("at")).otherwise(F.col("day"))
    preaggregated_df = flagged_df.groupBy("sensor_id", lookup_time.alias("at")).agg(
        F.count("*").alias("reading_count"), F.max("value").alias("max_temperature")
    )
    agg_exprs = (
        F.sum("reading_count").alias("reading_count"),
        F.max("max_temperature").alias("max_temperature"),
    )
    has_prior_change = F.col("latest").isNotNull()
    is_active_temperature_sensor = ~F.col("latest.is_delete") & (
        F.col("latest.sensor_type") == TEMPERATURE.sensor_type
    )
    sensor_location_stats_df = (
        join_as_of(
            preaggregated_df, effective_changes, ["sensor_id"], "at", bucket=day_bucket
        )
        .filter(~has_prior_change | is_active_temperature_sensor)
        .groupBy(
            "sensor_id",
            has_prior_change.alias("logged"),
            F.col("latest.location").alias("moved_to"),
        )
        .agg(*agg_exprs)
    )
    registry_df = select_sensor_locations(sensors).withColumns(
        {"logged": F.lit(False), "listed": F.lit(True)}
    )
    return (
        sensor_location_stats_df.join(registry_df, ["sensor_id", "logged"], "left")
        .filter(F.col("logged") | F.col("listed"))
        .groupBy(F.coalesce("moved_to", "location").alias("location"))
        .agg(*agg_exprs)
    )


def merge_sensor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry, merge the change log into it in two batches, and return the result."""
    exports = Exports(spark, data_dir)
    database = Database.scratch(spark)
    database.replace(DIM_SENSORS, exports.sensors)
    changes = exports.sensor_changes
    is_first_batch = F.col("change_id") <= F.lit(
        changes.agg(F.avg("change_id")).first()[0]
    )
    for batch_df in (changes.filter(is_first_batch), changes.filter(~is_first_batch)):
        apply_changes(database, batch_df)
    return database.read(DIM_SENSORS)


def sensor_placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change log as a history table with one row per sensor version, and return it."""
    database = Database.scratch(spark)
    database.replace(
        SENSOR_HISTORY, build_sensor_history(Exports(spark, data_dir).sensor_changes)
    )
    return database.read(SENSOR_HISTORY)


def max_temperature_by_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature per location, using sensor locations at measurement time."""
    exports = Exports(spark, data_dir)
    return max_temperature_as_placed(
        exports.readings, exports.sensors, exports.sensor_changes
    )
