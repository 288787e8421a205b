"""Sensor availability against the reporting schedule, and location-wide coverage gaps."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.instants import (
    DAY,
    MINUTE,
    as_timestamp,
    floor_to,
    datetime_to_epoch_seconds,
)
from frostline.model import MAX_SILENCE_SECONDS, TEMPERATURE
from frostline.operators.selection import (
    select_sensors_with_location,
    select_measurements,
    select_sensor_locations,
    select_timestamped_readings,
)
from frostline.schedule import Schedule
from frostline.sources.exports import Exports
from frostline.sources.scratch import get_shuffle_partitions

# Default week covered by the reports that read from a data directory.
REPORTING_WEEK = Schedule(start=datetime(2025, 3, 25))
REPORT_TIME = datetime(2025, 4, 1)
SILENCE_THRESHOLD_SECONDS = 30 * MINUTE


def get_registered_sensor_ids(sensors: DataFrame) -> DataFrame:
    """Return the distinct non-null sensor ids in the registry."""
    return sensors.select("sensor_id").dropna().distinct()


def compute_reporting_spans(readings: DataFrame, slot_seconds: int) -> DataFrame:
    """Compute ``first_at``, ``last_at`` and ``row_count`` per sensor and non-empty time slot.
    Gaps longer than ``slot_seconds`` cannot fit inside a slot, so aggregation preserves them.
    """
    return (
        select_timestamped_readings(readings)
        .groupBy("sensor_id", floor_to(F.col("second"), slot_seconds).alias("slot"))
        .agg(
            F.min("second").alias("first_at"),
            F.max("second").alias("last_at"),
            F.count("*").alias("row_count"),
        )
        .drop("slot")
    )


def prefilter_by_time_range(readings: DataFrame, start: int, end: int) -> DataFrame:
    """Return a superset of the validly timestamped readings from epoch second ``start`` to ``end``.

    Valid timestamps sort lexicographically, so a string range predicate can be pushed down to
    Parquet to skip the other weeks.
    """
    bounds = (
        datetime(1970, 1, 1) + timedelta(seconds=second) for second in (start, end)
    )
    return readings.filter(
        F.col("timestamp").between(*(f"{b.isoformat()}Z" for b in bounds))
    )


def find_reporting_gaps(
    readings: DataFrame, gap_threshold: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` seconds between a sensor's consecutive readings."""
    gap_start = F.lag("last_at").over(
        Window.partitionBy("sensor_id").orderBy("first_at")
    )
    return (
        compute_reporting_spans(readings, gap_threshold)
        .select(
            "sensor_id",
            as_timestamp(gap_start).alias("gap_start"),
            as_timestamp(F.col("first_at")).alias("gap_end"),
            (F.col("first_at") - gap_start).alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") > gap_threshold)
    )


def blind_spots(
    readings: DataFrame,
    sensors: DataFrame,
    period: Schedule,
    gap_threshold: int = MAX_SILENCE_SECONDS,
) -> DataFrame:
    """Find intervals in ``period`` longer than ``gap_threshold`` seconds in which no temperature
    sensor at a named location reported a temperature, leaving its goods unmonitored.

    The period boundaries act as sentinel readings. A location that came online late, stopped
    reporting or never reported therefore has a gap at the start, at the end, or throughout.
    """
    start = datetime_to_epoch_seconds(period.start)
    end = start + period.days * DAY
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    sensor_locations = select_sensor_locations(select_sensors_with_location(sensors))
    readings = prefilter_by_time_range(
        readings, start - gap_threshold, end + gap_threshold
    )
    reporting_spans = (
        compute_reporting_spans(
            select_measurements(readings, TEMPERATURE), gap_threshold
        )
        .filter((last_at >= start) & (first_at <= end))
        .join(sensor_locations, "sensor_id")
        .select("location", first_at, last_at)
    )
    boundaries = sensor_locations.select(
        "location", F.explode(F.lit([start, end])).alias("first_at")
    )
    gap_start = F.lag(last_at).over(Window.partitionBy("location").orderBy(first_at))
    return (
        reporting_spans.unionByName(boundaries.withColumn("last_at", first_at))
        .groupBy("location", floor_to(first_at, gap_threshold).alias("slot"))
        .agg(F.min(first_at).alias("first_at"), F.max(last_at).alias("last_at"))
        .select(
            "location",
            as_timestamp(gap_start).alias("blind_from"),
            as_timestamp(first_at).alias("blind_until"),
            (first_at - gap_start).alias("blind_seconds"),
        )
        .filter(F.col("blind_seconds") > gap_threshold)
    )


def last_seen(
    readings: DataFrame,
    sensors: DataFrame,
    report_time: datetime,
    silence_threshold: int = SILENCE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Return each registered sensor's latest reading before ``report_time``. A sensor is flagged
    ``silent`` if that reading is missing or more than ``silence_threshold`` seconds old.
    """
    cutoff = datetime_to_epoch_seconds(report_time)
    latest_readings = (
        select_timestamped_readings(readings)
        .filter(F.col("second") < cutoff)
        .groupBy("sensor_id")
        .agg(F.max(F.struct("second", "value")).alias("latest"))
    )
    second = F.col("latest.second")
    return (
        get_registered_sensor_ids(sensors)
        .join(latest_readings, "sensor_id", "left")
        .select(
            "sensor_id",
            as_timestamp(second).alias("last_seen"),
            F.col("latest.value").alias("last_value"),
            (second.isNull() | (cutoff - second > silence_threshold)).alias("silent"),
        )
    )


def schedule_grid(
    readings: DataFrame, sensors: DataFrame, schedule: Schedule
) -> DataFrame:
    """Return one row per registered sensor and tick, counting the readings up to the next tick.

    Only ticks with readings, plus each sensor's first tick, are shuffled. Each of those rows is
    then exploded into its own tick and the empty ticks that follow it.
    """
    registered_ids = get_registered_sensor_ids(sensors)
    tick, filled_tick = F.col("tick"), F.col("filled")
    start = datetime_to_epoch_seconds(schedule.start)
    reading_ticks = (
        select_timestamped_readings(
            prefilter_by_time_range(readings, start, start + schedule.days * DAY)
        )
        .select("sensor_id", schedule.tick_at(F.col("second")).alias("filled"))
        .filter(filled_tick.between(0, schedule.tick_count - 1))
        .withColumn("rows", F.lit(1))
    )
    first_ticks = registered_ids.withColumns({"filled": F.lit(0), "rows": F.lit(0)})
    next_filled_tick = F.lead(filled_tick, default=schedule.tick_count).over(
        Window.partitionBy("sensor_id").orderBy(filled_tick)
    )
    return (
        reading_ticks.unionByName(first_ticks)
        .groupBy("sensor_id", filled_tick)
        .agg(F.sum("rows").alias("rows"))
        # Repartition explicitly, or Spark would size tasks by the small pre-explode row count.
        .repartition(get_shuffle_partitions(readings.sparkSession), "sensor_id")
        .join(registered_ids, "sensor_id", "left_semi")
        .withColumn("next_filled", next_filled_tick)
        .withColumn(
            "tick", F.explode(F.sequence(filled_tick, F.col("next_filled") - 1))
        )
        .select(
            "sensor_id",
            schedule.timestamp_of(tick).alias("tick"),
            F.when(tick == filled_tick, F.col("rows"))
            .otherwise(0)
            .alias("reading_count"),
        )
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals in which a sensor missed its ten-minute schedule."""
    return find_reporting_gaps(Exports(spark, data_dir).readings)


def location_blind_spots(
    spark: SparkSession, data_dir: str, week: Schedule = REPORTING_WEEK
) -> DataFrame:
    """Report the intervals of the week in which a warehouse had no temperature readings."""
    exports = Exports(spark, data_dir)
    return blind_spots(exports.readings, exports.sensors, week)


def sensor_last_seen(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Report each registered sensor's latest reading and whether it has stopped reporting."""
    exports = Exports(spark, data_dir)
    return last_seen(exports.readings, exports.sensors, report_time)


def reading_schedule_grid(
    spark: SparkSession, data_dir: str, week: Schedule = REPORTING_WEEK
) -> DataFrame:
    """Report the reading count for every registered sensor and ten-minute tick of the week."""
    exports = Exports(spark, data_dir)
    return schedule_grid(exports.readings, exports.sensors, week)
