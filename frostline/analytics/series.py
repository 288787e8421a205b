"""Per-sensor temperature time series.

All transforms operate on points (the maximum Celsius value per sensor and second) and sort only a
bounded time range of one sensor's points in a task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    as_day,
    as_timestamp,
    floor_to,
    midnights_between,
)
from frostline.functions.values import ABOVE, BELOW, NORMAL, range_state
from frostline.model import REPORTING_INTERVAL_SECONDS
from frostline.operators.ordered import (
    BUCKET_COLUMN,
    IS_ORIGINAL_COLUMN,
    preceding_frame,
    running_frame,
    with_carry_forward,
)
from frostline.operators.selection import deduplicate_per_second, select_temperatures
from frostline.sources.exports import Exports

HALF_LIFE_SECONDS = 30 * MINUTE
# Weights within a bucket span a factor of 2**48, well within the range of a double. After 45
# buckets even the largest double has decayed to zero, so limiting the lookback is lossless.
_HALF_LIVES_PER_BUCKET = 48
_LOOKBACK_BUCKETS = 45


def compute_rolling_statistics(
    readings: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Compute each point's count, mean and maximum over the trailing ``window_seconds``, plus
    ``delta``, the change since the previous point regardless of its age.

    A sliding frame would re-aggregate the whole window for every point. Instead, time is split
    into window-sized buckets, so each window is a prefix of its own bucket plus a suffix of the
    previous one. Each point emits an expiry row (``echo``) ``window_seconds`` later, when it leaves
    the window. A window is then the bucket's points so far plus its remaining expiry rows.
    """
    second, value = F.col("second"), F.col("value")
    series = deduplicate_per_second(select_temperatures(readings))
    bucket = floor_to(second, window_seconds)
    expiry_rows = series.select(
        "sensor_id", (second + window_seconds).alias("second"), value.alias("echo")
    )
    events = with_carry_forward(series, ["sensor_id"], bucket, rank=second).unionByName(
        expiry_rows.withColumns(
            {BUCKET_COLUMN: bucket, IS_ORIGINAL_COLUMN: F.lit(False)}
        ),
        allowMissingColumns=True,
    )

    bucket_window = Window.partitionBy("sensor_id", BUCKET_COLUMN)
    # A point sorts after an expiry row at the same second, whose value has just left its window.
    ascending_window = bucket_window.orderBy(second, IS_ORIGINAL_COLUMN)
    prefix_window = running_frame(ascending_window)
    suffix_window = running_frame(
        bucket_window.orderBy(second.desc(), F.desc(IS_ORIGINAL_COLUMN))
    )
    original_value = F.when(F.col(IS_ORIGINAL_COLUMN), value)
    count = F.count(original_value).over(prefix_window) + F.count("echo").over(
        suffix_window
    )
    total = F.sum(original_value).over(prefix_window) + F.coalesce(
        F.sum("echo").over(suffix_window), F.lit(0.0)
    )
    statistics = {
        "point_count": count,
        "rolling_mean": F.try_divide(total, count),
        "rolling_max": F.greatest(
            F.max(original_value).over(prefix_window), F.max("echo").over(suffix_window)
        ),
        "delta": value
        - F.last(value, ignorenulls=True).over(preceding_frame(ascending_window)),
    }
    return (
        events.withColumns(statistics)
        .filter(IS_ORIGINAL_COLUMN)
        .select(*_point_columns(), *statistics)
    )


def apply_exponential_smoothing(
    readings: DataFrame, half_life: int = HALF_LIFE_SECONDS
) -> DataFrame:
    """Return each point with ``smoothed``, an exponential moving average with the given half-life.

    The recurrence is linear, so it need not be evaluated sequentially. The smoothed value lags the
    temperature by the sum of all earlier changes, each decayed since the point before it. Within a
    bucket this is a running sum; the carryover from earlier buckets is added as one more term.
    """
    bucket_seconds = half_life * _HALF_LIVES_PER_BUCKET
    second, value = F.col("second"), F.col("value")

    def decay(seconds: Column) -> Column:
        return F.pow(0.5, seconds / half_life)

    bucket_window = Window.partitionBy("sensor_id", "bucket").orderBy(second)
    bucket_end = F.col("bucket") + bucket_seconds
    weighted_delta = (value - F.lag(value).over(bucket_window)) * decay(
        bucket_end - F.lag(second).over(bucket_window)
    )
    residual = F.sum("step").over(running_frame(bucket_window)) / decay(
        bucket_end - second
    )
    locally_smoothed = (
        deduplicate_per_second(select_temperatures(readings))
        # Keep the bucket non-nullable: a null check would give the two uses of this DataFrame
        # different plans, so it would be computed twice.
        .withColumn("bucket", F.coalesce(floor_to(second, bucket_seconds), F.lit(0)))
        .withColumn("step", weighted_delta)
        .withColumn("local", value - F.coalesce(residual, F.lit(0.0)))
    )

    def compute_carryover(
        state: Column, first_value: Column, at_second: Column
    ) -> Column:
        offset = state["smoothed"] - first_value
        return F.coalesce(offset * decay(at_second - state["second"]), F.lit(0.0))

    def update_state(state: Column, bucket: Column) -> Column:
        smoothed = bucket["local"] + compute_carryover(
            state, bucket["first_value"], bucket["second"]
        )
        return F.struct(bucket["second"].alias("second"), smoothed.alias("smoothed"))

    sensor_window = Window.partitionBy("sensor_id").orderBy("bucket")
    lookback_window = sensor_window.rowsBetween(-_LOOKBACK_BUCKETS, -1)
    history = F.collect_list(F.struct("second", "local", "first_value")).over(
        lookback_window
    )
    initial_state = F.lit(None).cast("STRUCT<second: BIGINT, smoothed: DOUBLE>")
    bucket_start_states = (
        locally_smoothed.groupBy("sensor_id", "bucket")
        .agg(
            F.max(second).alias("second"),
            F.max_by("local", second).alias("local"),
            F.min_by(value, second).alias("first_value"),
        )
        .withColumn("history", history)
        .select(
            "sensor_id",
            "bucket",
            "first_value",
            F.aggregate("history", initial_state, update_state).alias("state"),
        )
    )
    smoothed = F.col("local") + compute_carryover(
        F.col("state"), F.col("first_value"), second
    )
    return locally_smoothed.join(bucket_start_states, ["sensor_id", "bucket"]).select(
        *_point_columns(), smoothed.alias("smoothed")
    )


def resample(
    readings: DataFrame, interval: int = REPORTING_INTERVAL_SECONDS, max_gap: int = HOUR
) -> DataFrame:
    """Resample each sensor's temperature to ticks at multiples of ``interval``.

    Ticks between two points at most ``max_gap`` apart are linearly interpolated; longer gaps are
    not filled. Only the first and last point between two ticks affect the result, so points are
    pre-aggregated before the shuffle, leaving at most one row per sensor and interval.
    """
    slots = (
        select_temperatures(readings)
        .groupBy("sensor_id", floor_to(F.col("second"), interval).alias("slot"))
        .agg(
            F.max(F.struct((-F.col("second")).alias("earliness"), "value")).alias(
                "first"
            ),
            F.max(F.struct("second", "value")).alias("last"),
        )
        .withColumn(
            "first",
            F.struct((-F.col("first.earliness")).alias("second"), F.col("first.value")),
        )
        .withColumn(
            "before",
            F.lag("last").over(Window.partitionBy("sensor_id").orderBy("slot")),
        )
    )
    previous = F.col("before")
    first = F.col("first")
    tick = F.col("tick")
    gap = first["second"] - previous["second"]
    # Each slot emits the ticks since the previous point if that point is within max_gap.
    # Otherwise it emits only its own tick, provided a point falls exactly on it.
    earliest_tick = F.when(
        gap <= max_gap, floor_to(previous["second"], interval) + interval
    ).when(first["second"] == F.col("slot"), F.col("slot"))
    is_interpolated = tick != first["second"]
    interpolated_value = (
        previous["value"]
        + (first["value"] - previous["value"]) * (tick - previous["second"]) / gap
    )
    return slots.withColumn(
        "tick",
        F.explode(F.sequence(earliest_tick, "slot", F.lit(interval).cast("long"))),
    ).select(
        "sensor_id",
        as_timestamp(tick).alias("tick"),
        F.when(is_interpolated, interpolated_value)
        .otherwise(first["value"])
        .alias("temperature"),
        is_interpolated.alias("interpolated"),
    )


def compute_hold_durations(
    readings: DataFrame, max_hold: int = REPORTING_INTERVAL_SECONDS
) -> DataFrame:
    """Return points with ``held``, the seconds each covers in the UTC day starting at ``midnight``.

    A value is held until the sensor's next point, for at most ``max_hold`` seconds. A point that
    may extend past midnight is copied into the next day, so each day can be sorted independently.
    """
    second = F.col("second")
    midnight = F.col("midnight")
    day_starts = midnights_between(second, second + max_hold - 1)
    next_point_at = F.lead(second).over(
        Window.partitionBy("sensor_id", midnight).orderBy(second)
    )
    hold_duration = F.least(
        next_point_at, second + max_hold, midnight + DAY
    ) - F.greatest(second, midnight)
    return (
        deduplicate_per_second(select_temperatures(readings))
        .withColumn("midnight", F.explode(day_starts))
        .withColumn("held", hold_duration)
        .filter(F.col("held") > 0)
    )


def time_in_range(readings: DataFrame) -> DataFrame:
    """Compute the seconds spent below, within and above the normal range per sensor and UTC day."""

    def sum_seconds_in_state(state: str) -> Column:
        return F.sum(
            F.when(range_state(F.col("value")) == state, F.col("held")).otherwise(0)
        )

    return (
        compute_hold_durations(readings)
        .groupBy("sensor_id", "midnight")
        .agg(
            as_day(F.col("midnight")).alias("day"),
            sum_seconds_in_state(BELOW).alias("seconds_below"),
            sum_seconds_in_state(NORMAL).alias("seconds_within"),
            sum_seconds_in_state(ABOVE).alias("seconds_above"),
        )
        .drop("midnight")
    )


def _point_columns() -> list[Column]:
    return [
        F.col("sensor_id"),
        as_timestamp(F.col("second")).alias("measured_at"),
        F.col("value").alias("temperature"),
    ]


def rolling_hour_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each temperature point's trailing one-hour mean and maximum, and its latest change."""
    return compute_rolling_statistics(Exports(spark, data_dir).readings)


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each sensor's temperature with a 30-minute half-life to model goods' thermal lag."""
    return apply_exponential_smoothing(Exports(spark, data_dir).readings)


def resample_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature to a ten-minute grid, interpolating gaps up to an hour."""
    return resample(Exports(spark, data_dir).readings)


def daily_time_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each sensor was below, within and above the normal range on each day."""
    return time_in_range(Exports(spark, data_dir).readings)
