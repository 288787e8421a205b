"""Climate statistics per location.

A reading counts once for every distinct location where its sensor is registered with a type that
matches the reading's unit. Where the statistic allows, readings are pre-aggregated per sensor
before joining to the registry, so a high-volume sensor does not skew the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.climate import degradation_rate, dew_point, kinetic_temperature
from frostline.functions.instants import MINUTE, as_day, as_timestamp, midnights_between
from frostline.model import (
    HUMIDITY,
    PLAUSIBLE_CELSIUS,
    QUANTITIES,
    TEMPERATURE,
    MeasurementSpec,
)
from frostline.operators.joins import join_lookup
from frostline.operators.ordered import running_frame
from frostline.operators.quantiles import exact_median
from frostline.operators.selection import (
    select_sensors_with_location,
    select_measurements,
    select_sensor_locations,
    select_temperatures,
    select_timestamped_readings,
    select_typed_sensor_locations,
    with_hour,
)
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize

HUMIDITY_MAX_AGE_SECONDS = 30 * MINUTE


def climate_statistics(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean, exact median and stddev per location and sensor type."""
    enriched_readings = join_lookup(
        select_measurements(readings, *QUANTITIES),
        select_typed_sensor_locations(sensors),
        ["sensor_id", "unit"],
    )
    # Wrap the join key in a struct so that null locations still match.
    group_key = F.struct("location", "sensor_type").alias("group")
    summary_stats = (
        enriched_readings.groupBy("location", "sensor_type")
        .agg(
            F.count_distinct("sensor_id").alias("sensor_count"),
            F.count("*").alias("reading_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
        )
        .withColumn("group", group_key)
    )
    medians = exact_median(
        enriched_readings.select(group_key, "value"), ["group"], "value", "median_value"
    )
    return summary_stats.join(medians, "group").select(
        "location",
        "sensor_type",
        "sensor_count",
        "reading_count",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        "stddev_value",
    )


def temperature_rollup(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute temperature statistics per location and UTC day, with subtotals and a grand total.

    ``level`` is the aggregation level: ``location_day``, ``location``, ``day`` or ``all``. It
    distinguishes total rows from rows for sensors with a null location.
    """
    per_sensor = (
        select_temperatures(readings)
        .groupBy("sensor_id", as_day(F.col("second")).alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("value").alias("total"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    levels = F.lit(["location_day", "location", "day", "all"])
    level = F.get(levels, F.grouping_id().cast("int"))
    statistics = {
        "reading_count": F.sum("readings"),
        "min_temperature": F.min("least"),
        "mean_temperature": F.sum("total") / F.sum("readings"),
        "max_temperature": F.max("greatest"),
    }
    return (
        per_sensor.join(select_sensor_locations(sensors), "sensor_id")
        .cube("location", "day")
        .agg(
            level.alias("level"),
            *(expr.alias(name) for name, expr in statistics.items())
        )
        .select("level", "location", "day", *statistics)
    )


def warmest_sensors(
    readings: DataFrame, sensors: DataFrame, top_n: int = 3
) -> DataFrame:
    """Find each location's ``top_n`` sensors by peak temperature, and when each first peaked."""
    peaks = (
        select_temperatures(readings)
        .groupBy("sensor_id")
        .agg(
            F.max(F.struct("value", (-F.col("second")).alias("earliness"))).alias(
                "peak"
            )
        )
        .select(
            "sensor_id",
            F.col("peak.value").alias("peak_temperature"),
            as_timestamp(-F.col("peak.earliness")).alias("peak_at"),
        )
    )
    # Spark applies the rank limit per task before the shuffle, so large locations cause no skew.
    rank_window = Window.partitionBy("location").orderBy(
        F.desc("peak_temperature"), "sensor_id"
    )
    return (
        peaks.join(select_sensor_locations(sensors), "sensor_id")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select("location", "rank_no", "sensor_id", "peak_temperature", "peak_at")
    )


def daily_kinetic_temperature(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the mean kinetic temperature (MKT) and arithmetic mean per location and UTC day.

    MKT is the constant temperature that would degrade the goods as much as the day's actual
    temperatures did. It weights high temperatures more heavily, so it is never below the mean.
    Implausible values are excluded because a single outlier would dominate the result.
    """
    per_sensor = (
        select_temperatures(readings)
        .filter(F.col("value").between(*PLAUSIBLE_CELSIUS))
        .groupBy("sensor_id", as_day(F.col("second")).alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("value").alias("total"),
            F.sum(degradation_rate(F.col("value"))).alias("ageing"),
        )
    )
    reading_count = F.sum("readings")
    return (
        per_sensor.join(select_sensor_locations(sensors), "sensor_id")
        .groupBy("location", "day")
        .agg(
            reading_count.alias("reading_count"),
            (F.sum("total") / reading_count).alias("mean_temperature"),
            kinetic_temperature(F.sum("ageing") / reading_count).alias(
                "kinetic_temperature"
            ),
        )
    )


def hourly_climate(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute mean temperature, mean humidity and dew point per named location and UTC hour.

    Condensation forms on goods that are colder than the dew point.
    """
    per_sensor = (
        with_hour(
            select_timestamped_readings(select_measurements(readings, *QUANTITIES))
        )
        .groupBy("sensor_id", "unit", "hour")
        .agg(F.count("*").alias("readings"), F.sum("value").alias("total"))
    )

    def compute_mean(spec: MeasurementSpec) -> Column:
        matches_unit = F.col("unit") == spec.unit
        return F.sum(F.when(matches_unit, F.col("total"))) / F.sum(
            F.when(matches_unit, F.col("readings"))
        )

    return (
        per_sensor.join(
            select_typed_sensor_locations(select_sensors_with_location(sensors)),
            ["sensor_id", "unit"],
        )
        .groupBy("location", as_timestamp(F.col("hour")).alias("hour_start"))
        .agg(
            compute_mean(TEMPERATURE).alias("mean_temperature"),
            compute_mean(HUMIDITY).alias("mean_humidity"),
        )
        .withColumn(
            "dew_point", dew_point(F.col("mean_temperature"), F.col("mean_humidity"))
        )
    )


def with_latest_humidity(
    readings: DataFrame, sensors: DataFrame, max_age: int = HUMIDITY_MAX_AGE_SECONDS
) -> DataFrame:
    """As-of join each temperature reading to its location's latest humidity within ``max_age``.

    Timestamp ties resolve to the highest humidity. The lookup runs once per location and second,
    however many readings share that key, and is joined back to the readings. Sorting is
    partitioned by day; a humidity that is still valid at midnight is copied into the next day.
    """
    enriched_readings = join_lookup(
        select_timestamped_readings(select_measurements(readings, *QUANTITIES)),
        select_typed_sensor_locations(select_sensors_with_location(sensors)).drop(
            "sensor_type"
        ),
        ["sensor_id", "unit"],
    )
    second = F.col("second")
    midnight = F.col("midnight")
    humidity = F.col("humidity")
    is_temperature = F.col("unit") == TEMPERATURE.unit
    running_window = running_frame(
        Window.partitionBy("location", midnight).orderBy(second)
    )
    valid_until = F.when(humidity.isNull(), second).otherwise(second + max_age)
    humidity_lookup = (
        enriched_readings.groupBy("location", second)
        .agg(
            F.max(F.when(~is_temperature, F.col("value"))).alias("humidity"),
            F.bool_or(is_temperature).alias("is_needed"),
        )
        .withColumn("midnight", F.explode(midnights_between(second, valid_until)))
        .withColumns(
            {
                "humidity_at": F.max(F.when(humidity.isNotNull(), second)).over(
                    running_window
                ),
                "humidity": F.last(humidity, ignorenulls=True).over(running_window),
            }
        )
        .filter(F.col("is_needed") & (second >= midnight))
        .filter(second - F.col("humidity_at") <= max_age)
    )
    humidity_lookup = materialize(
        humidity_lookup.select("location", second, "humidity_at", humidity), "humidity"
    )
    temperature_readings = enriched_readings.filter(is_temperature)
    return join_lookup(
        temperature_readings, humidity_lookup, ["location", "second"], "left"
    ).select(
        "location",
        "reading_id",
        "sensor_id",
        as_timestamp(second).alias("measured_at"),
        F.col("value").alias("temperature"),
        as_timestamp(F.col("humidity_at")).alias("humidity_at"),
        "humidity",
    )


def location_climate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature and humidity statistics per location, excluding mismatched units."""
    exports = Exports(spark, data_dir)
    return climate_statistics(exports.readings, exports.sensors)


def daily_temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature statistics per location and day, with location, day and grand totals."""
    exports = Exports(spark, data_dir)
    return temperature_rollup(exports.readings, exports.sensors)


def warmest_sensors_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's top three sensors by peak temperature, and when they peaked."""
    exports = Exports(spark, data_dir)
    return warmest_sensors(exports.readings, exports.sensors)


def mean_kinetic_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily thermal stress on each location's goods as mean kinetic temperature."""
    exports = Exports(spark, data_dir)
    return daily_kinetic_temperature(exports.readings, exports.sensors)


def hourly_climate_and_dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse's hourly temperature, humidity and dew point."""
    exports = Exports(spark, data_dir)
    return hourly_climate(exports.readings, exports.sensors)


def humidity_at_temperature_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every temperature reading with the latest humidity measured in the same warehouse."""
    exports = Exports(spark, data_dir)
    return with_latest_humidity(exports.readings, exports.sensors)
