"""Column profiling and outlier detection for exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.model import READING_COLUMNS
from frostline.operators.joins import join_lookup
from frostline.operators.quantiles import histogram_median, value_histogram
from frostline.operators.selection import select_measurements
from frostline.sources.exports import Exports
from frostline.sources.reports import create_local_dataframe
from frostline.sources.scratch import materialize

# Iglewicz and Hoaglin's modified z-score: the scale factor for normal data and the usual threshold.
MAD_TO_Z = 0.6745
OUTLIER_THRESHOLD = 3.5


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, top value frequency and,
    for strings, maximum length. All columns share one scan and one shuffle."""

    def build_column_struct(name: str, dtype: str) -> Column:
        text = df[name] if dtype == "string" else F.lit(None).cast("string")
        if dtype in ("float", "double"):
            # Adding zero normalizes -0.0 to 0.0.
            value_str = (df[name] + 0.0).cast("string")
        else:
            value_str = df[name].cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            value_str.alias("spelling"),
            F.length(text).cast("long").alias("length"),
        )

    frequencies = (
        df.select(
            F.inline(
                F.array(
                    *(build_column_struct(name, dtype) for name, dtype in df.dtypes)
                )
            )
        )
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("copies"), F.max("length").alias("length"))
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    placeholder_rows = create_local_dataframe(
        df.sparkSession,
        "column_name STRING, copies BIGINT",
        [(name, 0) for name in df.columns],
    )
    is_null = F.col("spelling").isNull()
    frequency = F.col("copies")
    return (
        frequencies.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(is_null, frequency)).alias("null_count"),
            F.count("spelling").alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(frequency)).alias("top_count"),
            F.max("length").alias("max_length"),
        )
    )


def find_outliers(
    readings: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return readings whose absolute modified z-score, per sensor and unit, exceeds ``threshold``.

    The score uses the median absolute deviation (``mad``), which is robust to the spikes and error
    codes being detected. Groups with a ``mad`` of 0 cannot be scored and yield no outliers.
    """
    keys = ["sensor_id", "unit"]
    measurements = select_measurements(readings).filter(F.col("unit").isNotNull())
    histogram = value_histogram(measurements, keys, "value")
    medians = materialize(
        histogram_median(histogram, keys, "value").drop("value_count"), "medians"
    )

    deviation = F.col("value") - F.col("median")
    abs_deviations = join_lookup(histogram, medians, keys).withColumn(
        "distance", F.abs(deviation)
    )
    abs_deviations = value_histogram(abs_deviations, keys, "distance", F.col("copies"))
    mad_by_group = histogram_median(abs_deviations, keys, "distance", "mad").filter(
        F.col("mad") > 0
    )
    baselines = materialize(
        medians.join(mad_by_group.drop("value_count"), keys), "baselines"
    )
    return (
        join_lookup(measurements, baselines, keys)
        .withColumn("score", MAD_TO_Z * deviation / F.col("mad"))
        .filter(F.abs("score") > threshold)
        .select(*READING_COLUMNS, "median", "mad", "score")
    )


def profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null count, distinct count, top value frequency and maximum length."""
    return profile_table(Exports(spark, data_dir).readings)


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers for their sensor, such as spikes and error codes."""
    return find_outliers(Exports(spark, data_dir).readings)
