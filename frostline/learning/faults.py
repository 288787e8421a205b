"""Detect faulty sensors with a model trained on technicians' inspection results."""

import logging
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.analytics.availability import get_registered_sensor_ids
from frostline.functions.draws import DEFAULT_SEED
from frostline.functions.instants import (
    DAY,
    HOUR,
    as_timestamp,
    floor_to,
    datetime_to_epoch_seconds,
)
from frostline.functions.values import is_finite
from frostline.learning.neighbours import compute_hourly_baselines
from frostline.model import (
    ERROR_CODES,
    HUMIDITY,
    REPORTING_INTERVAL_SECONDS,
    TEMPERATURE,
)
from frostline.operators.selection import (
    select_measurements,
    select_timestamped_readings,
)
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize

log = logging.getLogger(__name__)

_TRAINING_TASKS = 8

# Default train/test cutoff. Inspections at or after this time are held out.
TEST_FROM = datetime(2025, 4, 7)
TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

FEATURES = (
    "reading_count",
    "missing_share",
    "error_code_share",
    "repeat_share",
    "noise",
    "jump_share",
    "gap_share",
    "misfit",
    "drift",
)
# Steps above this fraction of the normal range are jumps, and are capped when computing noise.
_JUMP_THRESHOLD = 0.15


def get_latest_labels(inspections: DataFrame, test_from: datetime) -> DataFrame:
    """Return each sensor's latest non-null ``label``, with a train/test ``role`` set by date."""
    is_held_out = F.col("last.inspected_at") >= as_timestamp(
        F.lit(datetime_to_epoch_seconds(test_from))
    )
    return (
        inspections.dropna(subset=["sensor_id", "faulty"])
        .groupBy("sensor_id")
        .agg(F.max(F.struct("inspected_at", "inspection_id", "faulty")).alias("last"))
        .select(
            "sensor_id",
            F.when(is_held_out, TEST).otherwise(TRAIN).alias("role"),
            F.col("last.faulty").cast("double").alias("label"),
        )
    )


def _fraction_where(condition: Column) -> Column:
    return F.avg(condition.cast("double"))


def _normalize_by_range(difference: Column) -> Column:
    """Scale a difference by its unit's normal range so that both sensor types are comparable."""
    is_humidity = F.col("unit") == HUMIDITY.unit
    return difference / F.when(is_humidity, HUMIDITY.width).otherwise(TEMPERATURE.width)


def build_fault_features(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build features for each registered sensor with readings, covering common faults: missing
    values, error codes, stuck or noisy values, dropouts, and drift from neighbouring sensors.
    """
    is_error_code = F.col("value").isin(*ERROR_CODES)
    quality_stats = readings.groupBy("sensor_id").agg(
        F.count("*").alias("reading_count"),
        _fraction_where(~is_finite(F.col("value"))).alias("missing_share"),
        _fraction_where(is_error_code).alias("error_code_share"),
    )
    valid_readings = select_measurements(readings).filter(~is_error_code)
    # Round away floating-point differences from summation order, so training is reproducible.
    rounded_features = (
        F.round(F.nanvl(name, F.lit(0.0)), 6).alias(name) for name in FEATURES
    )
    return (
        quality_stats.join(get_registered_sensor_ids(sensors), "sensor_id")
        .join(_build_step_features(valid_readings), "sensor_id", "left")
        .join(_build_neighbour_features(valid_readings, sensors), "sensor_id", "left")
        .select("sensor_id", *rounded_features)
        .fillna(0.0)
    )


def _build_step_features(readings: DataFrame) -> DataFrame:
    """Build per-sensor features from the changes between consecutive reporting intervals."""
    value, step = F.col("value"), F.col("step")
    interval_start = floor_to(F.col("second"), REPORTING_INTERVAL_SECONDS)
    sensor_window = Window.partitionBy("sensor_id", "unit").orderBy("slot")
    return (
        select_timestamped_readings(readings)
        .groupBy("sensor_id", "unit", interval_start.alias("slot"))
        .agg(F.max(value).alias("value"))
        .withColumns(
            {
                "step": _normalize_by_range(
                    F.abs(value - F.lag(value).over(sensor_window))
                ),
                "pause": F.col("slot") - F.lag("slot").over(sensor_window),
            }
        )
        .filter(step.isNotNull())
        .groupBy("sensor_id")
        .agg(
            _fraction_where(step == 0).alias("repeat_share"),
            F.avg(F.least(step, F.lit(_JUMP_THRESHOLD))).alias("noise"),
            _fraction_where(step > _JUMP_THRESHOLD).alias("jump_share"),
            _fraction_where(F.col("pause") > HOUR).alias("gap_share"),
        )
    )


def _build_neighbour_features(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute each sensor's mean absolute residual and drift rate from its neighbour baseline."""
    residual = _normalize_by_range(F.col("level") - F.col("expected"))
    return (
        compute_hourly_baselines(readings, sensors)
        .groupBy("sensor_id")
        .agg(
            F.avg(F.abs(residual)).alias("misfit"),
            F.abs(F.regr_slope(residual, F.col("hour") / DAY)).alias("drift"),
        )
    )


def score_faults(
    readings: DataFrame,
    sensors: DataFrame,
    inspections: DataFrame,
    test_from: datetime,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``role``, ``label`` and a ``fault_score`` in [0, 1] for each registered sensor with
    readings, using a random forest trained only on labels from before ``test_from``."""
    dataset = materialize(
        build_fault_features(readings, sensors)
        .join(get_latest_labels(inspections, test_from), "sensor_id", "left")
        .fillna({"role": UNLABELLED}),
        "fault-features",
    ).withColumn("features", array_to_vector(F.array(*FEATURES)))

    training_set = dataset.filter(F.col("role") == TRAIN)
    num_examples, num_faulty = training_set.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_faulty in (0, num_examples):
        # With fewer than two classes, fall back to the Laplace-smoothed fault rate.
        scored = dataset.withColumn(
            "fault_score", F.lit((num_faulty + 1) / (num_examples + 2))
        )
    else:
        # Bootstrap sampling depends on row position, so make partitioning and order deterministic.
        sorted_training_set = training_set.repartition(
            _TRAINING_TASKS, "sensor_id"
        ).sortWithinPartitions("sensor_id")
        # With 0/1 labels, the regressor's prediction estimates the fault probability.
        forest = RandomForestRegressor(
            predictionCol="fault_score",
            numTrees=100,
            maxDepth=5,
            minInstancesPerNode=3,
            seed=seed,
        )
        scored = forest.fit(sorted_training_set).transform(dataset)
    return scored.select("sensor_id", "role", "label", "fault_score")


def compute_holdout_auc(scores: DataFrame) -> float | None:
    """Return the ROC AUC on the held-out labels, or None unless both classes are present."""
    test_set = scores.filter(F.col("role") == TEST)
    if test_set.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="fault_score", numBins=0
    ).evaluate(test_set)


def classify_faulty_sensors(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Compute fault scores for the fleet and log the ROC AUC on held-out inspections."""
    exports = Exports(spark, data_dir)
    scores = score_faults(
        exports.readings, exports.sensors, exports.inspections, test_from
    )
    log.info("Held-out area under the ROC curve: %s", compute_holdout_auc(scores))
    return scores.drop("label")
