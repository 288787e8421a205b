"""Cluster sensors by temperature level and spread (e.g. frozen, chilled, unstable)."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.draws import DEFAULT_SEED
from frostline.model import TEMPERATURE
from frostline.operators.quantiles import exact_quantiles
from frostline.operators.selection import select_measurements
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize

CLUSTER_COUNT = 4
MIN_READINGS = 12

_GROUPS_PER_CLUSTER = 16
_NUM_RESTARTS = 50
_MAX_STEPS = 1_000
# Stop iterating once at most this fraction of sensors would be reassigned to another cluster.
_CONVERGENCE_FRACTION = 0.005

Point = tuple[float, float]


def compute_behaviour_features(
    readings: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Compute each sensor's median temperature (``level``) and its 12.5th to 87.5th percentile
    range (``spread``). Both are robust to occasional error codes."""
    quantiles = {"low": 0.125, "level": 0.5, "high": 0.875}
    return (
        exact_quantiles(
            select_measurements(readings, TEMPERATURE),
            ["sensor_id"],
            "value",
            quantiles,
        )
        .filter(F.col("value_count") >= min_readings)
        .select("sensor_id", "level", (F.col("high") - F.col("low")).alias("spread"))
    )


def with_cluster(
    points: DataFrame, num_clusters: int = CLUSTER_COUNT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a k-means ``cluster`` based on ``level`` and ``spread``, numbered by ascending level.

    With outliers, a single k-means run often converges to a poor local optimum. To avoid this,
    one run reduces the sensors to a few dozen weighted micro-clusters, many cheap restarts find
    the best centres for those, and Lloyd's algorithm refines the centres over all sensors.
    """
    if points.isEmpty():
        return points.withColumn("cluster", F.lit(0))
    features = points.withColumn(
        "features", array_to_vector(F.array("level", "spread"))
    )
    model = KMeans(
        k=num_clusters * _GROUPS_PER_CLUSTER, maxIter=1, initSteps=4, seed=seed
    ).fit(features)
    micro_clusters = (
        model.transform(features)
        .groupBy("prediction")
        .agg(F.avg("level"), F.avg("spread"), F.count("*"))
        .drop("prediction")
    )
    summary = np.array(sorted(micro_clusters.collect()))
    centres = _find_best_centres(
        summary[:, :2], summary[:, 2], num_clusters, np.random.default_rng(seed)
    )
    return points.withColumn(
        "cluster", _nearest_centre_index(_refine_centres(points, centres, num_clusters))
    )


def _find_best_centres(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[Point]:
    """Run weighted k-means++ with multiple restarts and return the lowest-cost centres."""

    def squared_distances(centres: list) -> np.ndarray:
        return ((points[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> list:
        centres, sampling_weights = [], weights
        while len(centres) < num_clusters and sampling_weights.sum() > 0:
            centres.append(
                rng.choice(points, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(centres).argmin(axis=1)
        ):
            masks = (labels == label for label in np.unique(labels))
            centres = [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in masks
            ]
        return centres

    best_centres = min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    )
    return [(float(level), float(spread)) for level, spread in best_centres]


def _distances_to_centres(centres: list[Point]) -> Column:
    level, spread = F.col("level"), F.col("spread")
    return F.array(*(F.hypot(level - x, spread - y) for x, y in centres))


def _nearest_centre_index(centres: list[Point]) -> Column:
    distances = _distances_to_centres(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _refine_centres(
    points: DataFrame, centres: list[Point], num_clusters: int
) -> list[Point]:
    """Run Lloyd's algorithm to convergence and return the centres ordered by cluster mean."""
    for _ in range(_MAX_STEPS):
        min_distance = F.array_min(_distances_to_centres(centres))
        clusters = (
            points.groupBy(_nearest_centre_index(centres).alias("number"))
            .agg(
                F.struct(F.avg("level"), F.avg("spread")).alias("mean"),
                F.count("*").alias("size"),
                F.count_distinct("level", "spread").alias("variety"),
                F.max(F.struct(min_distance, "level", "spread")).alias("outermost"),
            )
            .orderBy("mean")
            .collect()
        )
        means = [tuple(cluster.mean) for cluster in clusters]
        split_candidates = [
            cluster.outermost for cluster in clusters if cluster.variety > 1
        ]
        if len(clusters) < num_clusters and split_candidates:
            centres = [*means, tuple(max(split_candidates))[1:]]
            continue
        centres = [centres[cluster.number] for cluster in clusters]
        num_reassigned = points.filter(
            _nearest_centre_index(centres) != _nearest_centre_index(means)
        ).count()
        if num_reassigned <= _CONVERGENCE_FRACTION * sum(
            cluster.size for cluster in clusters
        ):
            return centres
        centres = means
    raise RuntimeError(f"the clusters did not settle within {_MAX_STEPS} steps")


def cluster_sensor_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature sensor's level, spread and behaviour cluster (one of four)."""
    return with_cluster(
        materialize(
            compute_behaviour_features(Exports(spark, data_dir).readings), "behaviour"
        )
    )
