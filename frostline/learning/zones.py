"""Detect thermal zones: groups of sensors in a warehouse with correlated temperatures.

A large zone indicates redundant sensors, while a single-sensor zone has no redundancy.
"""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.learning.hourly import build_overlapping_series, with_block
from frostline.learning.kernels import find_tile_components
from frostline.operators.components import connected_components
from frostline.operators.joins import join_lookup
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize

MIN_CORRELATION = 0.9
MIN_SHARED_HOURS = 6
SENSORS_PER_BLOCK = 1_000


def find_zones(
    readings: DataFrame,
    sensors: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    min_hours: int = MIN_SHARED_HOURS,
    block_size: int = SENSORS_PER_BLOCK,
) -> DataFrame:
    """Return the zone id (its smallest sensor id) and zone size per named location and sensor.

    Two sensors share an edge if their hourly maxima are correlated over their shared hours.
    Zones are the connected components of this graph.

    Sensor pairs are never materialized as rows. Each location is split into blocks of sensors.
    A task correlates two blocks by matrix multiplication and returns one row per sensor with the
    smallest id in its local component. For single-block locations this is the final result. For
    larger ones, these rows form the edges of a sparse graph with the same components.
    """
    series = materialize(
        build_overlapping_series(readings, sensors, F.max("value")), "hourly-series"
    )
    block = F.col("block")
    paired_block = F.col("partner")

    def find_tile_roots(tile: pd.DataFrame) -> pd.DataFrame:
        return find_tile_components(tile, min_correlation, min_hours)

    tile_roots = materialize(
        with_block(series.drop("company"), block_size)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("row_block", F.least(block, paired_block))
        .withColumn("column_block", F.greatest(block, paired_block))
        .groupBy("location", "row_block", "column_block")
        .applyInPandas(
            find_tile_roots,
            "location STRING, sensor_id STRING, blocks BIGINT, root STRING",
        ),
        "tile-roots",
    )
    zone_members = tile_roots.where(F.col("blocks") == 1).drop("blocks")
    multi_block_roots = tile_roots.where(F.col("blocks") > 1)
    if not multi_block_roots.isEmpty():
        zone_members = materialize(
            zone_members.unionByName(_merge_tiles(multi_block_roots)), "zone-members"
        )

    zone_sizes = zone_members.groupBy("location", "root").agg(
        F.count("*").alias("zone_size")
    )
    return join_lookup(zone_members, zone_sizes, ["location", "root"]).select(
        "location", "sensor_id", F.col("root").alias("zone_id"), "zone_size"
    )


def _merge_tiles(tile_roots: DataFrame) -> DataFrame:
    edges = tile_roots.select("location", "sensor_id", "root").toDF(
        "location", "node", "neighbour"
    )
    roots = connected_components(edges, ["location"]).withColumnRenamed(
        "node", "sensor_id"
    )
    return (
        tile_roots.select("location", "sensor_id")
        .distinct()
        .join(roots, ["location", "sensor_id"], "left")
        .withColumn("root", F.coalesce("root", "sensor_id"))
    )


def thermal_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each warehouse's temperature sensors into zones with correlated readings."""
    exports = Exports(spark, data_dir)
    return find_zones(exports.readings, exports.sensors)
