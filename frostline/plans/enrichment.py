"""Enrich readings with their sensor's location and type."""

from pyspark.sql import DataFrame, SparkSession

from frostline.operators.joins import join_lookup
from frostline.sources.exports import Exports

ENRICHED_VIEW = "enriched_readings"


def with_sensor_details(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Inner-join batch or streaming ``readings`` to the sensor registry on ``sensor_id``.

    Readings from unregistered sensors are dropped, and duplicate registry rows duplicate readings.
    """
    return join_lookup(readings, sensors, ["sensor_id"])


def create_enriched_view(
    readings: DataFrame, sensors: DataFrame, view_name: str = ENRICHED_VIEW
) -> DataFrame:
    """Register the enriched readings as a temporary view and return it. No data is persisted."""
    with_sensor_details(readings, sensors).createOrReplaceTempView(view_name)
    return readings.sparkSession.table(view_name)


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the readings with location and type as the temporary view ``enriched_readings``."""
    exports = Exports(spark, data_dir)
    return create_enriched_view(exports.readings, exports.sensors)
