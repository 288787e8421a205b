"""Temperature excursions that could not be confirmed because of a neighbouring sensor's outage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.analytics.availability import find_reporting_gaps
from frostline.analytics.episodes import find_excursions
from frostline.functions.instants import as_timestamp, epoch_second
from frostline.model import MAX_SILENCE_SECONDS, REPORTING_INTERVAL_SECONDS
from frostline.operators.intervals import Span, join_overlapping
from frostline.operators.joins import join_lookup
from frostline.operators.selection import (
    select_sensors_with_location,
    select_sensor_locations,
)
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize

_EXCURSION = Span("excursion_start", "excursion_end")
_OUTAGE = Span("outage_start", "outage_end")


def unconfirmed_excursions(
    readings: DataFrame, sensors: DataFrame, gap_threshold: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Join excursions to overlapping outages of other temperature sensors at the same named location.
    Return one row per location and pair, with both intervals unclipped and ``overlap_seconds``.

    An outage is a gap of over ``gap_threshold`` seconds between two readings of any value or unit.
    An excursion lasts until the sensor's next point, or one reporting interval if none follows.
    """
    sensor_locations = materialize(
        select_sensor_locations(select_sensors_with_location(sensors)), "placements"
    )

    def build_location_spans(
        episodes: DataFrame, span: Span, start: Column, end: Column
    ) -> DataFrame:
        spans = episodes.select(
            "sensor_id", start.alias(span.start), end.alias(span.end)
        )
        return join_lookup(
            materialize(spans, "episodes"), sensor_locations, ["sensor_id"]
        )

    def to_epoch(column: str) -> Column:
        return epoch_second(F.col(column))

    excursion_end = F.coalesce(
        to_epoch("ended_at"), to_epoch("last_at") + REPORTING_INTERVAL_SECONDS
    )
    excursions = build_location_spans(
        find_excursions(readings), _EXCURSION, to_epoch("started_at"), excursion_end
    )
    outages = build_location_spans(
        find_reporting_gaps(readings, gap_threshold),
        _OUTAGE,
        to_epoch("gap_start"),
        to_epoch("gap_end"),
    )
    overlaps = join_overlapping(
        excursions,
        outages.withColumnRenamed("sensor_id", "neighbour_id"),
        ["location"],
        _EXCURSION,
        _OUTAGE,
        width=gap_threshold,
    )
    return overlaps.filter(F.col("sensor_id") != F.col("neighbour_id")).select(
        "location",
        "sensor_id",
        *(as_timestamp(F.col(bound)).alias(bound) for bound in _EXCURSION),
        "neighbour_id",
        *(as_timestamp(F.col(bound)).alias(bound) for bound in _OUTAGE),
        _EXCURSION.shared_with(_OUTAGE).alias("overlap_seconds"),
    )


def excursions_during_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each excursion overlapped an outage of another sensor in its warehouse."""
    exports = Exports(spark, data_dir)
    return unconfirmed_excursions(exports.readings, exports.sensors)
