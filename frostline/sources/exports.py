"""Readers for a data folder with one Parquet dataset per input table, named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from frostline import model
from frostline.sources.files import exists

# Marks a fully written dataset that is about to replace the previous version.
READY_SUFFIX = ".ready"


def resolve_export_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the staged dataset's path if an interrupted swap left it missing."""
    ready_path = path + READY_SUFFIX
    return ready_path if not exists(spark, path) and exists(spark, ready_path) else path


@dataclass(frozen=True)
class Exports:
    """The input tables in ``folder``. Each is read lazily, with its declared schema."""

    spark: SparkSession
    folder: str

    def place_for(self, table: str) -> str:
        """Return the path to write ``table`` to."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def path(self, table: str) -> str:
        """Return the path to read ``table`` from, allowing for an interrupted swap."""
        return resolve_export_path(self.spark, self.place_for(table))

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def sensors(self) -> DataFrame:
        """The sensor registry."""
        return self._read("sensors", model.SENSOR_SCHEMA)

    @property
    def readings(self) -> DataFrame:
        """The file export of readings."""
        return self._read("readings", model.READING_SCHEMA)

    @property
    def next_sensors(self) -> DataFrame:
        """A later export of the registry."""
        return self._read("sensors_next", model.SENSOR_SCHEMA)

    @property
    def next_readings(self) -> DataFrame:
        """A later export of readings, with new, late-arriving and corrected rows."""
        return self._read("readings_next", model.READING_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        """Messages captured from the readings topic."""
        return self._read("reading_messages", model.MESSAGE_SCHEMA)

    @property
    def sensor_changes(self) -> DataFrame:
        """The registry's change log."""
        return self._read("sensor_changes", model.SENSOR_CHANGE_SCHEMA)

    @property
    def inspections(self) -> DataFrame:
        """Sensor inspection results recorded by technicians."""
        return self._read("sensor_inspections", model.INSPECTION_SCHEMA)
