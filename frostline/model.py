"""The data model: table schemas and the two quantities that sensors measure."""

from dataclasses import dataclass

SENSOR_SCHEMA = "sensor_id STRING, location STRING, sensor_type STRING"
READING_SCHEMA = (
    "reading_id STRING, sensor_id STRING, timestamp STRING, value DOUBLE, unit STRING"
)
MESSAGE_SCHEMA = (
    "msg_partition BIGINT, msg_offset BIGINT, msg_time TIMESTAMP_NTZ, value BINARY"
)
SENSOR_CHANGE_SCHEMA = (
    "change_id BIGINT, changed_at TIMESTAMP_NTZ, change_type STRING, "
    "sensor_id STRING, location STRING, sensor_type STRING"
)
INSPECTION_SCHEMA = (
    "inspection_id BIGINT, sensor_id STRING, inspected_at TIMESTAMP_NTZ, faulty BOOLEAN"
)

SENSOR_COLUMNS = ("sensor_id", "location", "sensor_type")
READING_COLUMNS = ("reading_id", "sensor_id", "timestamp", "value", "unit")

REPORTING_INTERVAL_SECONDS = 600
# Allow a grace period of half an interval before a report counts as missed.
MAX_SILENCE_SECONDS = 900

# Sentinel values that common probes report when disconnected, reset or saturated.
ERROR_CODES = (-127.0, 85.0, 327.67)
# Temperatures outside these bounds are implausible for a warehouse.
PLAUSIBLE_CELSIUS = (-100.0, 100.0)


@dataclass(frozen=True)
class MeasurementSpec:
    """The unit and inclusive normal range for a sensor type."""

    sensor_type: str
    unit: str
    low: float
    high: float

    @property
    def width(self) -> float:
        """The width of the normal range."""
        return self.high - self.low


TEMPERATURE = MeasurementSpec("temperature", "°C", -5.0, 10.0)
HUMIDITY = MeasurementSpec("humidity", "%RH", 30.0, 70.0)
QUANTITIES = (TEMPERATURE, HUMIDITY)
