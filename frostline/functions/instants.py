"""UTC time arithmetic that is independent of the session time zone.

Jobs compute with integer epoch seconds and convert them to ``TIMESTAMP_NTZ`` or ``DATE`` only
for output. Spark's built-in truncation and formatting use the session time zone, which would
shift day boundaries and times that fall into a daylight-saving gap.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000

DATETIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
UTC_TIMESTAMP_PATTERN = rf"\A{DATETIME_PATTERN}Z\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def datetime_to_epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to epoch seconds, treating naive values as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp())


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC, as stored in a ``TIMESTAMP_NTZ``."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def parse_zoned(text: Column) -> Column:
    """Parse a timestamp string with an explicit time zone to epoch seconds; null if invalid."""
    return F.unix_seconds(text.try_cast("timestamp"))


def parse_instant(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDThh:mm:ssZ`` string to epoch seconds; null if invalid."""
    return F.when(text.rlike(UTC_TIMESTAMP_PATTERN), parse_zoned(text))


def format_instant(epoch_seconds: Column) -> Column:
    """Format epoch seconds as ``YYYY-MM-DDThh:mm:ssZ``."""
    timestamp_str = as_timestamp(epoch_seconds).cast("string")
    return F.concat(F.replace(timestamp_str, F.lit(" "), F.lit("T")), F.lit("Z"))


def floor_to(instant: Column, interval: int) -> Column:
    """Round ``instant`` down to a multiple of ``interval``, including for pre-epoch values."""
    return instant - F.pmod(instant, F.lit(interval))


def midnights_between(start: Column, end: Column) -> Column:
    """Return an array with the first epoch second of each UTC day overlapping [start, end]."""
    return F.sequence(floor_to(start, DAY), floor_to(end, DAY), F.lit(DAY).cast("long"))


def as_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", epoch_seconds, _epoch())


def as_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch microseconds."""
    return ((timestamp - _epoch()).cast("decimal(18, 6)") * MICROS).cast("long")


def epoch_second(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch seconds; the inverse of :func:`as_timestamp`."""
    return (timestamp - _epoch()).cast("long")


def micros_as_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC timestamp; the inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def session_timestamp_to_utc(timestamp: Column) -> Column:
    """Convert a session-local ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return micros_as_timestamp(F.unix_micros(timestamp))
