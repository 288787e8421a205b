"""The fixed-interval schedule on which sensors are expected to report."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.instants import DAY, datetime_to_epoch_seconds
from frostline.model import REPORTING_INTERVAL_SECONDS


@dataclass(frozen=True)
class Schedule:
    """Zero-indexed reporting ticks spanning ``days`` days from ``start`` (UTC), end exclusive."""

    start: datetime = datetime(2024, 1, 15)
    days: int = 7
    interval_seconds: int = REPORTING_INTERVAL_SECONDS

    def __post_init__(self) -> None:
        if self.interval_seconds <= 0 or self.tick_count <= 0:
            raise ValueError(
                "a schedule needs a positive interval and at least one tick"
            )

    @property
    def tick_count(self) -> int:
        """The number of ticks in the schedule."""
        return self.days * DAY // self.interval_seconds

    def tick_at(self, epoch_seconds: Column) -> Column:
        """Return the index of the last tick at or before ``epoch_seconds``."""
        return F.floor(
            (epoch_seconds - datetime_to_epoch_seconds(self.start))
            / self.interval_seconds
        )

    def timestamp_of(self, tick: Column) -> Column:
        """Return a tick's timestamp as a ``YYYY-MM-DDThh:mm:ssZ`` string.

        All sensors share the same ticks, so the timestamps are precomputed and looked up by index.
        """
        start_seconds = datetime_to_epoch_seconds(self.start)
        tick_seconds = (
            start_seconds + i * self.interval_seconds for i in range(self.tick_count)
        )
        datetimes = (
            datetime.fromtimestamp(seconds, timezone.utc) for seconds in tick_seconds
        )
        timestamps = " ".join(f"{dt:%Y-%m-%dT%H:%M:%SZ}" for dt in datetimes)
        return F.get(F.split(F.lit(timestamps), " "), tick.cast("int"))
