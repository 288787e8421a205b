"""Page's two-sided cumulative sum (CUSUM) test (1954) on a stream, using Spark's state store."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module's classes by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE_SCHEMA = (
    "segments ARRAY<STRUCT<"
    "key: STRING, last_second: BIGINT, size: BIGINT, total: DOUBLE, up: DOUBLE, down: DOUBLE>>"
)
_SHIFT_SCHEMA = (
    "second BIGINT, direction STRING, value DOUBLE, baseline DOUBLE, evidence DOUBLE"
)


class Segment(NamedTuple):
    """The CUSUM state of a series since its last level shift."""

    last_second: int
    size: int
    total: float
    up: float = 0.0
    down: float = 0.0


class Shift(NamedTuple):
    """A point at which a sustained shift from the series' ``baseline`` was detected."""

    second: int
    direction: str
    value: float
    baseline: float
    evidence: float


@dataclass(frozen=True)
class Cusum:
    """Two-sided CUSUM detector for level shifts.

    Accumulates upward and downward deviations from the segment's running mean in excess of
    ``slack``. A sum above ``threshold`` signals a shift and starts a new segment. A gap longer than
    ``max_pause`` seconds also starts a new segment, but signals no shift.
    """

    slack: float = 0.5
    # The tolerance stops floating-point error from pushing a sum of exactly 5 over the threshold.
    threshold: float = 5.000000001
    max_pause: int = 3_600

    def advance(
        self, segment: Segment | None, second: int, value: float
    ) -> tuple[Segment, Shift | None]:
        """Process one point and return the updated segment and the detected shift, if any."""
        new_segment = Segment(second, 1, value)
        if segment is None or second - segment.last_second > self.max_pause:
            return new_segment, None
        baseline = segment.total / segment.size
        up = max(0.0, segment.up + value - baseline - self.slack)
        down = max(0.0, segment.down + baseline - value - self.slack)
        if (statistic := max(up, down)) > self.threshold:
            return new_segment, Shift(
                second, "up" if up > down else "down", value, baseline, statistic
            )
        return Segment(second, segment.size + 1, segment.total + value, up, down), None

    def detect(self, points: DataFrame, key_col: str, num_groups: int) -> DataFrame:
        """Detect shifts per string ``key_col`` in a stream of ``second`` and ``value`` points.

        Output rows have the key and the fields of ``Shift``. A key's points must be distinct and
        later than those of the previous batch, and the stream must have an event-time watermark.
        A key's state is five numbers, evicted once the watermark shows a gap beyond ``max_pause``.

        Each Python call costs Spark milliseconds, so keys are hashed into ``num_groups`` groups
        that share a call and a state row. That number must not change for the life of a checkpoint.
        """

        def process_group(
            _group: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            saved_segments = state.get[0] if state.exists else ()
            segments = {key: Segment(*fields) for key, *fields in saved_segments}
            shifts = []
            new_points = pd.concat(
                batch[[key_col, "second", "value"]] for batch in batches
            )
            for key, *point in new_points.sort_values("second").itertuples(
                index=False, name=None
            ):
                segments[key], shift = self.advance(segments.get(key), *point)
                shifts += [(key, *shift)] if shift else []
            self._save(segments, state)
            if shifts:
                yield pd.DataFrame(shifts, columns=[key_col, *Shift._fields])

        grouped = points.withColumn(
            "_group", F.pmod(F.xxhash64(key_col), F.lit(num_groups))
        )
        return grouped.groupBy("_group").applyInPandasWithState(
            process_group,
            f"{key_col} STRING, {_SHIFT_SCHEMA}",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )

    def _save(self, segments: dict[str, Segment], state: GroupState) -> None:
        """Save the unexpired segments and set the state timeout to the earliest expiry."""
        cutoff = state.getCurrentWatermarkMs() // 1_000 - self.max_pause
        if active := {
            key: seg for key, seg in segments.items() if seg.last_second > cutoff
        }:
            state.update(([(key, *seg) for key, seg in active.items()],))
            next_expiry = (
                min(seg.last_second for seg in active.values()) + self.max_pause
            )
            state.setTimeoutTimestamp(next_expiry * 1_000 - 1)
        else:
            state.remove()
