"""Replay recorded topic messages to run a streaming job without a broker."""

from collections.abc import Callable, Iterator
from dataclasses import replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from frostline.functions.instants import as_timestamp, datetime_to_epoch_seconds
from frostline.sources.database import Database
from frostline.sources.exports import Exports
from frostline.sources.files import resolve_hadoop_path
from frostline.sources.scratch import new_scratch_path
from frostline.sources.topics import FileTopic
from frostline.streaming.feed import Feed

# Default time of the first run in a replay scenario.
FIRST_RUN_TIME = datetime(2025, 4, 1, 3)
# How far to advance time past the last message: enough to finalize every hourly window with data.
_CLOSING_TIME = timedelta(hours=2)


def _timestamp_literal(time: datetime) -> Column:
    return as_timestamp(F.lit(datetime_to_epoch_seconds(time)))


class Replay:
    """Harness that publishes recorded messages to a new topic in two waves, split by ``msg_time``.

    The split is at ``cut``, which defaults to the midpoint of the recording. A job that runs after
    each wave stops and resumes once, as it would in production. The topic, database and checkpoint
    directory are newly created in the cluster's shared scratch directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cut: datetime | None = None):
        self.spark = spark
        self.exports = Exports(spark, data_dir)
        self.topic = FileTopic(new_scratch_path(spark, "topic"))
        self.database = Database.scratch(spark)
        self.progress_dir = new_scratch_path(spark, "progress")
        self.feed = Feed(self.topic, self.database, self.progress_dir)
        self._cut = cut
        self._delivered: list[str] = []

    def waves(self, *earlier_cutoffs: datetime) -> Iterator[int]:
        """Publish the next wave of messages on each iteration and yield its 1-based number.

        ``earlier_cutoffs`` split the first wave further and must be in ascending order.
        """
        wave_dfs, remaining_df = [], self.exports.messages
        for cutoff in (*map(_timestamp_literal, earlier_cutoffs), self._cut_time()):
            wave_dfs.append(remaining_df.filter(F.col("msg_time") < cutoff))
            remaining_df = remaining_df.filter(F.col("msg_time") >= cutoff)
        for wave_no, wave_df in enumerate((*wave_dfs, remaining_df), 1):
            self._delivered.append(self.topic.store(wave_df))
            yield wave_no

    def run(self, job: Callable[..., object], *args: object) -> Database:
        """Run ``job(feed, *args)`` after each wave and return the populated database."""
        for _ in self.waves():
            job(self.feed, *args)
        return self.database

    def run_to_end(self, job: Callable[..., object], *args: object) -> Database:
        """Like :meth:`run`, but set ``complete_until`` on the last run to finalize open windows."""
        last_msg_time = self._landmarks[1]
        end_time = (
            last_msg_time and datetime.fromisoformat(last_msg_time) + _CLOSING_TIME
        )
        for _, complete_until in zip(self.waves(), (None, end_time), strict=True):
            job(replace(self.feed, complete_until=complete_until), *args)
        return self.database

    def expire(self) -> None:
        """Delete the messages this replay has published so far, simulating broker retention."""
        while self._delivered:
            file_system, wave_path = resolve_hadoop_path(
                self.spark, self._delivered.pop()
            )
            file_system.delete(wave_path, True)

    def _cut_time(self) -> Column:
        if self._cut is not None:
            return _timestamp_literal(self._cut)
        return F.lit(self._landmarks[0]).cast("timestamp_ntz")

    @cached_property
    def _landmarks(self) -> tuple[str | None, str | None]:
        """The midpoint and end timestamps of the recording, as strings."""
        start, end = F.min("msg_time"), F.max("msg_time")
        timestamps = (time.cast("string") for time in (start + (end - start) / 2, end))
        return tuple(self.exports.messages.agg(*timestamps).first())
