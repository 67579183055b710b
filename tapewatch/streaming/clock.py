"""Advance a stream's watermark when its input is idle.

Spark advances a watermark only when rows arrive, so an idle input blocks all output and the last
windows of a backlog never close. Each event-time input is therefore unioned with a sparse stream of
heartbeat rows, called ticks. Ticks are files tracked by the job's checkpoint like any other input,
so a restart replays the same ticks.
"""

import json
from collections import deque
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import DAY, from_micros, to_micros, now
from tapewatch.sources import files

END_OF_TIME = 9_000 * 365 * DAY

# Spark's initial watermark is the epoch, so rows at or before it would be dropped as late. To avoid
# this, watermark columns are shifted two thousand years ahead of the actual event time.
_STREAM_TIME_OFFSET = 2_000 * 365 * DAY


def to_stream_time(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a shifted timestamp suitable for watermarking."""
    return F.timestamp_micros(epoch_micros + _STREAM_TIME_OFFSET)


def from_stream_time(stream_time: Column | str) -> Column:
    """Convert a shifted stream time back to the original timezone-naive timestamp."""
    return from_micros(F.unix_micros(stream_time) - _STREAM_TIME_OFFSET)


def tumbling_windows(duration: int) -> Column:
    """Return epoch-aligned tumbling windows over ``stream_time``."""
    intervals = (duration, duration, _STREAM_TIME_OFFSET % duration)
    return F.window(
        "stream_time", *[f"{interval} microseconds" for interval in intervals]
    )


class IdlePolicy(NamedTuple):
    """Policy that advances an idle input to the latest event time in its ``group``.

    After an idle timeout of ``patience``, it also advances with the wall clock by up to ``run_on``.
    """

    group: str
    run_on: int = 0
    patience: int = 0

    def lead_after(self, idle_duration: int) -> int:
        return min(max(idle_duration - self.patience, 0), self.run_on)


class InputClock:
    """Manages the heartbeat ticks for one input and tracks when it last received data."""

    def __init__(
        self,
        spark: SparkSession,
        clock_dir: str,
        name: str,
        idle_policy: IdlePolicy | None,
    ) -> None:
        self._spark = spark
        self.name = name
        self.when_idle = idle_policy
        self._ticks = f"{clock_dir}/ticks"
        self._activity = f"{clock_dir}/activity"
        self._ticked_to: int | None = None
        self._written: deque[tuple[int, files.ScratchFolder]] = deque()
        self._last_batch_start = 0
        self.drives_watermark = False
        self.newest: int | None = None
        self.heard_at: int | None = None
        files.make_folder(spark, self._ticks)
        if files.exists(spark, self._activity):
            # If a crash truncated the activity file, restart idle tracking.
            with suppress(json.JSONDecodeError):
                self.newest, self.heard_at, self._ticked_to = files.read_json(
                    spark, self._activity
                )

    @property
    def closed(self) -> bool:
        return files.exists(self._spark, f"{self._ticks}/end")

    def merge_into(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add an ``instant`` column and union with the tick stream, flagged by ``is_tick``."""
        df = df.withColumns({"instant": to_micros(time_col), "is_tick": F.lit(False)})
        ticks = self._spark.readStream.schema("instant long").json(self._ticks)
        return df.unionByName(
            ticks.withColumn("is_tick", F.lit(True)), allowMissingColumns=True
        )

    def observed(self, df: DataFrame) -> DataFrame:
        """Attach per-batch metrics for the row count and maximum event time, excluding ticks.

        Spark does not push filters below ``observe``, so later filters cannot drop ticks early.
        """
        is_data = ~F.col("is_tick")
        max_event_time = F.max(F.when(is_data, F.col("instant")))
        return df.observe(
            self.name, F.count_if(is_data).alias("rows"), max_event_time.alias("newest")
        )

    def note(self, polled_at: int, row_count: int, max_event_time: int | None) -> None:
        """Update the last activity time and maximum event time from one poll of the input."""
        if row_count or self.heard_at is None:
            self.heard_at, self._ticked_to = polled_at, None
        if max_event_time is not None and (
            self.newest is None or max_event_time > self.newest
        ):
            self.newest = max_event_time

    def save(self) -> None:
        """Persist the activity state so that idle time is tracked across scheduled runs."""
        files.overwrite_json(
            self._spark, self._activity, [self.newest, self.heard_at, self._ticked_to]
        )

    @property
    def position(self) -> int | None:
        """The latest event time reached by this input's data rows or ticks."""
        return max(
            (ts for ts in (self.newest, self._ticked_to) if ts is not None),
            default=None,
        )

    def resume(self) -> None:
        """Re-emit the current position to restore this input's watermark after a restart.

        Spark checkpoints only the minimum watermark across all inputs.
        """
        if self.drives_watermark and self.position is not None:
            self.advance(self.position)

    def advance(self, epoch_micros: int) -> None:
        tick = files.ScratchFolder(self._spark, self._ticks)
        files.create_json_atomically(self._spark, tick.path, {"instant": epoch_micros})
        self._written.append((now(), tick))
        self._ticked_to = epoch_micros

    def discard_ticks_before(self, batch_start: int) -> None:
        """Delete this run's tick files that a completed micro-batch is guaranteed to have read.

        A run's first micro-batch may be a replay, so the cutoff is the previous batch's start time.
        """
        while self._written and self._written[0][0] < self._last_batch_start:
            self._written.popleft()[1].discard()
        self._last_batch_start = batch_start

    def close(self) -> None:
        """Write an end-of-stream marker to signal that no more rows will arrive."""
        files.get_or_create_json(
            self._spark, f"{self._ticks}/end", lambda: {"instant": END_OF_TIME}
        )
