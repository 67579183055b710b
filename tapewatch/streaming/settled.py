"""Run batch logic over event-time ranges, in bounded steps, as the watermark advances.

A stream-stream join reads and writes the state store a dozen times per row, and buffers an entire
backlog in it. This module writes each micro-batch to a staging table instead. Time ranges of that
table are passed to the regular batch operators, and each is committed before the next starts. Batch
and streaming therefore share one implementation, executors hold no state, and a failure replays at
most one step.
"""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import now
from tapewatch.sources.files import DoubleBufferedValue
from tapewatch.sources.logs import partition_no
from tapewatch.streaming.clock import END_OF_TIME, IdlePolicy
from tapewatch.streaming.job import MicroBatch, Mode, StreamJob
from tapewatch.streaming.staging import StagedBatch, StagingTable


class Feed(NamedTuple):
    """A stream with a ``msg_offset``. Without ``when_idle``, an idle feed holds back the watermark."""

    rows: DataFrame
    time_column: str
    when_idle: IdlePolicy | None = None


class WatermarkStep(NamedTuple):
    """A step over the event-time range ``[start, reach)``, of which ``[start, end)`` has just closed.

    Since the previous plan, the watermark has advanced from ``was_settled`` to ``settled``. All times
    are in microseconds. Rows with a null event time bypass the watermark and go into the next step.
    """

    start: int
    end: int
    reach: int
    was_settled: int
    settled: int
    table: StagingTable
    parts: list[StagedBatch]
    untimed_parts: list[StagedBatch]

    def holds(self, event_time: Column) -> Column:
        return (event_time >= self.start) & (event_time < self.end)

    def rows(self, feed_name: str, since: int, until: int) -> DataFrame:
        """Return a feed's rows in ``[since, until)``. ``is_new`` flags newly staged rows."""
        staged = self.table.between(self.parts, since, until)
        return staged.filter(F.col(feed_name).isNotNull()).select(
            f"{feed_name}.*", "is_new"
        )

    def untimed(self, feed_name: str) -> DataFrame:
        staged = self.table.untimed(self.untimed_parts)
        return staged.filter(F.col(feed_name).isNotNull()).select(f"{feed_name}.*")


@dataclass
class _WatermarkProgress:
    """Checkpoint state. ``heard`` holds max event time and last arrival time per feed and partition."""

    batch: int = -1
    steps_done: int = 0
    was_settled: int = -END_OF_TIME
    settled: int = -END_OF_TIME
    positions: dict[str, int] = field(default_factory=dict)
    heard: dict[str, dict[str, list[int]]] = field(default_factory=dict)
    parts: list[StagedBatch] = field(default_factory=list)
    stretches: list[tuple[int, int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.parts = [StagedBatch(*part) for part in self.parts]


def start_watermark_query(
    job: StreamJob,
    name: str,
    feeds: dict[str, Feed],
    handler: Callable[[WatermarkStep, MicroBatch], None],
    *,
    period: int,
    margin: int = 0,
    prompt: bool = False,
) -> None:
    """Start a query that calls ``handler`` as the watermark closes epoch-aligned periods.

    The watermark is the slowest feed's event time minus the job's tolerance. A row is late only if
    its period has closed, and staged rows are retained for ``margin`` after that. With ``prompt``,
    the handler also receives the open periods after every micro-batch. A backlog is staged in full
    first, in micro-batches of any size and order, and then finalized step by step.
    """

    def tag_feed(feed_name: str) -> DataFrame:
        df, time_column, idle_policy = feeds[feed_name]
        payload = F.when(~F.col("is_tick"), F.struct(*df.columns)).alias(feed_name)
        return job.with_ticks(feed_name, df, time_column, idle_policy).select(
            F.lit(feed_name).alias("feed"),
            partition_no(job.partitions),
            "instant",
            payload,
        )

    stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(tag_feed, feeds)
    )
    staging_table = StagingTable(
        job.spark, f"{job.folder}/staged/{name}", stream.schema
    )
    checkpoint = DoubleBufferedValue(
        job.spark, f"{job.folder}/staged/{name}-progress", {}
    )
    runner = _StepRunner(
        job,
        name,
        list(feeds),
        staging_table,
        checkpoint,
        handler,
        period,
        margin,
        prompt,
    )
    job.each_batch(name, stream, runner.take)
    if job.mode is Mode.BACKLOG:
        job.after_draining(runner.close)


@dataclass
class _StepRunner:
    job: StreamJob
    name: str
    feeds: list[str]
    table: StagingTable
    note: DoubleBufferedValue
    handle: Callable[[WatermarkStep, MicroBatch], None]
    period: int
    margin: int
    prompt: bool

    def __post_init__(self) -> None:
        self.progress = _WatermarkProgress(**self.note.value)

    def take(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self._work_off()
        if batch.number > self.progress.batch:
            self.progress.batch = batch.number
            self._stage(batch_df)
            if self.job.mode is not Mode.BACKLOG:
                min_feed_time = min(
                    self.progress.positions.get(feed_name, -END_OF_TIME)
                    for feed_name in self.feeds
                )
                self._plan(min_feed_time - self.job.tolerance)
            self._commit()
            self._work_off()

    def close(self) -> None:
        self._work_off()
        self._plan(END_OF_TIME)
        self._commit()
        self._work_off()

    def _closed(self, watermark: int) -> int:
        return watermark // self.period * self.period

    def _stage(self, batch_df: DataFrame) -> None:
        """Stage a micro-batch and collect stats per feed and partition. Ticks have a null partition."""
        part_name = self.table.add(batch_df)
        event_time = F.col("instant")
        late_cutoff = self._closed(self.progress.settled)
        by_partition = self.table.read([part_name]).groupBy("feed", "partition_no")
        partition_stats = by_partition.agg(
            F.count("*").alias("rows"),
            F.count_if(event_time.isNull()).alias("untimed"),
            F.count_if(event_time < late_cutoff).alias("late"),
            F.min(F.when(event_time >= late_cutoff, event_time)).alias("oldest"),
            F.max(event_time).alias("newest"),
        ).collect()
        data_stats = [
            stats for stats in partition_stats if stats.partition_no is not None
        ]
        on_time_stats = [stats for stats in data_stats if stats.oldest is not None]
        part = StagedBatch(
            part_name,
            oldest=min((stats.oldest for stats in on_time_stats), default=None),
            newest=max((stats.newest for stats in on_time_stats), default=None),
            rows=sum(stats.rows for stats in data_stats),
            has_untimed=any(stats.untimed for stats in data_stats),
        )
        self.progress.parts.append(part)
        self.job.count_late(self.name, sum(stats.late for stats in data_stats))
        for feed_name in self.feeds:
            feed_stats = [
                stats
                for stats in partition_stats
                if stats.feed == feed_name and stats.newest is not None
            ]
            self._advance(
                feed_name, {stats.partition_no: stats.newest for stats in feed_stats}
            )

    def _advance(self, feed_name: str, max_times: dict[int | None, int]) -> None:
        """Advance a feed's event time to the later of its latest tick and slowest active partition."""
        partition_state = self.progress.heard.setdefault(feed_name, {})
        current_time = now()
        candidate_times = [
            self.progress.positions.get(feed_name, -END_OF_TIME),
            max_times.pop(None, -END_OF_TIME),
        ]
        for partition, event_time in max_times.items():
            previous_max, _ = partition_state.get(
                str(partition), (event_time, current_time)
            )
            partition_state[str(partition)] = [
                max(previous_max, event_time),
                current_time,
            ]
        if max_times:
            candidate_times.append(
                min(
                    max_time
                    for max_time, last_seen in partition_state.values()
                    if current_time - last_seen <= self.job.idle_after
                )
            )
        self.progress.positions[feed_name] = max(candidate_times)

    def _plan(self, watermark: int) -> None:
        """Advance the watermark and split pending work into ranges of about ``rows_per_step`` rows."""
        progress = self.progress
        progress.was_settled, progress.settled = progress.settled, max(
            watermark, progress.settled
        )
        range_start, range_end = self._closed(progress.was_settled), self._closed(
            progress.settled
        )
        new_parts = [part for part in progress.parts if part.is_new]
        new_min_times = [part.oldest for part in new_parts if part.oldest is not None]
        if self.prompt and (new_min_times or progress.settled > progress.was_settled):
            range_start = (
                range_start
                if range_end > range_start
                else min([progress.was_settled, *new_min_times])
            )
            range_end = END_OF_TIME
        row_count = sum(
            part.rows for part in progress.parts if part.reaches(range_start, range_end)
        )
        if row_count or any(part.has_untimed for part in new_parts):
            num_steps = math.ceil(row_count / self.job.rows_per_step)
            split_points = []
            if num_steps > 1:
                pending = self.table.between(progress.parts, range_start, range_end)
                quantiles = F.lit([step / num_steps for step in range(1, num_steps)])
                (split_points,) = pending.agg(
                    F.percentile_approx("instant", quantiles, 10 * num_steps)
                ).first()
            progress.stretches = list(
                pairwise([*sorted({range_start, *(split_points or [])}), range_end])
            )
        else:
            self._finish_plan()

    def _work_off(self) -> None:
        progress = self.progress
        while progress.stretches:
            range_start, range_end = progress.stretches[0]
            closed_end = max(
                range_start, min(range_end, self._closed(progress.settled))
            )
            untimed_parts = [part for part in progress.parts if part.has_untimed]
            time_bounds = (
                range_start,
                closed_end,
                range_end,
                progress.was_settled,
                progress.settled,
            )
            batch = self.job.batch(self.name, progress.steps_done)
            self.handle(
                WatermarkStep(*time_bounds, self.table, progress.parts, untimed_parts),
                batch,
            )
            progress.steps_done, progress.stretches = (
                batch.number + 1,
                progress.stretches[1:],
            )
            progress.parts = [
                part._replace(has_untimed=False) for part in progress.parts
            ]
            if not progress.stretches:
                self._finish_plan()
            self._commit()

    def _finish_plan(self) -> None:
        retention_cutoff = self._closed(self.progress.settled) - self.margin
        retained_parts = [
            part
            for part in self.progress.parts
            if part.reaches(retention_cutoff, END_OF_TIME)
        ]
        self.progress.parts = [part._replace(is_new=False) for part in retained_parts]

    def _commit(self) -> None:
        self.note.save(asdict(self.progress))
        self.table.release_all_but(self.progress.parts)
