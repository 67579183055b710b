"""Shared streaming job infrastructure: checkpointing, run modes and event-time handling."""

import math
import uuid
from collections.abc import Callable
from enum import Enum
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tapewatch.functions.times import MILLISECOND, SECOND
from tapewatch.schemas import MESSAGE_SCHEMA
from tapewatch.sources import files
from tapewatch.sources.logs import MessageLog
from tapewatch.streaming.clock import InputClock, IdlePolicy, to_stream_time
from tapewatch.streaming.settings import stream_settings
from tapewatch.streaming.supervisor import QuerySupervisor


class Mode(Enum):
    """How a job runs. The same job folder can be used for LIVE, then ONCE, and finally BACKLOG."""

    LIVE = "live"
    """Run until stopped."""
    ONCE = "once"
    """Process available data, then stop. Open windows and pending state carry over to the next run."""
    BACKLOG = "backlog"
    """Treat available data as the final input: no rows are late, and all results are finalized."""


class MicroBatch(NamedTuple):
    """Micro-batch identifiers. ``part`` is stable across replays and unique across jobs."""

    number: int
    part: str


class StreamJob:
    """One or more streaming queries that run together and checkpoint to ``folder``.

    Declare the queries inside a ``with`` block, which awaits them on exit. ``every`` is the trigger
    interval in live mode, ``tolerance`` the watermark delay on each input, and ``idle_after`` the
    timeout after which an idle input stops delaying results. With ``from_latest``, the first run
    skips the messages already in its logs. Accumulated input is committed in steps of about
    ``rows_per_step`` rows, by default two million per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mode: Mode = Mode.ONCE,
        *,
        every: int = SECOND,
        tolerance: int = 5 * SECOND,
        idle_after: int = 5 * SECOND,
        from_latest: bool = False,
        rows_per_step: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.mode = mode
        self.every = every
        self.tolerance = tolerance
        self.idle_after = idle_after
        self.rows_per_step = (
            rows_per_step or 2_000_000 * spark.sparkContext.defaultParallelism
        )
        self.partitions, self._rate_limited = 1, False
        self._after_draining: list[Callable[[], None]] = []
        run_metadata = {"id": uuid.uuid4().hex[:12], "from_latest": from_latest}
        self._first_run = files.get_or_create_json(
            spark, f"{folder}/job", lambda: run_metadata
        )
        self._supervisor = QuerySupervisor(every, idle_after)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None:
                self.drain()
                self._supervisor.watch()
        finally:
            self.stop()

    @property
    def late_rows(self) -> int:
        """Number of rows dropped as late in this run. Rows that Spark pre-aggregated count as one."""
        return self._supervisor.late_rows

    def count_late(self, query_name: str, rows: int) -> None:
        self._supervisor.count_late(query_name, rows)

    def read(
        self, name: str, source: MessageLog, schema: StructType = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Read an input stream, using the starting position chosen by the job's first run.

        Updates ``partitions`` to the least common multiple of the inputs' partition counts, so one
        value can map the offsets of every input to partitions.
        """
        self._rate_limited |= any("pertrigger" in key.lower() for key in source.options)
        self.partitions = math.lcm(self.partitions, source.partitions)
        start_position_path = (
            f"{self.folder}/start-{name}" if self._first_run["from_latest"] else None
        )
        return source.stream(self.spark, schema, start_position_path)

    def in_event_time(
        self,
        name: str,
        rows: DataFrame,
        time_column: str,
        idle_policy: IdlePolicy | None = None,
    ) -> DataFrame:
        """Add a watermarked ``stream_time``. By default, an idle input holds back the watermark."""
        if self.mode is Mode.BACKLOG and self._rate_limited:
            raise ValueError(
                "window totals take a backlog in one micro-batch, or its rest is late"
            )
        clock = self._clock(name, idle_policy, drives_watermark=True)
        watermarked = (
            clock.merge_into(rows, time_column)
            .withColumn("stream_time", to_stream_time(F.col("instant")))
            .withWatermark("stream_time", f"{self.tolerance} microseconds")
        )
        return (
            clock.observed(watermarked)
            .filter(~F.col("is_tick"))
            .drop("instant", "is_tick")
        )

    def with_ticks(
        self,
        name: str,
        rows: DataFrame,
        time_column: str,
        idle_policy: IdlePolicy | None,
    ) -> DataFrame:
        """Merge ``InputClock`` ticks into ``rows``, for jobs that track their own watermark."""
        clock = self._clock(name, idle_policy)
        return clock.observed(clock.merge_into(rows, time_column))

    def append(self, name: str, rows: DataFrame, table: str) -> None:
        """Start a query that appends each row to a Parquet table exactly once."""
        self.start(name, rows.writeStream.format("parquet").option("path", table))

    def each_batch(
        self,
        name: str,
        rows: DataFrame,
        handler: Callable[[DataFrame, MicroBatch], None],
        output_mode: str = "append",
    ) -> None:
        """Start a query that calls ``handler`` on each micro-batch. The last one may be replayed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, self.batch(name, batch_id))

        self.start(
            name, rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def batch(self, query_name: str, batch_id: int) -> MicroBatch:
        return MicroBatch(
            batch_id, f"{self._first_run['id']}-{query_name}-{batch_id:09d}"
        )

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start a query with any sink, using this job's checkpoint location and trigger."""
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        writer = writer.queryName(f"{name}_{self._first_run['id']}")
        if self.mode is Mode.LIVE:
            writer = writer.trigger(
                processingTime=f"{self.every // MILLISECOND} milliseconds"
            )
        else:
            writer = writer.trigger(availableNow=True)

        def start_query() -> StreamingQuery:
            with stream_settings(self.spark):
                return writer.start()

        self._supervisor.run(start_query)

    def drain(self) -> None:
        """Wait for the queries started so far, so that downstream stages see their full output.

        This is a no-op in live mode, where queries never finish and stages run concurrently.
        """
        if self.mode is not Mode.LIVE:
            self._supervisor.finish()
            while self._after_draining:
                self._after_draining.pop(0)()

    def after_draining(self, callback: Callable[[], None]) -> None:
        """Register ``callback`` to run once the queries started so far have finished."""
        self._after_draining.append(callback)

    def catch_up(self) -> None:
        """Block until a live job has written all the output it can without further input."""
        self._supervisor.catch_up()

    def stop(self) -> None:
        """Stop all queries without finalizing state. A later run resumes from the checkpoint."""
        self._supervisor.stop()

    def _clock(
        self, name: str, idle_policy: IdlePolicy | None, drives_watermark: bool = False
    ) -> InputClock:
        clock = InputClock(
            self.spark, f"{self.folder}/clocks/{name}", name, idle_policy
        )
        clock.drives_watermark = drives_watermark
        if self.mode is Mode.BACKLOG and self._rate_limited:
            self._supervisor.close_at_the_end(clock)
        elif self.mode is Mode.BACKLOG:
            clock.close()
        elif clock.closed:
            raise RuntimeError(
                f"a backlog run has closed {self.folder}; use a new job folder"
            )
        elif idle_policy:
            self._supervisor.mind(clock)
        return clock
