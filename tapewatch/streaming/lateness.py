"""Detect late executions, evaluated row by row within each log partition."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import (
    SECOND,
    floor_div,
    from_micros,
    to_micros,
    period_index,
)
from tapewatch.operators.ordered import offset_blocks, over_preceding, running
from tapewatch.schemas import EXECUTION, INT, LONG, TEXT, TIME, columns
from tapewatch.sources import files
from tapewatch.sources.logs import MessageLog, partition_no
from tapewatch.sources.tables import append_once, read_output
from tapewatch.streaming.backlog import read_stored_stream
from tapewatch.streaming.carry import BatchStateTable
from tapewatch.streaming.ingest import read_decoded_stream
from tapewatch.streaming.job import MicroBatch, StreamJob
from tapewatch.workspace import cached, new_workspace

log = logging.getLogger(__name__)

_WINDOW_KEY = ["window_start", "window_end", "security_id"]
_INCREMENT_SCHEMA = columns(
    window_start=TIME,
    window_end=TIME,
    security_id=TEXT,
    counted_rows=LONG,
    dropped_rows=LONG,
)
_TOTALS_SCHEMA = columns(partition_no=INT, newest=LONG, dropped_rows=LONG)
_POSITION_SCHEMA = columns(partition_no=INT, newest=LONG, partition_offset=LONG)

MESSAGE_STATUS_SCHEMA = columns(
    partition_no=INT,
    partition_offset=LONG,
    run_no=INT,
    execution_time=TIME,
    status=TEXT,
)


def _with_previous_max_time(
    df: DataFrame, previous_state: DataFrame, num_partitions: int
) -> DataFrame:
    """Add ``partition_no`` and ``newest_earlier``, the partition's maximum preceding ``instant``."""
    seed_rows = previous_state.select(
        "partition_no", F.col("newest").alias("instant"), F.lit(True).alias("carried")
    )
    # Seed rows have a null offset, so each sorts first in its partition.
    combined = df.select("*", partition_no(num_partitions)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    return running(
        combined,
        keys=["partition_no"],
        blocks=offset_blocks("msg_offset"),
        order=["msg_offset"],
        newest_earlier=over_preceding(F.max, F.col("instant")),
    ).filter(F.col("carried").isNull())


def start_late_counts(
    job: StreamJob, executions: DataFrame, increments: str, length: int = 10 * SECOND
) -> None:
    """Append each micro-batch's on-time and late counts per security and window to ``increments``.

    Within a log partition, a window closes at the first message whose event time reaches the window
    end plus the job's tolerance; subsequent rows for it are dropped. This cutoff advances per row.
    Spark's watermark advances only between micro-batches, so results would depend on batch size.
    """
    totals = BatchStateTable(job, "late_totals", _TOTALS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        previous_state = totals.received_by(batch)
        with_max_time = _with_previous_max_time(
            batch_df, previous_state, job.partitions
        )
        window_start = F.col("window_no") * length
        is_late = (
            F.col("newest_earlier") >= window_start + length + job.tolerance
        ).eqNullSafe(True)
        counts = with_max_time.groupBy("window_no", "security_id", "partition_no").agg(
            from_micros(window_start).alias("window_start"),
            from_micros(window_start + length).alias("window_end"),
            F.count_if(~is_late).alias("counted_rows"),
            F.count_if(is_late).alias("dropped_rows"),
            F.max("instant").alias("newest"),
        )
        written = append_once(counts.drop("window_no"), increments, batch.part)
        updated_state = (
            previous_state.unionByName(written.select(*previous_state.columns))
            .groupBy("partition_no")
            .agg(
                F.max("newest").alias("newest"),
                F.sum("dropped_rows").alias("dropped_rows"),
            )
        )
        (total_dropped,) = (
            totals.hand_over(updated_state, batch).agg(F.sum("dropped_rows")).first()
        )
        log.info(
            "%d executions have come after their window closed", total_dropped or 0
        )

    timestamped = executions.filter(F.col("execution_time").isNotNull()).select(
        "msg_offset",
        "security_id",
        to_micros("execution_time").alias("instant"),
        period_index("execution_time", length).alias("window_no"),
    )
    job.each_batch("late_counts", timestamped, process_batch)


def start_message_status(job: StreamJob, execution_log: MessageLog, table: str) -> None:
    """Append one status per execution message: ``unreadable``, ``untimed``, ``late`` or ``punctual``.

    A message is late if it lags an earlier message in its own partition by more than the job's
    tolerance, so a faster partition does not affect the others. Each partition's offset and maximum
    event time persist across runs; ``run_no`` identifies the run that read a message.
    """
    positions = BatchStateTable(job, "positions", _POSITION_SCHEMA)
    num_partitions = execution_log.partitions
    run_counter = files.DoubleBufferedValue(job.spark, f"{job.folder}/runs", 0)
    run_counter.save(run_counter.value + 1)
    status = (
        F.when(F.col("reason").isNotNull(), "unreadable")
        .when(F.col("instant").isNull(), "untimed")
        .when(F.col("newest_earlier") - F.col("instant") > job.tolerance, "late")
        .otherwise("punctual")
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        previous_state = positions.received_by(batch)
        with cached(batch_df):
            classified = _with_previous_max_time(
                batch_df, previous_state, num_partitions
            ).select(
                "partition_no",
                floor_div(F.col("msg_offset"), num_partitions).alias(
                    "partition_offset"
                ),
                F.lit(run_counter.value).alias("run_no"),
                "execution_time",
                status.alias("status"),
            )
            written = append_once(classified, table, batch.part)
        batch_positions = written.withColumn(
            "newest", to_micros("execution_time")
        ).select(*previous_state.columns)
        max_exprs = [F.max(name).alias(name) for name in ("newest", "partition_offset")]
        positions.hand_over(
            previous_state.union(batch_positions)
            .groupBy("partition_no")
            .agg(*max_exprs),
            batch,
        )

    messages = read_decoded_stream(job, execution_log, EXECUTION).select(
        "msg_offset",
        "reason",
        "execution_time",
        to_micros("execution_time").alias("instant"),
    )
    job.each_batch("message_status", messages, process_batch)


def late_counts(spark: SparkSession, increments: str) -> DataFrame:
    """Return the cumulative on-time and late counts per security and window."""
    return (
        read_output(spark, increments, _INCREMENT_SCHEMA)
        .groupBy(*_WINDOW_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("counted_rows", "dropped_rows")])
    )


def late_execution_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late stored executions per security and 10-second window."""
    workspace = new_workspace(spark, "late-counts")
    with StreamJob(spark, f"{workspace}/job") as job:
        executions = read_stored_stream(job, data_dir, EXECUTION.table)
        start_late_counts(job, executions, f"{workspace}/increments")
    return late_counts(spark, f"{workspace}/increments")
