"""Deduplicate the execution stream so that resends do not inflate volume counts."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import DAY, from_micros, to_micros, period_index
from tapewatch.schemas import EXECUTION
from tapewatch.sources.tables import append_once, read_output
from tapewatch.streaming.backlog import read_stored_stream
from tapewatch.streaming.job import MicroBatch, StreamJob
from tapewatch.workspace import cached, new_workspace


def start_deduplication(
    job: StreamJob, executions: DataFrame, table: str, null_time_table: str
) -> None:
    """Append distinct executions to ``table``. Rows with a null timestamp go to ``null_time_table``.

    Short ids can collide, so rows are duplicates only if all four fields match. A duplicate can
    arrive arbitrarily late, so the target table serves as the deduplication state. For each date in
    a micro-batch, the lookup is limited to the time range that the micro-batch covers.
    """
    event_time = F.col("execution_time")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            bounds_df = batch_df.groupBy(period_index(event_time, DAY)).agg(
                F.min(to_micros(event_time)), F.max(to_micros(event_time))
            )
            bounds_by_day = {day: bounds for day, *bounds in bounds_df.collect()}
            if bounds_by_day.pop(None, None):
                append_once(
                    batch_df.filter(event_time.isNull()), null_time_table, batch.part
                )
            if bounds_by_day:
                range_filters = [
                    event_time.between(
                        *[from_micros(F.lit(micros)) for micros in bounds]
                    )
                    for bounds in bounds_by_day.values()
                ]
                existing = read_output(job.spark, table, EXECUTION.schema).filter(
                    reduce(or_, range_filters)
                )
                deduplicated = (
                    batch_df.filter(event_time.isNotNull())
                    .select(*EXECUTION.fields)
                    .distinct()
                )
                append_once(deduplicated.exceptAll(existing), table, batch.part)

    job.each_batch("distinct_executions", executions, process_batch)


def execution_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and deduplicate the stored executions, keeping distinct rows that share an id."""
    workspace = new_workspace(spark, "resends")
    with StreamJob(spark, f"{workspace}/job") as job:
        executions = read_stored_stream(job, data_dir, EXECUTION.table)
        start_deduplication(
            job, executions, f"{workspace}/executions", f"{workspace}/untimed"
        )
    return read_output(spark, f"{workspace}/executions", EXECUTION.schema)
