"""Run streaming jobs over the tables stored in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewatch.schemas import TABLE_SCHEMAS
from tapewatch.sources import files
from tapewatch.sources.logs import FolderLog
from tapewatch.sources.tables import read_output, table_path
from tapewatch.streaming.job import Mode, StreamJob
from tapewatch.workspace import new_workspace


def open_stored_log(spark: SparkSession, data_dir: str, table: str) -> FolderLog:
    """Open a standard table as a message log. Unlike a live log, it must already exist."""
    path = table_path(data_dir, table)
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    return FolderLog(path)


def read_stored_stream(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    return job.read(
        table, open_stored_log(job.spark, data_dir, table), TABLE_SCHEMAS[table]
    )


def run_backlog_query(
    spark: SparkSession, data_dir: str, query_fn: Callable[..., DataFrame], *tables: str
) -> DataFrame:
    """Stream all rows of ``tables`` through ``query_fn(job, *streams)`` and return the output."""
    workspace = new_workspace(spark, query_fn.__name__)
    with StreamJob(spark, f"{workspace}/job", Mode.BACKLOG) as job:
        result = query_fn(
            job, *[read_stored_stream(job, data_dir, table) for table in tables]
        )
        job.append(query_fn.__name__, result, f"{workspace}/output")
    return read_output(spark, f"{workspace}/output", result.schema)


def run_backlog_job(
    spark: SparkSession,
    data_dir: str,
    start_fn: Callable[..., None],
    schema: StructType,
    *tables: str,
) -> DataFrame:
    """Stream all rows of ``tables`` through a job with its own sink and return the output.

    The job is started with ``start_fn(job, *streams, output_path)``.
    """
    workspace = new_workspace(spark, start_fn.__name__.removeprefix("start_"))
    with StreamJob(spark, f"{workspace}/job", Mode.BACKLOG) as job:
        streams = [read_stored_stream(job, data_dir, table) for table in tables]
        start_fn(job, *streams, f"{workspace}/output")
    return read_output(spark, f"{workspace}/output", schema)
