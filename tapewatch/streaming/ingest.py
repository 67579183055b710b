"""Ingest raw messages into typed tables and quarantine malformed ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators.decoding import decode, readable, rejects
from tapewatch.schemas import ALERT, EXECUTION, QUOTE, TABLE_SCHEMAS, RecordType
from tapewatch.sources.logs import MessageLog
from tapewatch.sources.tables import append_once_if_nonempty, append_once, read_output
from tapewatch.streaming.backlog import open_stored_log
from tapewatch.streaming.job import MicroBatch, StreamJob
from tapewatch.workspace import cached, new_workspace


def read_decoded_stream(
    job: StreamJob, source: MessageLog, record_type: RecordType, key: Sequence[str] = ()
) -> DataFrame:
    """Read a raw log as a stream of decoded messages, including those that fail to decode."""
    return decode(
        job.read(record_type.raw_table, source, TABLE_SCHEMAS[record_type.raw_table]),
        record_type,
        key,
    )


def start_ingest(
    job: StreamJob,
    source: MessageLog,
    record_type: RecordType,
    table: str,
    quarantine_table: str,
) -> None:
    """Write each message in ``source`` to either ``table`` or ``quarantine_table``, exactly once."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            append_once(readable(batch_df, record_type), table, batch.part)
            append_once_if_nonempty(
                rejects(batch_df, record_type), quarantine_table, batch.part
            )

    job.each_batch(
        f"ingest_{record_type.table}",
        read_decoded_stream(job, source, record_type),
        process_batch,
    )


def _ingest_stored(
    spark: SparkSession, data_dir: str, record_type: RecordType
) -> DataFrame:
    workspace = new_workspace(spark, "ingest")
    source = open_stored_log(spark, data_dir, record_type.raw_table)
    table = f"{workspace}/{record_type.table}"
    with StreamJob(spark, f"{workspace}/job") as job:
        start_ingest(job, source, record_type, table, f"{workspace}/quarantine")
    return read_output(spark, table, TABLE_SCHEMAS[record_type.table]).drop(
        "arrived_at"
    )


def quote_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw quote log and return the typed quotes."""
    return _ingest_stored(spark, data_dir, QUOTE)


def execution_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw execution log and return the typed executions."""
    return _ingest_stored(spark, data_dir, EXECUTION)


def alert_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw alert log and return the typed alerts."""
    return _ingest_stored(spark, data_dir, ALERT)
