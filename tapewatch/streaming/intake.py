"""Validate incoming notification requests, record them and acknowledge each one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.decoding import decode_requests
from tapewatch.schemas import (
    FLAG,
    LEDGER_ENTRY_SCHEMA,
    LONG,
    REQUEST_SCHEMA,
    TEXT,
    columns,
)
from tapewatch.sources.tables import (
    append_once_if_nonempty,
    append_once,
    load,
    read_output,
)
from tapewatch.streaming.backlog import read_stored_stream
from tapewatch.streaming.job import MicroBatch, StreamJob
from tapewatch.workspace import cached, materialize, new_workspace

ACKNOWLEDGEMENT_SCHEMA = columns(
    request_id=LONG, status=TEXT, alert_id=TEXT, dispatched=FLAG, bad_fields=TEXT
)


def start_intake(
    job: StreamJob,
    requests: DataFrame,
    ledger_table: str,
    ack_table: str,
    quarantine_table: str,
) -> None:
    """Append valid requests to the ledger, including duplicates, and quarantine invalid ones.

    A request is acknowledged only after it has been written to the ledger or quarantine table.
    """
    is_valid = F.col("bad_fields").isNull()

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            append_once(
                batch_df.filter(is_valid).select(*LEDGER_ENTRY_SCHEMA.fieldNames()),
                ledger_table,
                batch.part,
            )
            rejected = batch_df.filter(~is_valid).select(
                *REQUEST_SCHEMA.fieldNames(), "bad_fields"
            )
            append_once_if_nonempty(rejected, quarantine_table, batch.part)
            acknowledgements = batch_df.select(
                "request_id",
                F.when(is_valid, "success").otherwise("rejected").alias("status"),
                F.when(is_valid, F.col("alert_id")).alias("alert_id"),
                is_valid.alias("dispatched"),
                "bad_fields",
            )
            append_once(acknowledgements, ack_table, batch.part)

    job.each_batch("intake", decode_requests(requests), process_batch)


def with_ledger_entry_count(
    acknowledgements: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add the number of ledger entries for each acknowledged ``alert_id``."""
    # Spark splits a skewed join only if neither side is aggregated in the same stage.
    counts = materialize(
        ledger.groupBy("alert_id").agg(F.count("*").alias("ledger_entries"))
    )
    return acknowledgements.join(counts, "alert_id", "left").select(
        *acknowledgements.columns, "ledger_entries"
    )


def notification_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored requests into a copy of the ledger and return one acknowledgement each."""
    workspace = new_workspace(spark, "intake")
    ledger_table = f"{workspace}/ledger"
    ack_table = f"{workspace}/acknowledgements"
    append_once(load(spark, data_dir, "notification_ledger"), ledger_table, "opening")
    with StreamJob(spark, f"{workspace}/job") as job:
        requests = read_stored_stream(job, data_dir, "notification_requests")
        start_intake(job, requests, ledger_table, ack_table, f"{workspace}/quarantine")
    return with_ledger_entry_count(
        read_output(spark, ack_table, ACKNOWLEDGEMENT_SCHEMA),
        read_output(spark, ledger_table, LEDGER_ENTRY_SCHEMA),
    )
