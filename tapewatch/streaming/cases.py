"""Maintain one case per alert ID, updated incrementally from the alert log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.decoding import readable, rejects, find_null_key_rejects
from tapewatch.operators.rules import is_high_severity
from tapewatch.operators.triage import arrival_precedence
from tapewatch.schemas import ALERT, FLAG, LONG, TEXT, TIME, columns
from tapewatch.sources import files
from tapewatch.sources.logs import MessageLog
from tapewatch.sources.tables import append_once_if_nonempty, append_once, load
from tapewatch.streaming.backlog import open_stored_log
from tapewatch.streaming.ingest import read_decoded_stream
from tapewatch.streaming.job import MicroBatch, StreamJob
from tapewatch.workspace import cached, new_workspace

CASE = columns(
    event_id=TEXT,
    security_id=TEXT,
    last_severity=TEXT,
    alerts=LONG,
    ever_high=FLAG,
    first_seen=TIME,
    last_seen=TIME,
)
_HISTORY, _LOG = 0, 1
_BASE_PART = "opening"


def _alerts_to_cases(alerts: DataFrame, source: int, order_col: Column) -> DataFrame:
    """Convert each alert to a single-alert case."""
    sort_key = F.struct(F.lit(source).alias("source"), order_col.alias("order"))
    return alerts.select(
        "event_id",
        "security_id",
        F.col("severity").alias("last_severity"),
        F.lit(1).alias("alerts"),
        is_high_severity().alias("ever_high"),
        *[F.col("arrived_at").alias(name) for name in ("first_seen", "last_seen")],
        *[sort_key.alias(name) for name in ("first_place", "last_place")],
    )


def _merge_cases(cases: DataFrame) -> DataFrame:
    """Aggregate to one case per alert ID. The input may include already merged cases."""
    return cases.groupBy("event_id").agg(
        F.min_by("security_id", "first_place").alias("security_id"),
        F.max_by("last_severity", "last_place").alias("last_severity"),
        F.sum("alerts").alias("alerts"),
        F.bool_or("ever_high").alias("ever_high"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("first_place").alias("first_place"),
        F.max("last_place").alias("last_place"),
    )


def _generation_path(table: str, generation: int) -> str:
    return f"{table}/generation={generation:06d}"


def _get_current_generation(spark: SparkSession, table: str) -> int:
    """Return the latest generation whose base partition has been committed."""
    latest = (
        sum(name.startswith("generation=") for name in files.list_folder(spark, table))
        - 1
    )
    return latest - (
        not files.exists(spark, f"{_generation_path(table, latest)}/part={_BASE_PART}")
    )


def start_cases(
    job: StreamJob,
    history: DataFrame,
    alert_log: MessageLog,
    table: str,
    quarantine: str,
    max_parts: int = 256,
) -> None:
    """Initialize ``table`` once from the decoded ``history``, then upsert the alert log into it.

    Each micro-batch appends cases for only its own alerts, and ``read_cases`` merges them on read.
    Once there are more than ``max_parts`` partitions, they are compacted into a new generation;
    older generations are no longer read.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        generation = _get_current_generation(job.spark, table)
        generation_dir = _generation_path(table, generation)
        parts = files.list_folder(job.spark, generation_dir)
        # A replayed batch may already be in this generation; compacting would double-count it.
        if len(parts) > max_parts and f"part={batch.part}" not in parts:
            compacted = _merge_cases(job.spark.read.parquet(generation_dir))
            generation_dir = _generation_path(table, generation + 1)
            append_once(compacted, generation_dir, _BASE_PART)
        with cached(batch_df):
            append_once_if_nonempty(rejects(batch_df, ALERT), quarantine, batch.part)
            cases = _alerts_to_cases(
                readable(batch_df, ALERT),
                _LOG,
                arrival_precedence(alert_log.partitions),
            )
            append_once(_merge_cases(cases), generation_dir, batch.part)

    append_once(
        find_null_key_rejects(history, ALERT, ["event_id"]), quarantine, "case-history"
    )
    initial_cases = _alerts_to_cases(
        history.dropna(subset="event_id"),
        _HISTORY,
        arrival_precedence(alert_log.partitions),
    )
    append_once(_merge_cases(initial_cases), _generation_path(table, 0), _BASE_PART)
    job.each_batch(
        "cases",
        read_decoded_stream(job, alert_log, ALERT, key=["event_id"]),
        process_batch,
    )


def read_cases(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per alert ID from a table maintained by ``start_cases``."""
    partial_cases = spark.read.parquet(
        _generation_path(table, _get_current_generation(spark, table))
    )
    return _merge_cases(partial_cases).select(*CASE.fieldNames())


def alert_case_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cases from the stored alerts, upsert the raw alert log, and return the result."""
    workspace = new_workspace(spark, "cases")
    history = load(spark, data_dir, ALERT.table)
    alert_log = open_stored_log(spark, data_dir, ALERT.raw_table)
    with StreamJob(spark, f"{workspace}/job") as job:
        start_cases(
            job, history, alert_log, f"{workspace}/cases", f"{workspace}/quarantine"
        )
    return read_cases(spark, f"{workspace}/cases")
