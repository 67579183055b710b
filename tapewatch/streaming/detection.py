"""Streaming detection that reads the execution and quote feeds and writes to an alert log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewatch.functions.payloads import to_payload
from tapewatch.functions.times import SECOND, to_micros
from tapewatch.operators.decoding import decode, readable, rejects
from tapewatch.operators.rules import (
    PRICE_DEVIATION,
    DEFAULT_RULES,
    RuleConfig,
    join_recent_quotes,
    detect_incremental_quote_alerts,
    detect_null_time_alerts,
    detect_volume_spikes,
)
from tapewatch.schemas import ALERT, EXECUTION, LONG, QUOTE, TEXT, columns
from tapewatch.sources.logs import FolderLog, MessageLog
from tapewatch.sources.tables import append_once, load, read_output
from tapewatch.streaming.backlog import (
    run_backlog_job,
    open_stored_log,
    read_stored_stream,
)
from tapewatch.streaming.clock import END_OF_TIME, IdlePolicy
from tapewatch.streaming.ingest import read_decoded_stream
from tapewatch.streaming.job import MicroBatch, Mode, StreamJob
from tapewatch.streaming.settled import Feed, WatermarkStep, start_watermark_query
from tapewatch.workspace import new_workspace

# The watermark follows the slower of the two feeds, unless that feed is idle.
MARKET_IDLE_POLICY = IdlePolicy("market")

MATCH_SCHEMA = StructType(
    [
        *columns(execution_offset=LONG, quote_offset=LONG),
        *EXECUTION.schema,
        *[field for field in QUOTE.schema if field.name != "security_id"],
    ]
)


def _build_feeds(executions: DataFrame, quotes: DataFrame) -> dict[str, Feed]:
    return {
        "executions": Feed(executions, "execution_time", MARKET_IDLE_POLICY),
        "quotes": Feed(quotes, "quote_time", MARKET_IDLE_POLICY),
    }


def _alerts(settled: WatermarkStep, rules: RuleConfig) -> DataFrame:
    """Return the alerts that become final in this watermark step.

    A price alert is final once its execution and quote have both arrived, a no-quote alert once the
    watermark passes the execution time, and a volume alert once its window closes.
    """
    execution_micros = to_micros("execution_time")
    is_pending = F.col("is_new") | (execution_micros >= settled.was_settled)
    executions = settled.rows("executions", settled.start, settled.reach)
    alerts = detect_incremental_quote_alerts(
        executions.withColumn(
            "is_due", is_pending & (execution_micros < settled.settled)
        ),
        settled.rows("quotes", settled.start - rules.lookback, settled.reach),
        rules,
    )
    start, end = (
        ts // rules.window * rules.window for ts in (settled.start, settled.end)
    )
    if start < end:
        alerts = alerts.union(
            detect_volume_spikes(settled.rows("executions", start, end), rules)
        )
    if settled.untimed_parts:
        null_time_rows = settled.untimed("executions")
        if "reason" in null_time_rows.columns:
            null_time_rows = readable(null_time_rows, EXECUTION)
        alerts = alerts.union(
            detect_null_time_alerts(null_time_rows, rules).hint("rebalance")
        )
    return alerts


def _start(
    job: StreamJob,
    feeds: dict[str, Feed],
    handler: Callable[[WatermarkStep, MicroBatch], None],
    rules: RuleConfig,
) -> None:
    timing_options = {"period": rules.window, "margin": rules.lookback}
    start_watermark_query(
        job, "detection", feeds, handler, **timing_options, prompt=True
    )


def start_rules(
    job: StreamJob,
    executions: DataFrame,
    quotes: DataFrame,
    table: str,
    rules: RuleConfig = DEFAULT_RULES,
) -> None:
    """Run all three rules over typed streams, and append each alert as soon as it is final."""

    def process_batch(settled: WatermarkStep, batch: MicroBatch) -> None:
        append_once(_alerts(settled, rules), table, batch.part, keep_empty=False)

    _start(
        job,
        _build_feeds(executions.drop("arrived_at"), quotes.drop("arrived_at")),
        process_batch,
        rules,
    )


def start_detection(
    job: StreamJob,
    execution_log: MessageLog,
    quote_log: MessageLog,
    alert_log: MessageLog,
    quarantine: str,
    rules: RuleConfig = DEFAULT_RULES,
) -> None:
    """Run the rules on raw feeds, publish alerts as unkeyed JSON and quarantine malformed input."""

    def process_batch(settled: WatermarkStep, batch: MicroBatch) -> None:
        if settled.untimed_parts:
            executions = settled.untimed("executions")
            quotes = settled.untimed("quotes")
            malformed = rejects(executions, EXECUTION).unionByName(
                rejects(quotes, QUOTE)
            )
            append_once(
                malformed.hint("rebalance"), quarantine, batch.part, keep_empty=False
            )
        messages = _alerts(settled, rules).select(
            to_payload(ALERT.fields).alias("payload")
        )
        alert_log.append(
            messages.withColumn("msg_key", F.lit(None).cast(TEXT)), batch.part
        )

    decoded = read_decoded_stream(job, execution_log, EXECUTION), read_decoded_stream(
        job, quote_log, QUOTE
    )
    _start(job, _build_feeds(*decoded), process_batch, rules)


def read_logged_alerts(spark: SparkSession, alert_log: FolderLog) -> DataFrame:
    """Read and decode the alerts currently in ``alert_log``."""
    return readable(decode(alert_log.read(spark), ALERT), ALERT).select(*ALERT.fields)


def detect_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw quote and execution logs through the rules and return the decoded alerts."""
    workspace = new_workspace(spark, "detection")
    alert_log = FolderLog(f"{workspace}/alerts")
    feeds = [
        open_stored_log(spark, data_dir, record.raw_table)
        for record in (EXECUTION, QUOTE)
    ]
    with StreamJob(spark, f"{workspace}/job", Mode.BACKLOG) as job:
        start_detection(job, *feeds, alert_log, f"{workspace}/quarantine")
    return read_logged_alerts(spark, alert_log)


def prompt_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts due while both stored feeds remain open, with a 10-minute volume window."""
    workspace = new_workspace(spark, "prompt-detection")
    rules = RuleConfig(window_seconds=600)
    with StreamJob(spark, f"{workspace}/job", idle_after=END_OF_TIME) as job:
        feeds = [
            read_stored_stream(job, data_dir, record.table).dropna(
                subset=record.time_column
            )
            for record in (EXECUTION, QUOTE)
        ]
        start_rules(job, *feeds, f"{workspace}/alerts", rules)
    alerts = read_output(spark, f"{workspace}/alerts", ALERT.schema)
    max_event_times = [
        load(spark, data_dir, record.table)
        .agg(F.max(to_micros(record.time_column)))
        .first()[0]
        for record in (EXECUTION, QUOTE)
    ]
    if None in max_event_times:
        return alerts.limit(0)
    is_before_watermark = (
        to_micros("event_time") <= min(max_event_times) - job.tolerance - SECOND
    )
    return alerts.filter((F.col("fraud_type") == PRICE_DEVIATION) | is_before_watermark)


def start_quote_matches(
    job: StreamJob,
    executions: DataFrame,
    quotes: DataFrame,
    table: str,
    rules: RuleConfig = DEFAULT_RULES,
) -> None:
    """Left join each execution to its recent quotes and append the result to ``table``."""

    def process_batch(settled: WatermarkStep, batch: MicroBatch) -> None:
        ready_executions = settled.rows("executions", settled.start, settled.end).drop(
            "is_new"
        )
        recent_quotes = settled.rows(
            "quotes", settled.start - rules.lookback, settled.end
        )
        matches = join_recent_quotes(
            ready_executions.union(settled.untimed("executions")),
            recent_quotes,
            rules,
            "left",
        )
        append_once(
            matches.select(*MATCH_SCHEMA.fieldNames()),
            table,
            batch.part,
            keep_empty=False,
        )

    feeds = _build_feeds(executions.drop("arrived_at"), quotes.drop("arrived_at"))
    start_watermark_query(
        job, "matches", feeds, process_batch, period=SECOND, margin=rules.lookback
    )


def execution_quote_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored executions and enrich them with their recent quotes."""
    return run_backlog_job(
        spark, data_dir, start_quote_matches, MATCH_SCHEMA, EXECUTION.table, QUOTE.table
    )
