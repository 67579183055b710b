"""End-to-end surveillance pipeline: raw feeds, detection, alert log, triage, delivery, ledger."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators.decoding import decode, readable
from tapewatch.operators.rules import DEFAULT_RULES, RuleConfig
from tapewatch.plans.tracing import trace_executions
from tapewatch.schemas import (
    ALERT,
    EXECUTION,
    LEDGER_ENTRY_SCHEMA,
    MESSAGE_SCHEMA,
    QUOTE,
)
from tapewatch.sources.logs import FolderLog, MessageLog
from tapewatch.sources.senders import OutageSender
from tapewatch.sources.tables import load, read_output
from tapewatch.streaming.backlog import open_stored_log
from tapewatch.streaming.detection import read_logged_alerts, start_detection
from tapewatch.streaming.job import Mode, StreamJob
from tapewatch.streaming.triage import OUTCOME_SCHEMA, Destinations, start_cycles
from tapewatch.workspace import materialize, new_workspace


def start_surveillance(
    job: StreamJob,
    execution_log: MessageLog,
    quote_log: MessageLog,
    alert_log: MessageLog,
    destinations: Destinations,
    rules: RuleConfig = DEFAULT_RULES,
) -> None:
    """Write detected alerts to ``alert_log``, then triage and deliver them.

    Cycles use event time, so a replay produces the same ledger whenever it runs. Alerts without an
    event time can't be assigned to a cycle and are quarantined. Each stage has its own checkpoint.
    """
    start_detection(
        job, execution_log, quote_log, alert_log, destinations.quarantine, rules
    )
    job.drain()
    # The job's start position applies only to the feeds; alerts are always read from the beginning.
    alerts = decode(
        alert_log.stream(job.spark, MESSAGE_SCHEMA, None), ALERT, key=["event_time"]
    )
    start_cycles(
        job,
        alerts,
        destinations,
        "event_time",
        # Detection waits for a window to close, and longer for an idle feed; neither delay means
        # the alert log is idle.
        patience=rules.window + job.idle_after,
        # A price alert can be ahead of other alerts by this much on top of the lateness tolerance.
        disorder=rules.lookback,
    )


def _run_stored_surveillance(
    spark: SparkSession, data_dir: str
) -> tuple[FolderLog, Destinations]:
    workspace = new_workspace(spark, "surveillance")
    destinations = Destinations(
        OutageSender.never_recording(load(spark, data_dir, "receiver_outages")),
        outcomes=f"{workspace}/outcomes",
        quarantine=f"{workspace}/quarantine",
        ledger=f"{workspace}/ledger",
    )
    feeds = [
        open_stored_log(spark, data_dir, record.raw_table)
        for record in (EXECUTION, QUOTE)
    ]
    alert_log = FolderLog(f"{workspace}/alerts")
    with StreamJob(spark, f"{workspace}/job", Mode.BACKLOG) as job:
        start_surveillance(job, *feeds, alert_log, destinations)
    return alert_log, destinations


def market_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw market logs against the recorded receiver outages and return the ledger."""
    _, destinations = _run_stored_surveillance(spark, data_dir)
    return read_output(spark, destinations.ledger, LEDGER_ENTRY_SCHEMA)


def trade_to_ledger_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each flagged raw execution to its ledger entry and latency, or to where it was lost."""
    alert_log, destinations = _run_stored_surveillance(spark, data_dir)
    executions, quotes = (
        readable(decode(load(spark, data_dir, record.raw_table), record), record)
        for record in (EXECUTION, QUOTE)
    )
    outcomes = read_output(spark, destinations.outcomes, OUTCOME_SCHEMA)
    return trace_executions(
        materialize(executions), quotes, read_logged_alerts(spark, alert_log), outcomes
    )
