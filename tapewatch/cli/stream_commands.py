"""Commands that run streaming jobs."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapewatch.cli.options import (
    JOB_FOLDER_OPTION,
    READER_OPTIONS,
    RECORD_TYPES,
    command,
    build_stream_job,
    job_options,
    log,
    option,
    read,
    build_reader,
    rule_options,
    build_rules,
    seconds,
    build_sender,
    sender_options,
    table,
)
from tapewatch.schemas import ALERT, REQUEST_SCHEMA, TABLE_SCHEMAS
from tapewatch.sources.generated import generate_quote_stream, generate_quote_table
from tapewatch.sources.logs import FolderLog, open_log
from tapewatch.streaming import escalation, quote_tables, windows
from tapewatch.streaming import triage as cycles
from tapewatch.streaming.cases import start_cases
from tapewatch.streaming.detection import (
    start_detection,
    start_quote_matches,
    start_rules,
)
from tapewatch.streaming.ingest import start_ingest
from tapewatch.streaming.intake import start_intake
from tapewatch.streaming.job import Mode, StreamJob
from tapewatch.streaming.lateness import start_late_counts, start_message_status
from tapewatch.streaming.mid_jumps import start_mid_jumps
from tapewatch.streaming.resends import start_deduplication
from tapewatch.streaming.surveillance import start_surveillance
from tapewatch.streaming.triage import (
    Destinations,
    start_cycle_triage,
    start_single_triage,
)
from tapewatch.workspace import new_workspace

_FEED_OPTIONS = log("executions", "raw executions"), log("quotes", "raw quotes")
_ALERTS_OPTION = log("alerts", "the alert log")
_QUARANTINE_OPTION = table("quarantine", "table for what can't be used")
_LEDGER_OPTION = table(
    "ledger", "also record accepted notifications here", required=False
)
_DELIVERY_OPTIONS = (
    sender_options(in_cycles=True),
    table("outcomes", "table with the outcome of each notification"),
    _LEDGER_OPTION,
    _QUARANTINE_OPTION,
)


def _with_append_sink(query: Callable[..., DataFrame]) -> Callable[..., None]:
    """Wrap ``query(job, *streams)`` as ``start(job, *streams, output)`` with an append sink."""

    def start(job: StreamJob, *args) -> None:
        *streams, output = args
        job.append(query.__name__, query(job, *streams), output)

    return start


# Views maintained by ``watch``: name -> (start function, ingested input tables).
VIEWS = {
    "quote-counts": (_with_append_sink(windows.quote_window_counts), ["quotes"]),
    "hot-securities": (_with_append_sink(windows.hot_securities), ["quotes"]),
    "running-counts": (quote_tables.start_running_counts, ["quotes"]),
    "latest-quotes": (quote_tables.start_latest_quotes, ["quotes"]),
    "mid-jumps": (start_mid_jumps, ["quotes"]),
    "price-bars": (_with_append_sink(windows.price_bars), ["executions"]),
    "late-counts": (start_late_counts, ["executions"]),
    "quote-floods": (_with_append_sink(windows.quote_floods), ["executions", "quotes"]),
    "quote-matches": (start_quote_matches, ["executions", "quotes"]),
    "alerts": (start_rules, ["executions", "quotes"]),
    "incidents": (_with_append_sink(escalation.incidents), ["alerts"]),
    "escalations": (escalation.start_spike_escalation, ["alerts"]),
    "cooldown": (escalation.start_cooldown, ["alerts"]),
}


def _build_destinations(spark: SparkSession, args: Namespace) -> Destinations:
    return Destinations(
        build_sender(spark, args), args.outcomes, args.quarantine, args.ledger
    )


@command(
    *_FEED_OPTIONS,
    _ALERTS_OPTION,
    *_DELIVERY_OPTIONS,
    rule_options,
    job_options(start="latest"),
)
def surveil(spark: SparkSession, args: Namespace) -> None:
    """Run detection, triage and delivery together."""
    with build_stream_job(spark, args) as job:
        logs = args.executions, args.quotes, args.alerts
        start_surveillance(
            job, *logs, _build_destinations(spark, args), build_rules(args)
        )


@command(
    *_FEED_OPTIONS,
    _ALERTS_OPTION,
    _QUARANTINE_OPTION,
    rule_options,
    job_options(start="latest"),
)
def detect(spark: SparkSession, args: Namespace) -> None:
    """Detect alerts in the raw execution and quote feeds and write them to an alert log."""
    with build_stream_job(spark, args) as job:
        logs = args.executions, args.quotes, args.alerts
        start_detection(job, *logs, args.quarantine, build_rules(args))


@command(
    _ALERTS_OPTION,
    *_DELIVERY_OPTIONS,
    option(
        "--cycle", type=seconds, default="15", metavar="N", help="seconds per cycle"
    ),
    job_options(every="15"),
)
def triage(spark: SparkSession, args: Namespace) -> None:
    """Triage an alert log in cycles and deliver the notifications."""
    with build_stream_job(spark, args) as job:
        start_cycle_triage(
            job, args.alerts, _build_destinations(spark, args), args.cycle
        )


@command(
    _ALERTS_OPTION,
    table("notifications", "table to write to"),
    table("reports", "table that gains one row of counts per run"),
    sender_options(in_cycles=True, required=False),
    _LEDGER_OPTION,
    _QUARANTINE_OPTION,
    JOB_FOLDER_OPTION,
)
def triage_once(spark: SparkSession, args: Namespace) -> None:
    """Triage all unread alerts in a single cycle and optionally deliver the notifications."""
    output_paths = args.notifications, args.quarantine, args.reports
    with StreamJob(spark, args.job_folder) as job:
        start_single_triage(
            job, args.alerts, *output_paths, build_sender(spark, args), args.ledger
        )


@command(
    *READER_OPTIONS,
    *_DELIVERY_OPTIONS,
    table("reports", "table that gains one row of counts per run"),
)
def triage_unread(spark: SparkSession, args: Namespace) -> None:
    """Triage and deliver a reader group's unread alerts and commit its offsets."""
    messages = args.alerts.read(spark)
    destinations = _build_destinations(spark, args)
    cycles.triage_unread(messages, build_reader(args), destinations, args.reports)


@command(
    log("executions", "raw executions"),
    table("output", "table to append to"),
    job_options(),
)
def message_status(spark: SparkSession, args: Namespace) -> None:
    """Record whether each message arrived late within its partition."""
    with build_stream_job(spark, args) as job:
        start_message_status(job, args.executions, args.output)


@command(
    option("record", choices=RECORD_TYPES),
    log("source", "raw messages"),
    table("output", "typed table to append to"),
    _QUARANTINE_OPTION,
    job_options(),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode a raw log into a typed table."""
    with build_stream_job(spark, args) as job:
        start_ingest(
            job, args.source, RECORD_TYPES[args.record], args.output, args.quarantine
        )


@command(
    table("requests", "folder of posted requests"),
    table("ledger", "table of accepted notifications"),
    table("acknowledgements", "table with one answer per request"),
    _QUARANTINE_OPTION,
    job_options(),
)
def intake(spark: SparkSession, args: Namespace) -> None:
    """Validate posted notifications and record them in the ledger."""
    with build_stream_job(spark, args) as job:
        requests = job.read("requests", FolderLog(args.requests), REQUEST_SCHEMA)
        start_intake(job, requests, args.ledger, args.acknowledgements, args.quarantine)


@command(
    table("history", "ingested alerts to begin with"),
    _ALERTS_OPTION,
    table("output", "table of cases"),
    _QUARANTINE_OPTION,
    job_options(every="300"),
)
def cases(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table with one case per alert id."""
    with build_stream_job(spark, args) as job:
        history = read(spark, args.history, ALERT.table)
        start_cases(job, history, args.alerts, args.output, args.quarantine)


@command(
    table("executions", "ingested executions"),
    table("output", "table of distinct executions"),
    table("untimed", "table for executions without a time"),
    job_options(),
)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate resent executions."""
    with build_stream_job(spark, args) as job:
        start_deduplication(
            job,
            _read_ingested_stream(job, args, "executions"),
            args.output,
            args.untimed,
        )


def _read_ingested_stream(job: StreamJob, args: Namespace, name: str) -> DataFrame:
    if getattr(args, name) is None:
        raise SystemExit(f"this view needs --{name}")
    return job.read(
        name, open_log(getattr(args, name)), TABLE_SCHEMAS[RECORD_TYPES[name].table]
    )


@command(
    option("view", choices=VIEWS),
    *[table(name, f"ingested {name}", required=False) for name in RECORD_TYPES],
    table("output", "table to maintain"),
    job_options(),
)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Maintain a materialized view over ingested tables."""
    start_view, input_names = VIEWS[args.view]
    with build_stream_job(spark, args) as job:
        start_view(
            job,
            *[_read_ingested_stream(job, args, name) for name in input_names],
            args.output,
        )


@command(
    option(
        "--rows", type=int, help="count a table of this many quotes instead of a stream"
    )
)
def explore(spark: SparkSession, args: Namespace) -> None:
    """Print counts of synthetic quotes to try the library without a feed."""
    if args.rows:
        generate_quote_table(spark, args.rows).groupBy("security_id").count().show()
        return
    with StreamJob(spark, new_workspace(spark, "explore"), Mode.LIVE) as job:
        counts = windows.quote_window_counts(job, generate_quote_stream(spark))
        job.start("explore", counts.writeStream.format("console"))


COMMANDS = [
    surveil,
    detect,
    triage,
    triage_once,
    triage_unread,
    message_status,
    ingest,
    intake,
    cases,
    deduplicate,
    watch,
    explore,
]
