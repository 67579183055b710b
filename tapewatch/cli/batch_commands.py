"""Commands that run batch jobs."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapewatch.catalog import QUERIES
from tapewatch.cli.options import (
    READER_OPTIONS,
    RECORD_TYPES,
    command,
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
from tapewatch.models import abuse
from tapewatch.operators.triage import PAGE_SIZE
from tapewatch.plans import archive, deliveries, detection, history, messages, triage
from tapewatch.schemas import ALERT, EXECUTION, LEDGER_ENTRY_SCHEMA, QUOTE
from tapewatch.sources.tables import read_output
from tapewatch.streaming.cases import read_cases

_MARKET_OPTIONS = table("executions", "ingested executions"), table(
    "quotes", "ingested quotes"
)
_HISTORY_OPTION = table("history", "table of alerts by event date")
_LABEL_OPTION = option(
    "--label", help="name of this run; repeat it to resume an interrupted one"
)
_SESSION_OPTION = option("--session", required=True, help="name of that session")
_QUARANTINE_OPTION = table("quarantine", "table for what can't be used")
_OUTPUT_OPTION = table(
    "output", "new Parquet folder for the result; without it, a sample is shown", False
)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def _read_market_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read(spark, args.executions, EXECUTION.table), read(
        spark, args.quotes, QUOTE.table
    )


@command(
    option("name", choices=QUERIES, metavar="NAME", help="see --list-queries"),
    table("data", "folder of standard tables"),
    _OUTPUT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query over a directory of standard tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def date_or_undated(text: str) -> date | None:
    return None if text == "undated" else date.fromisoformat(text)


def _add_owned_dates_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    help_text = (
        "a date that the tables hold completely, as YYYY-MM-DD or 'undated'; repeatable"
    )
    group.add_argument(
        "--date", type=date_or_undated, action="append", dest="owned", help=help_text
    )
    group.add_argument(
        "--all-dates",
        action="store_const",
        const=history.ALL_DATES,
        dest="owned",
        help="the tables hold the whole market of every date in the history",
    )


@command(*_MARKET_OPTIONS, _HISTORY_OPTION, _add_owned_dates_options, rule_options)
def detect_history(spark: SparkSession, args: Namespace) -> None:
    """Detect alerts in stored tables. Overwrite the given history dates, or merge if none given."""
    market_tables = _read_market_tables(spark, args)
    rules = build_rules(args)
    if isinstance(args.owned, list):
        for event_date in args.owned:
            detection.detect_for_date(*market_tables, args.history, event_date, rules)
    else:
        detection.detect_into_history(
            *market_tables, args.history, rules, args.owned or ()
        )


@command(*_MARKET_OPTIONS, _HISTORY_OPTION, _add_owned_dates_options, rule_options)
def correct_history(spark: SparkSession, args: Namespace) -> None:
    """Correct the alert history for late data. Alerts are only deleted from the specified dates."""
    market_tables = _read_market_tables(spark, args)
    owned_dates = args.owned or ()
    corrections = history.correct_history(
        *market_tables, args.history, build_rules(args), owned_dates
    )
    corrections.groupBy("fraud_type", "correction").sum("copies").show()


@command(
    log("executions", "a session's raw executions"),
    log("quotes", "its raw quotes"),
    _SESSION_OPTION,
    _HISTORY_OPTION,
    _QUARANTINE_OPTION,
    rule_options,
)
def merge_history(spark: SparkSession, args: Namespace) -> None:
    """Detect alerts in a session's raw feeds and merge them into the alert history."""
    feeds = args.executions.read(spark), args.quotes.read(spark)
    detection.merge_session(
        *feeds, args.session, args.history, args.quarantine, build_rules(args)
    )


@command(
    option("record", choices=RECORD_TYPES),
    table("source", "typed table to publish"),
    log("topic", "destination"),
    _LABEL_OPTION,
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a typed table as JSON messages keyed by security."""
    record_type = RECORD_TYPES[args.record]
    messages.publish(
        read(spark, args.source, record_type.table), record_type, args.topic, args.label
    )


@command(
    table("alerts", "ingested alerts"),
    table("notifications", "table of notifications by cycle date"),
    option(
        "--cycle", type=seconds, default="15", metavar="N", help="seconds per cycle"
    ),
)
def replay_triage(spark: SparkSession, args: Namespace) -> None:
    """Replay triage over stored alerts and write the resulting notifications."""
    triage.replay_triage(
        read(spark, args.alerts, ALERT.table), args.notifications, args.cycle
    )


@command(
    *READER_OPTIONS,
    option(
        "--page-size",
        type=int,
        default=PAGE_SIZE,
        metavar="N",
        help="0 reads all that is new",
    ),
)
def read_new(spark: SparkSession, args: Namespace) -> None:
    """Read a reader group's next page of unread alerts and commit its offsets."""
    new_alerts = build_reader(args).read(
        args.alerts.read(spark), args.page_size or None
    )
    new_alerts.orderBy("msg_offset").show(PAGE_SIZE, truncate=60)


@command(table("ledger", "a ledger that any job wrote"), _OUTPUT_OPTION)
def list_ledger(spark: SparkSession, args: Namespace) -> None:
    """List ledger entries in arrival order, with the total count."""
    _write_or_show(
        deliveries.listing(read_output(spark, args.ledger, LEDGER_ENTRY_SCHEMA)), args
    )


@command(table("cases", "the table that the cases command maintains"), _OUTPUT_OPTION)
def list_cases(spark: SparkSession, args: Namespace) -> None:
    """List the cases, one per alert id."""
    _write_or_show(read_cases(spark, args.cases), args)


@command(
    table("attempts", "the record of delivery attempts"),
    table("ledger", "table of accepted notifications"),
    table("outcomes", "table with the outcome of each notification"),
    sender_options(in_cycles=False),
    _LABEL_OPTION,
)
def resend(spark: SparkSession, args: Namespace) -> None:
    """Resend notifications that are missing from the ledger."""
    attempts = read(spark, args.attempts, "delivery_attempts")
    sender = build_sender(spark, args)
    outcomes = deliveries.resend(
        attempts, sender, args.ledger, args.outcomes, args.label
    )
    outcomes.groupBy("outcome").count().show()


@command(
    table("messages", "folder log with a session's raw executions"),
    _SESSION_OPTION,
    table("archive", "table of trades by date"),
    _QUARANTINE_OPTION,
    table("opening", "ingested executions to start a new archive from", required=False),
)
def merge_archive(spark: SparkSession, args: Namespace) -> None:
    """Merge a session's executions into the archive."""
    if args.opening:
        initial_executions = read(spark, args.opening, EXECUTION.table)
        archive.initialize_archive(initial_executions, args.archive, args.quarantine)
    session_messages = read(spark, args.messages, EXECUTION.raw_table)
    archive.merge_session(session_messages, args.session, args.archive, args.quarantine)


@command(
    *_MARKET_OPTIONS,
    table("model", "folder of the model"),
    table("reviews", "train a new model on these verdicts first", required=False),
    table("output", "new Parquet folder for the scores"),
)
def score_abuse(spark: SparkSession, args: Namespace) -> None:
    """Score executions by how likely they are to be abusive."""
    if args.reviews:
        reviews = read(spark, args.reviews, "execution_reviews")
        scored_df, _ = abuse.train_and_score(
            *_read_market_tables(spark, args), reviews, args.model
        )
    else:
        scored_df = abuse.score(
            abuse.build_execution_features(*_read_market_tables(spark, args)),
            args.model,
        )
    scored_df.select("execution_offset", "score").write.parquet(args.output)


COMMANDS = [
    query,
    detect_history,
    correct_history,
    merge_history,
    publish,
    replay_triage,
    read_new,
    list_ledger,
    list_cases,
    resend,
    merge_archive,
    score_abuse,
]
