"""End-to-end CLI tests that chain commands the way an operator would run them."""

import pytest

from tapewatch.catalog import QUERIES
from tapewatch.cli.main import main
from tapewatch.plans.history import read_history
from tapewatch.sources.logs import FolderLog
from tapewatch.streaming.detection import read_logged_alerts
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, harsh, tmp_path):
    """Run a command, resolving ``in:name`` to an input table and ``out:name`` to a temp path."""

    def resolve_arg(arg: str) -> str:
        prefix, _, name = arg.partition(":")
        return {"in": f"{harsh}/{name}.parquet", "out": f"{tmp_path}/{name}"}.get(
            prefix, arg
        )

    return lambda *parts: main([resolve_arg(arg) for arg in " ".join(parts).split()])


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name)).count()


def test_streaming_alerts_match_batch_and_are_triaged(spark, run, rows_in, tmp_path):
    rule_args = (
        "--lookback-ms 1500 --deviation-limit 0.02 --window-seconds 1 --volume-limit 5"
    )
    market_args = "--executions in:trade_executions --quotes in:market_quotes"
    run("publish quotes --source in:market_quotes --topic out:quotes")
    run("publish executions --source in:trade_executions --topic out:executions")
    run(
        "detect --executions out:executions --quotes out:quotes --alerts out:alerts",
        "--quarantine out:quarantine --job-folder out:detect --mode backlog --start earliest",
        rule_args,
    )
    run("detect-history --history out:history", market_args)
    run("correct-history --all-dates --history out:history", market_args, rule_args)
    streamed_alerts = read_logged_alerts(
        spark, FolderLog(str(tmp_path / "alerts"))
    ).collect()
    assert_same_rows(
        streamed_alerts, read_history(spark, str(tmp_path / "history")).collect()
    )

    # Add a synthetic alert with no security_id. Detected alerts without one share their IDs with
    # other alerts, so whether any survive deduplication depends on the order of task writes.
    invalid_alerts = [(None, '{"event_id": "NOQ-alone", "severity": "HIGH"}')]
    messages = spark.createDataFrame(invalid_alerts, "msg_key string, payload string")
    FolderLog(str(tmp_path / "alerts")).append(messages, "unnamed")
    run(
        "triage --alerts out:alerts --dry-run --outcomes out:outcomes --ledger out:ledger",
        "--quarantine out:quarantine --job-folder out:triage --mode backlog",
    )
    assert 0 < rows_in("ledger") < rows_in("outcomes")
    invalid = (
        spark.read.parquet(str(tmp_path / "outcomes"))
        .filter("outcome = 'invalid'")
        .collect()
    )
    assert "ALERT-NOQ-alone" in {row.alert_id for row in invalid}
    assert rows_in("ledger") + len(invalid) == rows_in("outcomes")


def test_ingested_alerts_feed_incident_view_and_triage_replay(run, rows_in):
    run(
        "ingest alerts --source in:alert_messages --output out:alerts",
        "--quarantine out:quarantine --job-folder out:ingest --mode once",
    )
    run(
        "watch incidents --alerts out:alerts --output out:view --job-folder out:j --mode backlog"
    )
    run(
        "replay-triage --alerts out:alerts --notifications out:notifications --cycle 60"
    )
    assert 0 < rows_in("view") < rows_in("notifications") < rows_in("alerts")


@pytest.mark.parametrize(
    "command",
    [
        "triage-once --notifications out:outcomes --job-folder out:job",
        "triage-unread --outcomes out:outcomes --group desk --commits out:c --inbox out:inbox",
    ],
    ids=lambda line: line.split()[0],
)
def test_triage_is_idempotent_and_ledger_lists_deliveries(
    spark, run, tmp_path, command
):
    common_args = (
        "--alerts in:alert_messages --dry-run --ledger out:ledger --reports out:r"
    )
    for _ in range(2):
        run(command, common_args, "--quarantine out:q")
    run("list-ledger --ledger out:ledger --output out:listing")
    outcomes, listing, reports = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("outcomes", "listing", "r")
    )
    sent_count = outcomes.filter("outcome = 'sent'").count()
    assert sorted(listing.select("entry_no", "total_entries").collect()) == [
        (n + 1, sent_count) for n in range(sent_count)
    ]
    assert sent_count and [row.notifications for row in reports.collect()] == [
        outcomes.count()
    ]


def test_reader_commits_offsets_after_each_page(run, rows_in, spark, harsh):
    cmd = "read-new --alerts in:alert_messages --group g --commits out:c --inbox out:t"
    totals = []
    for page_size_arg in ("", "--page-size 7", "--page-size 0"):
        run(cmd, page_size_arg)
        totals.append(rows_in("t"))
    assert totals == [
        50,
        57,
        spark.read.parquet(f"{harsh}/alert_messages.parquet").count(),
    ]


def test_merge_history_is_idempotent(run, rows_in):
    run(
        "detect-history --history out:h --executions in:trade_executions --quotes in:market_quotes"
    )
    row_counts = [rows_in("h")]
    for _ in range(2):
        run(
            "merge-history --executions in:execution_messages --quotes in:quote_messages",
            "--session s --history out:h --quarantine out:q",
        )
        row_counts.append(rows_in("h"))
    assert row_counts[0] < row_counts[1] == row_counts[2]


def test_saved_model_scores_without_labels(spark, run, tmp_path):
    cmd = "score-abuse --executions in:trade_executions --quotes in:market_quotes --model out:m"
    run(cmd, "--output out:first --reviews in:execution_reviews")
    run(cmd, "--output out:second")
    first, second = (
        spark.read.parquet(str(tmp_path / name)) for name in ("first", "second")
    )
    assert_same_rows(first.collect(), second.collect())


def test_queries_are_listed_and_run_by_name(run, rows_in, harsh, capsys):
    run("--list-queries")
    stdout = capsys.readouterr().out
    assert all(f" {name} " in stdout for name in QUERIES)
    run(f"query volume_rule_backtest --data {harsh} --output out:result")
    assert rows_in("result") == 20


@pytest.mark.parametrize(
    "line",
    [
        "intake --requests in:notification_requests --ledger out:t --acknowledgements out:a"
        " --quarantine out:q --job-folder out:job --mode once",
        "cases --history in:fraud_alerts --alerts in:alert_messages --output out:t"
        " --quarantine out:q --job-folder out:job --mode once",
        "deduplicate --executions in:trade_executions --output out:d --untimed out:t"
        " --job-folder out:job --mode once",
        "triage-once --alerts in:alert_messages --notifications out:t --reports out:r"
        " --quarantine out:q --job-folder out:job",
        "read-new --alerts in:alert_messages --group desk --commits out:c --inbox out:t",
        "message-status --executions in:execution_messages --output out:t"
        " --job-folder out:job --mode once",
        "resend --attempts in:delivery_attempts --ledger out:t --outcomes out:o --dry-run",
        "merge-archive --messages in:execution_messages --session s --archive out:t"
        " --quarantine out:q",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_populates_output_table(run, rows_in, line):
    run(line)
    assert rows_in("t") > 0
