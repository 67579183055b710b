"""Tests for table idempotency and recovery from interrupted runs."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from tapewatch.operators.rules import detect
from tapewatch.plans.archive import merge_session, initialize_archive, read_archive
from tapewatch.plans.detection import detect_into_history, detect_for_date
from tapewatch.plans.history import ALL_DATES, correct_history, read_history
from tapewatch.plans.readers import AlertLogReader, read_pages
from tapewatch.plans.triage import replay_triage
from tapewatch.sources import tables
from tapewatch.sources.files import DoubleBufferedValue
from tapewatch.sources.logs import FolderLog
from tapewatch.workspace import shared_folder
from tests.compare import assert_same_rows
from tests.rows import alert, at, execution, make_dataframe, message, quote

DAY_MS = 86_400_000


def list_data_files(folder: Path, partition: str = "*") -> set[Path]:
    return set(folder.glob(f"*={partition}/*.parquet"))


def market(spark, executions, quotes):
    return make_dataframe(spark, "trade_executions", executions), make_dataframe(
        spark, "market_quotes", quotes
    )


def test_rerun_overwrites_only_target_date_partitions(spark, tmp_path):
    history_path = str(tmp_path / "history")

    def detect_and_read_event_ids(executions, quotes):
        target_dates = [
            row["execution_time"] and row["execution_time"].date() for row in executions
        ]
        detect_into_history(
            *market(spark, executions, quotes), history_path, owned=target_dates
        )
        return sorted(
            row.event_id for row in read_history(spark, history_path).collect()
        )

    daily_executions = [
        execution("A", n * DAY_MS, execution_id=str(n)) for n in range(3)
    ]
    null_time_execution = execution("A", None, execution_id="untimed")
    all_event_ids = ["NOQ-0", "NOQ-1", "NOQ-2", "NOQ-untimed"]
    assert (
        detect_and_read_event_ids([*daily_executions, null_time_execution], [])
        == all_event_ids
    )
    assert (
        detect_and_read_event_ids([*daily_executions[1:], null_time_execution], [])
        == all_event_ids
    )
    assert detect_and_read_event_ids(daily_executions[1:], [quote("A", DAY_MS)]) == [
        "NOQ-0",
        "NOQ-2",
        "NOQ-untimed",
    ]


@pytest.mark.parametrize("write", [detect_into_history, correct_history])
def test_redelivery_and_midnight_spike_preserve_other_partitions(
    spark, tmp_path, write
):
    history_path = tmp_path / "history"
    midnight_ms = DAY_MS + 14 * 3_600_000
    existing = [
        execution("A", ms, execution_id=n) for ms in (0, 2 * DAY_MS, None) for n in "ab"
    ]
    detect_into_history(*market(spark, existing, []), str(history_path))
    original_files = list_data_files(history_path)

    incoming = [
        *[execution("B", midnight_ms - 1)] * 21,
        execution("A", None, execution_id="c"),
    ]
    for _ in range(2):
        write(
            *market(spark, [existing[0], *incoming], []),
            str(history_path),
            owned=[at(DAY_MS).date()],
        )
    expected = detect(*market(spark, existing + incoming, [])).collect()
    assert_same_rows(read_history(spark, str(history_path)).collect(), expected)
    assert original_files < list_data_files(history_path)


def test_per_date_detection_matches_full_run(spark, harsh, tmp_path):
    market_dfs = tables.load_market(spark, harsh)
    history_path = str(tmp_path / "history")
    expected = detect(*market_dfs).collect()
    for event_date in {row.event_time and row.event_time.date() for row in expected}:
        detect_for_date(*market_dfs, history_path, event_date)
    assert_same_rows(read_history(spark, history_path).collect(), expected)


def test_corrections_are_idempotent_and_rewrite_only_changed_partitions(
    spark, tmp_path
):
    history_path = tmp_path / "history"
    executions = [execution("A", n * DAY_MS, "105.00") for n in range(3)]
    detect_into_history(*market(spark, executions, []), str(history_path))
    unchanged_files = list_data_files(history_path, "2024-01-03")
    complete_market = market(
        spark, executions, [quote("A", 0), quote("A", DAY_MS, "105.00", "105.00")]
    )

    apply_corrections = partial(
        correct_history, *complete_market, str(history_path), owned=ALL_DATES
    )
    corrections_df = apply_corrections().select("event_id", "correction", "copies")
    assert_same_rows(
        corrections_df.collect(), [("NOQ-e", "retract", 1)] * 2 + [("PDEV-e", "add", 1)]
    )
    assert_same_rows(
        read_history(spark, str(history_path)).collect(),
        detect(*complete_market).collect(),
    )
    corrected_files = list_data_files(history_path)
    assert unchanged_files and unchanged_files < corrected_files
    assert (
        apply_corrections().isEmpty()
        and list_data_files(history_path) == corrected_files
    )


def test_triage_replay_adds_no_duplicates(spark, tmp_path):
    for _ in range(2):
        replay_triage(
            make_dataframe(spark, "fraud_alerts", [alert("a"), alert("b")]),
            str(tmp_path),
        )
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_interrupted_merge_completes_on_retry(spark, tmp_path, monkeypatch):
    archive_path = tmp_path / "archive"
    quarantine_path = str(tmp_path / "quarantine")
    existing = [
        execution("A", ms, "1.00", execution_id)
        for execution_id, ms in (("old", 0), ("kept", DAY_MS))
    ]
    existing += [execution("A", DAY_MS, "1.00", "fixed"), execution(None, 0)]
    initialize_archive(
        make_dataframe(spark, "trade_executions", existing),
        str(archive_path),
        quarantine_path,
    )
    first_day_files = list_data_files(archive_path, "2024-01-01")
    payloads = [
        existing[0],
        execution("A", DAY_MS, "2.00", "fixed"),
        execution("A", 2 * DAY_MS),
        "{",
    ]
    session_df = make_dataframe(
        spark, "execution_messages", [message(payload) for payload in payloads]
    )

    def simulate_interrupted_write(df, table, partition):
        for file in list_data_files(archive_path, "2024-01-02"):
            file.write_bytes(b"made-up damage from a replacement that never finished")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, "replace_partitions", simulate_interrupted_write)
        merge_session(session_df, "monday", str(archive_path), quarantine_path)
    merge_session(session_df, "monday", str(archive_path), quarantine_path)

    trades = read_archive(spark, str(archive_path), "monday").collect()
    assert sorted(
        (row.execution_id, row.execution_price, row.merge_result) for row in trades
    ) == [
        ("e", 100, "inserted"),
        ("fixed", 2, "updated"),
        ("kept", 1, "unchanged"),
        ("old", 1, "unchanged"),
    ]
    merged_files = list_data_files(archive_path)
    merge_session(session_df, "monday", str(archive_path), quarantine_path)
    assert first_day_files < merged_files == list_data_files(archive_path)
    reasons = spark.read.parquet(quarantine_path).select("reason").collect()
    assert sorted(reasons) == [("missing_key",), ("not_object",)]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    table_path = str(tmp_path)
    tables.upsert(
        spark.range(100).selectExpr("id", "'old' AS value"), table_path, "id", buckets=4
    )
    original_files = list_data_files(tmp_path)
    tables.upsert(
        spark.range(1).selectExpr("id", "'new' AS value"), table_path, "id", buckets=9
    )
    assert (
        len(original_files) == 4
        and len(original_files & list_data_files(tmp_path)) == 3
    )
    value_counts = spark.read.parquet(table_path).groupBy("value").count().collect()
    assert dict(value_counts) == {"old": 99, "new": 1}


def test_reader_advances_offset_and_skips_commit_on_empty_read(spark, tmp_path):
    commits_path = str(tmp_path / "commits")
    messages = [message(alert("a")), message(None), message("{}")]

    def read_log(message_count):
        messages_df = make_dataframe(spark, "alert_messages", messages[:message_count])
        page_df = AlertLogReader("desk", commits_path, str(tmp_path / "inbox")).read(
            messages_df
        )
        return sorted(page_df.select("msg_offset", "readable").collect())

    assert [read_log(2), read_log(2), read_log(3)] == [
        [(0, True), (1, False)],
        [],
        [(2, True)],
    ]
    committed_offsets = (
        spark.read.parquet(commits_path).select("commit_id", "last_offset").collect()
    )
    assert sorted(committed_offsets) == [(1, 1), (2, 2)]


def test_interrupted_page_is_redelivered_and_consumer_groups_are_isolated(
    spark, tmp_path
):
    commits_path = str(tmp_path / "commits")
    messages_df = make_dataframe(spark, "alert_messages", [message(alert("a"))] * 5)
    desk, audit = (
        AlertLogReader(group, commits_path, str(tmp_path / "inbox"))
        for group in ("desk", "audit")
    )
    with pytest.raises(KeyboardInterrupt), desk.reading(messages_df, 2):
        raise KeyboardInterrupt
    pages = [
        desk.read(messages_df, 2),
        audit.read(messages_df, 3),
        desk.read(messages_df, 2),
    ]
    offsets = [sorted(row.msg_offset for row in page_df.collect()) for page_df in pages]
    assert offsets == [[0, 1], [0, 1, 2], [2, 3]]
    remaining_df, empty_df = (
        read_pages(messages_df, commits_path, str(tmp_path / "all"), None)
        for _ in range(2)
    )
    assert sorted(row[:3] for row in remaining_df.collect()) == [
        ("audit", 3, 4),
        ("audit", 4, 4),
        ("desk", 4, 4),
    ]
    assert empty_df.isEmpty() and spark.read.parquet(commits_path).count() == 5


def test_double_buffered_value_falls_back_after_truncated_write(spark, tmp_path):
    buffered_value = DoubleBufferedValue(spark, str(tmp_path / "note"), "first")
    for value in ("second", "third"):
        buffered_value.save(value)
    assert DoubleBufferedValue(spark, str(tmp_path / "note"), "first").value == "third"
    (tmp_path / "note-even").write_text('[2, "th')
    assert DoubleBufferedValue(spark, str(tmp_path / "note"), "first").value == "second"


def test_folder_log_offsets_are_unique_and_increasing(spark, tmp_path):
    for batch_name in ("a", "b", "b", "c"):
        messages_df = spark.range(50).selectExpr(
            "string(NULL) AS msg_key", f"'{batch_name}' AS payload"
        )
        FolderLog(str(tmp_path)).append(messages_df, batch_name)
    log_rows = FolderLog(str(tmp_path)).read(spark).orderBy("msg_offset").collect()
    assert "".join(row.payload for row in log_rows) == "a" * 50 + "b" * 50 + "c" * 50
    assert len({row.msg_offset for row in log_rows}) == 150


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
