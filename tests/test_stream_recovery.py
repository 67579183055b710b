"""Each streaming job, fed in pieces and made to replay a micro-batch, ends where one pass does."""

import json
import random
import time
from collections.abc import Callable
from datetime import timedelta
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewatch.functions.times import SECOND
from tapewatch.schemas import (
    ALERT,
    EXECUTION,
    LEDGER_ENTRY_SCHEMA,
    QUOTE,
    TABLE_SCHEMAS,
)
from tapewatch.sources.logs import FolderLog
from tapewatch.sources.senders import OutageSender
from tapewatch.sources.tables import append_once, load, read_output
from tapewatch.streaming import (
    cases,
    detection,
    escalation,
    ingest,
    intake,
    lateness,
    mid_jumps,
    quote_tables,
    resends,
    surveillance,
    triage,
    windows,
)
from tapewatch.streaming.job import Mode, StreamJob
from tests.compare import assert_matches_sql
from tests.rows import OPENING_TIME, Inbox, alert, message
from tests.test_against_sql import EXPECTED_SQL

# Each input is cut in an order that makes no row of a later piece late.
QUOTES = {QUOTE.table: "quote_time"}
EXECUTIONS = {EXECUTION.table: "execution_time"}
ALERTS = {ALERT.table: "event_time"}


class JobContext(NamedTuple):
    spark: SparkSession
    job: StreamJob
    inboxes: list[Inbox]
    data_dir: str
    output: str

    @property
    def streams(self) -> list[DataFrame]:
        return [inbox.stream(self.job) for inbox in self.inboxes]

    @property
    def logs(self) -> list[FolderLog]:
        return [inbox.log for inbox in self.inboxes]

    def table(self, name: str) -> str:
        return f"{self.output}-{name}"

    def result(self, schema: StructType) -> Callable[[], DataFrame]:
        return lambda: read_output(self.spark, self.output, schema)

    def destinations(
        self, outcomes: str, ledger: str | None = None
    ) -> triage.Destinations:
        outages = load(self.spark, self.data_dir, "receiver_outages")
        sender = (
            OutageSender.never_recording(outages) if ledger else OutageSender(outages)
        )
        return triage.Destinations(sender, outcomes, self.table("quarantine"), ledger)


def make_append_starter(query):
    def start(run):
        rows = query(run.job, *run.streams)
        run.job.append("view", rows, run.output)
        return run.result(rows.schema)

    return start


def make_writer_starter(start_job, schema):
    def start(run):
        start_job(run.job, *run.streams, run.output)
        return run.result(schema)

    return start


def ingested(run):
    ingest.start_ingest(run.job, *run.logs, QUOTE, run.output, run.table("quarantine"))
    return run.result(TABLE_SCHEMAS[QUOTE.table][:-1])


def late_counts(run):
    lateness.start_late_counts(run.job, *run.streams, run.output)
    return lambda: lateness.late_counts(run.spark, run.output)


def deduplicated(run):
    resends.start_deduplication(run.job, *run.streams, run.output, run.table("untimed"))
    return run.result(EXECUTION.schema)


def case_table(run):
    history = load(run.spark, run.data_dir, ALERT.table)
    cases.start_cases(
        run.job, history, *run.logs, run.output, run.table("quarantine"), max_parts=1
    )
    return lambda: cases.read_cases(run.spark, run.output)


def cycles(run):
    triage.start_cycle_triage(run.job, *run.logs, run.destinations(run.output))
    return lambda: run.result(triage.OUTCOME_SCHEMA)().drop("error_text")


def requests(run):
    ledger = run.table("ledger")
    append_once(load(run.spark, run.data_dir, "notification_ledger"), ledger, "opening")
    intake.start_intake(
        run.job, *run.streams, ledger, run.output, run.table("quarantine")
    )
    return lambda: intake.with_ledger_entry_count(
        run.result(intake.ACKNOWLEDGEMENT_SCHEMA)(),
        read_output(run.spark, ledger, LEDGER_ENTRY_SCHEMA),
    )


def all_stages(run):
    destinations = run.destinations(run.table("outcomes"), ledger=run.output)
    alert_log = FolderLog(run.table("alerts"))
    surveillance.start_surveillance(run.job, *run.logs, alert_log, destinations)
    return run.result(LEDGER_ENTRY_SCHEMA)


JOBS = {
    "detect_alerts_batch": (
        make_writer_starter(detection.start_rules, ALERT.schema),
        EXECUTIONS | QUOTES,
    ),
    "execution_quote_matches_stream": (
        make_writer_starter(detection.start_quote_matches, detection.MATCH_SCHEMA),
        EXECUTIONS | QUOTES,
    ),
    "quote_window_counts_stream": (
        make_append_starter(windows.quote_window_counts),
        QUOTES,
    ),
    "price_bars_stream": (make_append_starter(windows.price_bars), EXECUTIONS),
    "mid_jump_stream": (
        make_writer_starter(mid_jumps.start_mid_jumps, mid_jumps.JUMP_SCHEMA),
        QUOTES,
    ),
    "alert_incidents_stream": (make_append_starter(escalation.incidents), ALERTS),
    "spike_then_deviation_stream": (
        make_writer_starter(
            escalation.start_spike_escalation, escalation.ESCALATED_SPIKE_SCHEMA
        ),
        ALERTS,
    ),
    "urgent_cooldown_stream": (
        make_writer_starter(escalation.start_cooldown, escalation.PASSED_ALERT_SCHEMA),
        {ALERT.table: "msg_offset"},
    ),
    "quote_running_counts_stream": (
        make_writer_starter(
            quote_tables.start_running_counts, quote_tables.RUNNING_COUNT_SCHEMA
        ),
        {QUOTE.table: "quote_id"},
    ),
    "latest_quote_stream": (
        make_writer_starter(
            quote_tables.start_latest_quotes, quote_tables.LATEST_QUOTE_SCHEMA
        ),
        {QUOTE.table: "quote_id"},
    ),
    "late_execution_counts_stream": (late_counts, {EXECUTION.table: "msg_offset"}),
    "execution_dedup_stream": (deduplicated, {EXECUTION.table: "msg_offset"}),
    "quote_ingest_stream": (ingested, {QUOTE.raw_table: "msg_offset"}),
    "alert_case_upsert": (case_table, {ALERT.raw_table: "arrived_at"}),
    "triage_cycles_stream": (cycles, {ALERT.raw_table: "msg_offset"}),
    "notification_intake": (requests, {"notification_requests": "request_id"}),
}


class MadeUpCrash(Exception):
    pass


def crash_after_each_batch(job: StreamJob) -> None:
    """Make the job stop after a micro-batch has written everything, but before it is committed."""
    each_batch = job.each_batch

    def crashing(name, rows, handle, **options):
        def handle_then_crash(batch_rows, batch):
            handle(batch_rows, batch)
            marker = Path(job.folder, f"crashed-{batch.part}")
            if batch.number and not marker.exists():
                marker.touch()
                raise MadeUpCrash

        each_batch(name, rows, handle_then_crash, **options)

    job.each_batch = crashing


def run_with_restarts(spark, folder, data_dir, inboxes, start, mode, **options):
    options.setdefault("idle_after", 2**60)
    while True:
        try:
            with StreamJob(spark, str(folder / "job"), mode, **options) as job:
                crash_after_each_batch(job)
                result = start(
                    JobContext(spark, job, inboxes, data_dir, str(folder / "output"))
                )
            return result
        except Exception as error:
            if MadeUpCrash.__name__ not in str(error):
                raise


@pytest.mark.parametrize("name", JOBS)
def test_pieces_and_replays_change_nothing(spark, harsh, tmp_path, name):
    start, orders = JOBS[name]
    inboxes = [Inbox(tmp_path, table) for table in orders]
    tables = [
        pq.read_table(f"{harsh}/{table}.parquet").sort_by(by)
        for table, by in orders.items()
    ]
    for inbox, rows in zip(inboxes, tables, strict=True):
        inbox.deliver(rows[: len(rows) // 2])
    run_with_restarts(spark, tmp_path, harsh, inboxes, start, Mode.ONCE)
    for inbox, rows in zip(inboxes, tables, strict=True):
        inbox.deliver(rows[len(rows) // 2 :])
    result = run_with_restarts(spark, tmp_path, harsh, inboxes, start, Mode.BACKLOG)
    assert_matches_sql(result(), EXPECTED_SQL[name], harsh)


@pytest.mark.parametrize(
    "name", ["detect_alerts_batch", "mid_jump_stream", "spike_then_deviation_stream"]
)
def test_disorder_across_many_micro_batches_changes_nothing(
    spark, harsh, tmp_path, name
):
    start, orders = JOBS[name]
    inboxes = [Inbox(tmp_path, table) for table in orders]
    chance = random.Random(6)
    for inbox, column in zip(inboxes, orders.values(), strict=True):
        rows = pq.read_table(f"{harsh}/{inbox.table}.parquet").to_pylist()
        rows.sort(
            key=lambda row: (row[column] or OPENING_TIME)
            + timedelta(seconds=5) * chance.random()
        )
        for piece in batched(rows, len(rows) // 8 + 1):
            inbox.deliver(list(piece))
            # Spark takes files in order of their modification times.
            time.sleep(0.02)

    for mode, options in ((Mode.ONCE, {"maxFilesPerTrigger": "1"}), (Mode.BACKLOG, {})):
        for inbox in inboxes:
            inbox.log.options = options
        with StreamJob(spark, str(tmp_path / "job"), mode) as job:
            result = start(
                JobContext(spark, job, inboxes, harsh, str(tmp_path / "output"))
            )
        assert job.late_rows == 0
    assert_matches_sql(result(), EXPECTED_SQL[name], harsh)


@pytest.mark.parametrize(
    "name",
    [
        "detect_alerts_batch",
        "execution_quote_matches_stream",
        "mid_jump_stream",
        "spike_then_deviation_stream",
        "triage_cycles_stream",
    ],
)
def test_a_backlog_may_come_in_small_micro_batches_and_steps(
    spark, harsh, tmp_path, name
):
    start, orders = JOBS[name]
    inboxes = [Inbox(tmp_path, table) for table in orders]
    chance = random.Random(7)
    for inbox in inboxes:
        rows = (
            pq.read_table(f"{harsh}/{inbox.table}.parquet")
            .sort_by("arrived_at")
            .to_pylist()
        )
        if name != "triage_cycles_stream":
            chance.shuffle(rows)
        for piece in batched(rows, len(rows) // 3 + 1):
            inbox.deliver(list(piece))
            time.sleep(0.02)
        inbox.log.options = {"maxFilesPerTrigger": "1"}
    with StreamJob(
        spark, str(tmp_path / "job"), Mode.BACKLOG, rows_per_step=len(rows) // 3
    ) as job:
        result = start(JobContext(spark, job, inboxes, harsh, str(tmp_path / "output")))
    assert_matches_sql(result(), EXPECTED_SQL[name], harsh)
    assert len(list(tmp_path.glob("output/part=*"))) > 1
    assert not [
        *tmp_path.glob("job/checkpoints/*/state"),
        *tmp_path.glob("job/staged/*/part=*"),
    ]


def test_a_crash_in_a_backlog_repeats_one_step(spark, harsh, tmp_path, monkeypatch):
    begun, alerts_of = [], detection._alerts

    def crash_in_the_third(settled, rules):
        begun.append(settled.start)
        if len(begun) == 3:
            raise MadeUpCrash(MadeUpCrash.__name__)
        return alerts_of(settled, rules)

    monkeypatch.setattr(detection, "_alerts", crash_in_the_third)
    start, orders = JOBS["detect_alerts_batch"]
    inboxes = [Inbox(tmp_path, table) for table in orders]
    tables = [pq.read_table(f"{harsh}/{table}.parquet") for table in orders]
    for inbox, rows in zip(inboxes, tables, strict=True):
        inbox.deliver(rows)
    step = sum(map(len, tables)) // 4
    result = run_with_restarts(
        spark, tmp_path, harsh, inboxes, start, Mode.BACKLOG, rows_per_step=step
    )
    assert_matches_sql(result(), EXPECTED_SQL["detect_alerts_batch"], harsh)
    assert begun[2] == begun[3] and len(set(begun)) == len(begun) - 1 > 3


def test_a_pause_in_the_middle_of_a_cycle_changes_nothing(spark, harsh, tmp_path):
    inbox = Inbox(tmp_path, ALERT.raw_table)
    rows = [alert("h"), alert("m", severity="MEDIUM")]
    inbox.deliver([message(row, 1_000) for row in rows])
    for _ in range(2):
        run_with_restarts(
            spark, tmp_path, harsh, [inbox], cycles, Mode.ONCE, idle_after=5 * SECOND
        )
        for note in tmp_path.glob("job/clocks/*/activity"):
            # As if the log had been silent since 1970.
            note.write_text(json.dumps([json.loads(note.read_text())[0], 0, None]))
    inbox.deliver(
        [message(row, 9_000) for row in (rows[0], alert("n", severity="MEDIUM"))]
    )
    result = run_with_restarts(spark, tmp_path, harsh, [inbox], cycles, Mode.BACKLOG)
    assert sorted(row.message for row in result().collect()) == [
        "2 eventos (PRICE_DEVIATION)",
        "PRICE_DEVIATION: text",
    ]


def test_a_small_batch_of_cases_writes_only_its_own(spark, harsh, tmp_path):
    inbox = Inbox(tmp_path, ALERT.raw_table)
    table = tmp_path / "cases"
    history = load(spark, harsh, ALERT.table)
    written = []
    for _ in range(2):
        inbox.deliver([message(alert("new"))] * 2)
        with StreamJob(spark, str(tmp_path / "job")) as job:
            cases.start_cases(
                job, history, inbox.log, str(table), str(tmp_path / "quarantine")
            )
        written.append(set(table.rglob("*.parquet")))
    assert (
        sum(len(pq.ParquetFile(file).read()) for file in written[1] ^ written[0]) == 1
    )
    assert (
        cases.read_cases(spark, str(table)).filter("event_id = 'new'").first().alerts
        == 4
    )


def test_staged_rows_survive_the_loss_of_all_caches(spark, harsh, monkeypatch):
    alerts_of = detection._alerts

    def after_losing_the_cache(settled, rules):
        spark.catalog.clearCache()
        return alerts_of(settled, rules)

    monkeypatch.setattr(detection, "_alerts", after_losing_the_cache)
    alerts = detection.detect_alerts_stream(spark, harsh)
    assert_matches_sql(alerts, EXPECTED_SQL["detect_alerts_stream"], harsh)


def test_all_stages_survive_a_crash_and_a_rerun(spark, harsh, tmp_path):
    inboxes = [Inbox(tmp_path, record.raw_table) for record in (EXECUTION, QUOTE)]
    for inbox in inboxes:
        inbox.deliver(pq.read_table(f"{harsh}/{inbox.table}.parquet"))
    for _ in range(2):
        result = run_with_restarts(
            spark, tmp_path, harsh, inboxes, all_stages, Mode.BACKLOG
        )
    assert_matches_sql(result(), EXPECTED_SQL["market_to_ledger"], harsh)

    quarantine = spark.read.parquet(str(tmp_path / "output-quarantine")).drop("part")
    from_feeds = (
        f"FROM ({EXPECTED_SQL['rejected_messages']}) WHERE log_name <> 'alert_messages'"
    )
    assert_matches_sql(quarantine.filter("reason <> 'missing_key'"), from_feeds, harsh)
    alert_log = FolderLog(str(tmp_path / "output-alerts"))
    untimed = detection.read_logged_alerts(spark, alert_log).filter(
        "event_time IS NULL"
    )
    assert quarantine.filter("reason = 'missing_key'").count() == untimed.count() > 0
