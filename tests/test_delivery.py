"""Tests for notification delivery and incremental triage. No test opens a network connection."""

import http.client
import json
import threading
import time
from unittest.mock import Mock

import pytest

from tapewatch.functions.times import MILLISECOND, SECOND
from tapewatch.operators.delivery import deliver
from tapewatch.plans.deliveries import resend
from tapewatch.schemas import LEDGER_ENTRY_SCHEMA, NOTIFICATION_SCHEMA
from tapewatch.sources.senders import HttpSender, accept_all, kept_alive
from tapewatch.sources.tables import append_once, load, read_output
from tapewatch.streaming.job import Mode, StreamJob
from tapewatch.streaming.triage import (
    OUTCOME_SCHEMA,
    Destinations,
    start_cycle_triage,
    start_single_triage,
)
from tests.rows import Inbox, alert, message

# Dummy URL; the reserved .invalid TLD never resolves.
URL = "http://receiver.invalid/alerts"


def recording_sender(log_path: str) -> HttpSender:
    """Return a fake sender that logs each POST to a file and uses its message as the status."""

    def post(url, body, timeout):
        with open(log_path, "a") as log_file:
            log_file.write(json.dumps([url, timeout, json.loads(body)]) + "\n")
        if json.loads(body)["message"] == "silence":
            raise TimeoutError("timed out")
        return int(json.loads(body)["message"])

    return HttpSender(URL, post=post)


def test_valid_notifications_are_posted_once_in_severity_order(spark, tmp_path):
    rows = [
        ("digest", "MEDIUM", "200", "A"),
        ("created", "HIGH", "201", "A"),
        ("lost", "HIGH", "silence", "A"),
        ("nameless", "HIGH", "200", None),
    ]
    log_path = tmp_path / "journal"
    notifications = spark.createDataFrame(rows, NOTIFICATION_SCHEMA)
    sender = recording_sender(str(log_path))
    for _ in range(2):
        outcomes = deliver(notifications, sender, str(tmp_path / "out"), "one")
    assert {row.alert_id: row[4:] for row in outcomes.collect()} == {
        "digest": (200, None, "sent", "Alerta digest enviado"),
        "created": (201, None, "http_failure", "Falha 201 em created"),
        "lost": (
            None,
            "timed out",
            "transport_failure",
            "Falha ao enviar lost: timed out",
        ),
        "nameless": (None, None, "invalid", None),
    }
    posts = [json.loads(line) for line in log_path.read_text().splitlines()]
    assert [body["severity"] for _, _, body in posts] == ["HIGH", "HIGH", "MEDIUM"]
    assert posts[-1] == [
        URL,
        5.0,
        dict(zip(NOTIFICATION_SCHEMA.fieldNames(), rows[0], strict=True)),
    ]


def test_task_retry_writes_one_outcome_per_notification(spark, tmp_path):
    failure_marker = tmp_path / "died"

    def post(url, body, timeout):
        if json.loads(body)["alert_id"] == "3" and not failure_marker.exists():
            failure_marker.touch()
            raise MemoryError("made-up loss of the task")
        return 200

    notifications = spark.createDataFrame(
        [(n, "HIGH", "", "") for n in "012345"], NOTIFICATION_SCHEMA
    )
    sender = HttpSender(URL, lanes=2, post=post)
    outcomes = deliver(notifications, sender, str(tmp_path / "out"), "one").collect()
    assert failure_marker.exists()
    assert sorted((row.alert_id, row.outcome) for row in outcomes) == [
        (n, "sent") for n in "012345"
    ]


def test_posts_reuse_connection_and_return_any_status_code(monkeypatch):
    connection_cls = Mock()
    connection = connection_cls.return_value
    connection.sock = None
    connection.getresponse.side_effect = [
        Mock(status=200),
        Mock(status=503),
        TimeoutError,
    ]
    monkeypatch.setattr(http.client, "HTTPConnection", connection_cls)
    with kept_alive() as post:
        assert [post(URL, b"{}", 5.0) for _ in range(2)] == [200, 503]
        connection.close.assert_not_called()
        with pytest.raises(TimeoutError):
            post(URL, b"{}", 5.0)
        connection.close.assert_called_once()
    connection_cls.assert_called_once_with("receiver.invalid", timeout=5.0)
    headers = {"Content-Type": "application/json"}
    connection.request.assert_called_with("POST", "/alerts", b"{}", headers)


def test_task_posts_from_bounded_thread_pool(spark):
    def post(url, body, timeout):
        time.sleep(0.1)
        return threading.get_native_id()

    df = spark.createDataFrame(
        [(str(n), "HIGH", "", "") for n in range(20)], NOTIFICATION_SCHEMA
    )
    responses = HttpSender(URL, lanes=1, connections=4, post=post)(df).collect()
    assert len({row.status_code for row in responses}) == 4


def test_resend_is_idempotent(spark, harsh, tmp_path):
    ledger = str(tmp_path / "ledger")
    attempts = load(spark, harsh, "delivery_attempts")
    initial_count = append_once(
        load(spark, harsh, "notification_ledger"), ledger, "opening"
    ).count()
    runs = [
        resend(attempts, accept_all, ledger, str(tmp_path / "out")) for _ in range(2)
    ]
    sent_counts = [outcomes.filter("outcome = 'sent'").count() for outcomes in runs]
    assert sent_counts[0] > 0 and sent_counts[1] == 0
    assert (
        read_output(spark, ledger, LEDGER_ENTRY_SCHEMA).count()
        == initial_count + sent_counts[0]
    )


def test_single_triage_reads_only_new_messages(spark, tmp_path):
    inbox = Inbox(tmp_path, "alert_messages")
    output_paths = [
        str(tmp_path / name) for name in ("notifications", "quarantine", "reports")
    ]
    alerts = [
        alert("a", severity="MEDIUM"),
        alert("a", severity="HIGH"),
        alert("b", "BBB", kind=None),
        "{made-up damage",
        alert("c", severity=None, kind="VOLUME_SPIKE"),
    ]
    inbox.deliver([message(record, 15_900) for record in alerts])
    for _ in range(2):
        with StreamJob(spark, str(tmp_path / "job")) as job:
            start_single_triage(job, inbox.log, *output_paths)
    assert sorted(
        read_output(spark, output_paths[0], NOTIFICATION_SCHEMA).collect()
    ) == [
        ("ALERT-b", "HIGH", "None: text", "BBB"),
        (
            "DIGEST-AAA-1704103215",
            "MEDIUM",
            "2 eventos (PRICE_DEVIATION, VOLUME_SPIKE)",
            "AAA",
        ),
    ]
    quarantine, reports = map(spark.read.parquet, output_paths[1:])
    assert quarantine.select("msg_offset", "reason").collect() == [(3, "not_object")]
    assert reports.select("alerts_read", "notifications").collect() == [(4, 2)]


def test_live_triage_closes_cycle_when_idle_and_delivers_late_alerts(spark, tmp_path):
    inbox = Inbox(tmp_path, "alert_messages")
    destinations = Destinations(
        accept_all, str(tmp_path / "out"), str(tmp_path / "quarantine")
    )
    timing = {"every": 100 * MILLISECOND, "idle_after": SECOND, "tolerance": 0}

    def read_sent_ids():
        outcomes = read_output(spark, destinations.outcomes, OUTCOME_SCHEMA)
        return sorted(row.alert_id for row in outcomes.collect())

    with StreamJob(spark, str(tmp_path / "job"), Mode.LIVE, **timing) as job:
        start_cycle_triage(job, inbox.log, destinations, cycle=2 * SECOND)
        inbox.deliver([message(alert("first"), 60_000)])
        job.catch_up()
        assert read_sent_ids() == ["ALERT-first"]
        inbox.deliver([message(alert("straggler"), 0)])
        job.catch_up()
        assert read_sent_ids() == ["ALERT-first", "ALERT-straggler"]
        for event_id in ("m", "n"):
            inbox.deliver(
                [
                    message(row, 60_001)
                    for row in (alert("first"), alert(event_id, severity=""))
                ]
            )
            job.catch_up()
        assert len(read_sent_ids()) == len(set(read_sent_ids())) == 4
        job.stop()
