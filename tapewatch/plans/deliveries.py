"""Delivery jobs: status labels, ledger listing, reconciliation, retries and outage detection."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import from_micros, now
from tapewatch.operators.delivery import action_text, deliver, ledger_entries, outcome
from tapewatch.operators.ordered import assign_row_numbers, over_following, running
from tapewatch.operators.rules import is_high_severity
from tapewatch.schemas import LEDGER_ENTRY_SCHEMA, NOTIFICATION_SCHEMA
from tapewatch.sources.senders import HTTP_OK, Sender, accept_all
from tapewatch.sources.tables import append_once, load, read_output
from tapewatch.workspace import materialize, new_workspace


def label_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts and label each with its outcome and operator log message."""
    deduplicated = attempts.select(
        "attempt_id", "alert_id", "status_code", "error_text"
    ).distinct()
    return deduplicated.select(
        "attempt_id",
        "alert_id",
        outcome().alias("outcome"),
        action_text().alias("action_text"),
    )


def delivery_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored attempt as sent, an HTTP failure or a transport failure."""
    return label_attempts(load(spark, data_dir, "delivery_attempts"))


def listing(ledger: DataFrame) -> DataFrame:
    """Number the ledger entries in arrival order and add the total entry count."""
    entries, total = assign_row_numbers(
        ledger, ["received_at", *NOTIFICATION_SCHEMA.fieldNames()], "entry_no"
    )
    total_entries = F.lit(total).cast("long").alias("total_entries")
    return entries.select("entry_no", *LEDGER_ENTRY_SCHEMA.fieldNames(), total_entries)


def ledger_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ledger entries, numbered in arrival order."""
    return listing(load(spark, data_dir, "notification_ledger"))


def reconcile_deliveries(attempts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile the sender's confirmed deliveries with the ledger entries per notification id."""
    deduplicated = attempts.select("attempt_id", "alert_id", "status_code").distinct()
    counts = (
        deduplicated.unionByName(ledger.select("alert_id"), allowMissingColumns=True)
        .groupBy("alert_id")
        .agg(
            F.count("attempt_id").alias("attempts"),
            F.count_if(F.col("status_code") == HTTP_OK).alias("confirmed"),
            F.count_if(F.col("attempt_id").isNull()).alias("ledger_entries"),
        )
    )
    confirmed_count = F.col("confirmed")
    ledger_count = F.col("ledger_entries")
    finding = (
        F.when(F.col("attempts") == 0, "unsolicited")
        .when((confirmed_count == 0) & (ledger_count == 0), "undelivered")
        .when(ledger_count < confirmed_count, "lost")
        .when(ledger_count > confirmed_count, "surplus")
        .otherwise("matched")
    )
    return counts.withColumn("finding", finding)


def delivery_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored delivery attempts with the stored ledger."""
    attempts = load(spark, data_dir, "delivery_attempts")
    return reconcile_deliveries(attempts, load(spark, data_dir, "notification_ledger"))


def get_pending_notifications(attempts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest payload of each notification attempted but never confirmed or recorded."""
    undelivered = reconcile_deliveries(attempts, ledger).filter(
        F.col("finding") == "undelivered"
    )
    failed_attempts = attempts.filter(~F.col("status_code").eqNullSafe(HTTP_OK))
    payload = F.struct("severity", "message", "security_id")
    latest_payload = F.max_by(payload, F.struct("sent_at", "attempt_id")).alias("last")
    return (
        failed_attempts.groupBy("alert_id")
        .agg(latest_payload)
        .join(undelivered, "alert_id")
        .select("alert_id", "last.*", F.col("attempts").alias("failed_attempts"))
    )


def resend(
    attempts: DataFrame,
    sender: Sender,
    ledger_path: str,
    outcomes_path: str,
    run_id: str | None = None,
) -> DataFrame:
    """Resend pending notifications, append accepted ones to the ledger and return the outcomes.

    Rerun with the same ``run_id`` to resume an interrupted run from its stored outcomes.
    """
    batch_id = f"resend-{run_id or uuid.uuid4().hex}"
    ledger = read_output(attempts.sparkSession, ledger_path, LEDGER_ENTRY_SCHEMA)
    outcomes = deliver(
        materialize(get_pending_notifications(attempts, ledger)),
        sender,
        outcomes_path,
        batch_id,
    )
    append_once(
        ledger_entries(outcomes, from_micros(F.lit(now()))), ledger_path, batch_id
    )
    return outcomes


def resend_failed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a resend of undelivered notifications, writing to a copy of the stored ledger."""
    workspace = new_workspace(spark, "resend")
    append_once(
        load(spark, data_dir, "notification_ledger"), f"{workspace}/ledger", "opening"
    )
    attempts = load(spark, data_dir, "delivery_attempts")
    outcomes = resend(
        attempts, accept_all, f"{workspace}/ledger", f"{workspace}/outcomes"
    )
    return outcomes.select(
        *NOTIFICATION_SCHEMA.fieldNames(), "failed_attempts", "outcome"
    )


def find_failure_runs(attempts: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of consecutive failed attempts, using the next success as the grouping key."""
    succeeded = F.col("status_code").eqNullSafe(HTTP_OK).alias("succeeded")
    results = attempts.select(
        "sent_at", "attempt_id", succeeded, is_high_severity().alias("high")
    )
    numbered, _ = assign_row_numbers(
        results.distinct(), ["sent_at", "attempt_id"], "place"
    )
    with_recovery = running(
        numbered,
        blocks=[F.shiftright("place", 17)],
        order=["place"],
        recovery=over_following(
            F.min, F.when(F.col("succeeded"), F.struct("place", "sent_at"))
        ),
    )
    return (
        with_recovery.filter(~F.col("succeeded"))
        .groupBy("recovery")
        .agg(
            F.min_by("attempt_id", "place").alias("first_attempt_id"),
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            F.count("*").alias("failed_attempts"),
            F.count_if("high").alias("failed_high"),
            F.col("recovery.sent_at").alias("recovered_at"),
        )
        .filter(F.col("failed_attempts") >= min_failures)
        .drop("recovery")
    )


def delivery_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer receiver outages from three or more consecutive failures in the stored attempts."""
    return find_failure_runs(load(spark, data_dir, "delivery_attempts"))
