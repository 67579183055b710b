"""Batch replay of triage over stored alerts: notifications, routing, and pagination delays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import (
    SECOND,
    floor_div,
    from_micros,
    to_micros,
    millis_between,
    period_index,
)
from tapewatch.operators.ordered import assign_row_numbers, running, cumulative
from tapewatch.operators.rules import is_high_severity
from tapewatch.operators.triage import (
    CYCLE_LENGTH,
    PAGE_SIZE,
    arrival_precedence,
    deduplicate_alerts,
    with_cycle_end,
    triage,
)
from tapewatch.schemas import ALERT, CYCLE_NOTIFICATION_SCHEMA, NOTIFICATION_SCHEMA
from tapewatch.sources.tables import load, read_output, replace_partitions
from tapewatch.workspace import new_workspace


def replay_triage(alerts: DataFrame, table: str, cycle: int = CYCLE_LENGTH) -> None:
    """Triage in arrival-time cycles and overwrite the affected date partitions of ``table``."""
    notifications = triage(with_cycle_end(alerts, length=cycle), arrival_precedence())
    with_date = notifications.withColumn(
        "cycle_date", from_micros(to_micros("cycle_end") - cycle).cast("date")
    )
    replace_partitions(with_date.hint("rebalance", "cycle_date"), table, "cycle_date")


def triage_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage the stored alerts in 15-second cycles, then write and return the notifications."""
    table = f"{new_workspace(spark, 'triage')}/notifications"
    replay_triage(load(spark, data_dir, ALERT.table), table)
    return read_output(spark, table, CYCLE_NOTIFICATION_SCHEMA)


def triage_in_pages(
    alerts: DataFrame, page_size: int = PAGE_SIZE, cycle: int = CYCLE_LENGTH
) -> DataFrame:
    """Triage a backlog at one page per cycle, starting from its last arrival time.

    All pages are computed in parallel.
    """
    (last_second,) = alerts.agg(F.max(period_index("arrived_at", SECOND))).first()
    start = (last_second or 0) * SECOND
    numbered, _ = assign_row_numbers(
        alerts.drop("event_time", "arrived_at"), ["msg_offset"], "place"
    )
    page_no = floor_div(F.col("place") - 1, page_size) + 1
    paged = numbered.withColumn("cycle_end", from_micros(page_no * cycle + start))
    return triage(paged, arrival_precedence()).select(
        floor_div(to_micros("cycle_end") - start, cycle).alias("page_no"),
        *NOTIFICATION_SCHEMA.fieldNames(),
    )


def paged_backlog_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications produced by triaging the stored alerts in pages of 50."""
    return triage_in_pages(load(spark, data_dir, ALERT.table))


def compute_read_delays(
    alerts: DataFrame, page_size: int = PAGE_SIZE, cycle: int = CYCLE_LENGTH
) -> DataFrame:
    """Compute each alert's read time and queueing delay for a reader polling one page per cycle.

    Each poll has ``page_size`` consecutively numbered slots. An alert gets the slot after the
    previous alert's, or the first slot of its earliest eligible poll if that is later. Its slot
    minus its queue position is therefore a running maximum, which avoids simulating the queue.
    """
    queue, _ = assign_row_numbers(
        alerts.select("msg_offset", "arrived_at"), ["arrived_at", "msg_offset"], "place"
    )
    earliest_slot = (period_index("arrived_at", cycle) + 1) * page_size
    scheduled = running(
        queue,
        blocks=[F.shiftright("place", 17)],
        order=["place"],
        lead=cumulative(F.max, earliest_slot - F.col("place")),
    )
    read_at = from_micros(floor_div(F.col("place") + F.col("lead"), page_size) * cycle)
    return scheduled.withColumn("read_at", read_at).select(
        "msg_offset",
        "read_at",
        millis_between("arrived_at", "read_at").alias("wait_ms"),
    )


def alert_read_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored alert's queueing delay when polling 50 alerts every 15 seconds."""
    return compute_read_delays(load(spark, data_dir, ALERT.table))


def summarize_cycles(alerts: DataFrame, cycle: int = CYCLE_LENGTH) -> DataFrame:
    """Count the alerts read, duplicates dropped and notifications created per cycle."""
    per_security = (
        deduplicate_alerts(
            with_cycle_end(alerts, length=cycle),
            arrival_precedence(),
            ["security_id", "severity"],
        )
        .groupBy("cycle_end", "security_id")
        .agg(
            F.sum("copies").alias("read"),
            F.count("*").alias("kept"),
            F.count_if(is_high_severity()).alias("urgent"),
        )
    )
    urgent_count = F.sum("urgent")
    digest_count = F.count_if(F.col("kept") > F.col("urgent"))
    return per_security.groupBy("cycle_end").agg(
        F.sum("read").alias("alerts_read"),
        F.sum(F.col("read") - F.col("kept")).alias("repeats_dropped"),
        urgent_count.alias("urgent_notifications"),
        digest_count.alias("digests"),
        (urgent_count + digest_count).alias("actions"),
    )


def triage_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each 15-second triage cycle over the stored alerts."""
    return summarize_cycles(load(spark, data_dir, ALERT.table))


def audit_routing(alerts: DataFrame, cycle: int = CYCLE_LENGTH) -> DataFrame:
    """Report how triage routes each alert.

    ``hidden_high`` flags a ``HIGH`` alert dropped as a duplicate of a lower-severity one.
    ``notified_before`` flags a retained alert whose id was already seen in an earlier cycle.
    """
    # Wrap the id in a struct to make the join null-safe.
    keyed_alerts = with_cycle_end(alerts, length=cycle).select(
        "msg_offset",
        "cycle_end",
        F.struct("event_id").alias("id"),
        is_high_severity().alias("high"),
    )
    deduplicated = (
        keyed_alerts.groupBy("cycle_end", "id")
        .agg(
            F.min("msg_offset").alias("kept_offset"),
            F.min_by("high", "msg_offset").alias("kept_high"),
        )
        .withColumn("first_cycle", F.min("cycle_end").over(Window.partitionBy("id")))
    )
    is_duplicate = F.col("msg_offset") != F.col("kept_offset")
    is_high = F.col("high")
    return keyed_alerts.join(deduplicated, ["cycle_end", "id"]).select(
        "msg_offset",
        "cycle_end",
        "kept_offset",
        F.when(is_duplicate, "repeat")
        .when(is_high, "urgent")
        .otherwise("digest")
        .alias("route"),
        (is_duplicate & is_high & ~F.col("kept_high")).alias("hidden_high"),
        (~is_duplicate & (F.col("first_cycle") < F.col("cycle_end"))).alias(
            "notified_before"
        ),
    )


def alert_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each stored alert is routed in 15-second triage cycles."""
    return audit_routing(load(spark, data_dir, ALERT.table))
