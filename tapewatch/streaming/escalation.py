"""Reduce alert noise with incident sessionization, spike escalation and rate limiting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import MINUTE, SECOND, to_micros
from tapewatch.operators.cooldown import (
    WAIT_SCHEMA,
    aggregate_arrival_instants,
    propagate_cooldowns,
    select_passed_alerts,
)
from tapewatch.operators.interval_join import interval_join
from tapewatch.operators.rules import PRICE_DEVIATION, VOLUME_SPIKE, is_high_severity
from tapewatch.schemas import ALERT, FLAG, LONG, TEXT, TIME, columns
from tapewatch.sources.tables import append_once
from tapewatch.streaming.backlog import run_backlog_job, run_backlog_query
from tapewatch.streaming.carry import BatchStateTable
from tapewatch.streaming.job import MicroBatch, StreamJob
from tapewatch.streaming.settled import Feed, WatermarkStep, start_watermark_query
from tapewatch.workspace import cached

ESCALATED_SPIKE_SCHEMA = columns(
    security_id=TEXT,
    spike_end=TIME,
    price_alert_ids=LONG,
    first_price_time=TIME,
    any_high=FLAG,
)
PASSED_ALERT_SCHEMA = columns(
    msg_offset=LONG, event_id=TEXT, security_id=TEXT, arrived_at=TIME, held_before=LONG
)


def _filter_complete_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter(
        F.col("security_id").isNotNull() & F.col("event_time").isNotNull()
    )


def incidents(job: StreamJob, alerts: DataFrame, quiet: int = MINUTE) -> DataFrame:
    """Sessionize each security's alerts into incidents, split by gaps longer than ``quiet``.

    The job merges sessions before the shuffle, so each security's task receives partial sessions
    rather than individual alerts.
    """
    session = F.session_window("stream_time", f"{quiet} microseconds")
    return (
        job.in_event_time("alerts", _filter_complete_alerts(alerts), "event_time")
        .groupBy("security_id", session)
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("alerts"),
            F.count_if(is_high_severity()).alias("high_alerts"),
            F.array_join(F.sort_array(F.collect_set("fraud_type")), ", ").alias(
                "fraud_types"
            ),
        )
        .drop("session_window")
    )


def alert_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored alerts and group them into incidents with a one-minute session gap."""
    return run_backlog_query(spark, data_dir, incidents, ALERT.table)


def _aggregate_price_alerts(
    spikes: DataFrame, price_alerts: DataFrame, before: int, after: int
) -> DataFrame:
    joined = interval_join(
        spikes.select("security_id", F.col("event_time").alias("spike_end")).distinct(),
        price_alerts.select(
            "security_id", "event_id", "event_time", is_high_severity().alias("high")
        ).distinct(),
        key="security_id",
        left_time="spike_end",
        right_time="event_time",
        before=before,
        after=after,
    )
    return joined.groupBy("security_id", "spike_end").agg(
        F.count_distinct("event_id").alias("price_alert_ids"),
        F.min("event_time").alias("first_price_time"),
        F.bool_or("high").alias("any_high"),
    )


def start_spike_escalation(
    job: StreamJob,
    alerts: DataFrame,
    table: str,
    before: int = 10 * SECOND,
    after: int = MINUTE,
) -> None:
    """Append volume spikes that have price alerts in ``[spike_end - before, spike_end + after]``.

    A spike is evaluated once the watermark passes ``spike_end + after``.
    """
    is_spike = F.col("fraud_type") == VOLUME_SPIKE
    is_price_alert = (F.col("fraud_type") == PRICE_DEVIATION) & F.col(
        "event_id"
    ).isNotNull()

    def process_batch(step: WatermarkStep, batch: MicroBatch) -> None:
        recent_alerts = step.rows("alerts", step.start - before - after, step.end)
        ready_spikes = recent_alerts.filter(
            is_spike & step.holds(to_micros("event_time") + after)
        )
        escalated = _aggregate_price_alerts(
            ready_spikes, recent_alerts.filter(is_price_alert), before, after
        )
        append_once(escalated, table, batch.part, keep_empty=False)

    candidates = (
        _filter_complete_alerts(alerts)
        .filter(is_spike | is_price_alert)
        .drop("details", "arrived_at")
    )
    feeds = {"alerts": Feed(candidates, "event_time")}
    start_watermark_query(
        job, "escalation", feeds, process_batch, period=MINUTE, margin=before + after
    )


def spike_then_deviation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored volume spikes with a price alert during the spike or the next minute."""
    return run_backlog_job(
        spark, data_dir, start_spike_escalation, ESCALATED_SPIKE_SCHEMA, ALERT.table
    )


def start_cooldown(
    job: StreamJob, alerts: DataFrame, table: str, cooldown: int = MINUTE
) -> None:
    """Append ``HIGH`` alerts to ``table``, rate-limited to one per security per ``cooldown``.

    The cooldown is measured in arrival time. Suppressed alerts do not extend it; the next emitted
    alert reports how many were suppressed.
    """
    cooldown_state = BatchStateTable(job, "waits", WAIT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(aggregate_arrival_instants(batch_df, cooldown)) as arrivals:
            state_df = propagate_cooldowns(
                arrivals, cooldown_state.received_by(batch), cooldown
            )
            state_df = cooldown_state.hand_over(state_df, batch)
            append_once(
                select_passed_alerts(arrivals, state_df, cooldown), table, batch.part
            )

    high_severity_alerts = alerts.filter(
        is_high_severity() & F.col("security_id").isNotNull()
    )
    candidates = high_severity_alerts.select(
        "msg_offset", "event_id", "security_id", "arrived_at"
    )
    job.each_batch("cooldown", candidates, process_batch)


def urgent_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored high-severity alerts, rate-limited to one per security per minute."""
    return run_backlog_job(
        spark, data_dir, start_cooldown, PASSED_ALERT_SCHEMA, ALERT.table
    )
