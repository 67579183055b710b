"""Triage an alert log in fixed-length cycles with delivery, or as one batch of unread alerts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewatch.functions.times import HOUR, SECOND, from_micros, to_micros
from tapewatch.operators.decoding import readable, rejects
from tapewatch.operators.delivery import deliver, ledger_entries, split_by_priority
from tapewatch.operators.rules import is_high_severity
from tapewatch.operators.triage import (
    CYCLE_LENGTH,
    arrival_precedence,
    content_precedence,
    with_cycle_end,
    triage,
)
from tapewatch.plans.deliveries import listing
from tapewatch.plans.readers import AlertLogReader, create_reader_copy
from tapewatch.schemas import (
    ALERT,
    RESPONSE_SCHEMA,
    CYCLE_NOTIFICATION_SCHEMA,
    LEDGER_ENTRY_SCHEMA,
    NOTIFICATION_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    columns,
)
from tapewatch.sources.logs import MessageLog
from tapewatch.sources.senders import OutageSender, Sender, accept_all
from tapewatch.sources.tables import (
    append_once_if_nonempty,
    append_once,
    load,
    read_output,
)
from tapewatch.streaming.backlog import open_stored_log
from tapewatch.streaming.carry import BatchStateTable
from tapewatch.streaming.clock import IdlePolicy
from tapewatch.streaming.ingest import read_decoded_stream
from tapewatch.streaming.job import MicroBatch, Mode, StreamJob
from tapewatch.workspace import cached, new_workspace

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = StructType(
    [*CYCLE_NOTIFICATION_SCHEMA, *RESPONSE_SCHEMA, *columns(outcome=TEXT)]
)
_TRIAGED_ID_SCHEMA = columns(cycle_end=TIME, event_id=TEXT)


@dataclass(frozen=True)
class Destinations:
    """Sender and output paths for cycle triage. Accepted notifications go to ``ledger``, if set."""

    sender: Sender
    outcomes: str
    quarantine: str
    ledger: str | None = None

    def send(self, notifications: DataFrame, part: str) -> DataFrame:
        """Deliver and record notifications that have a ``cycle_end``; return their outcomes."""
        outcomes = deliver(notifications, self.sender, self.outcomes, part)
        if self.ledger:
            append_once(ledger_entries(outcomes, F.col("cycle_end")), self.ledger, part)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "outcomes: %s", dict(outcomes.groupBy("outcome").count().collect())
            )
        return outcomes


def _chunk_cycles(sizes: dict[int, int], rows_per_step: int) -> list[tuple[int, int]]:
    """Split cycles into consecutive ``(first, last)`` ranges of about ``rows_per_step`` alerts."""
    cycles = sorted(sizes)
    offsets = dict(zip(cycles, accumulate(map(sizes.get, cycles), initial=0)))
    chunks = [
        list(chunk)
        for _, chunk in groupby(cycles, lambda end: offsets[end] // rows_per_step)
    ]
    return [(chunk[0], chunk[-1]) for chunk in chunks]


def start_cycles(
    job: StreamJob,
    decoded: DataFrame,
    destinations: Destinations,
    time_column: str = "arrived_at",
    cycle: int = CYCLE_LENGTH,
    patience: int = 0,
    disorder: int = 0,
    dedup_ttl: int = HOUR,
) -> None:
    """Triage and deliver a stream of decoded alert messages in epoch-aligned cycles.

    A cycle closes once the log's time passes its end by the job's lateness tolerance plus
    ``disorder``, so the result doesn't depend on micro-batch or run boundaries. Until then its
    alerts are buffered in state. In live jobs only, the log's time advances with the wall clock
    once the log has been idle for ``patience``.

    A watermark would drop any alert that arrives after its cycle closes. Here a late alert is
    dropped only if its ID was already triaged in that cycle; IDs are retained for ``dedup_ttl``.
    Other late alerts are still triaged, and their digests get distinct IDs.
    """
    open_cycles = BatchStateTable(job, "open_cycles", TABLE_SCHEMAS[ALERT.table])
    closed_cycles = BatchStateTable(job, "closed_cycles", _TRIAGED_ID_SCHEMA)
    precedence = (
        arrival_precedence(job.partitions)
        if time_column == "arrived_at"
        else content_precedence()
    )
    end = to_micros("cycle_end")
    triaged_id = F.struct(*_TRIAGED_ID_SCHEMA.fieldNames()).alias("triaged_id")

    def build_notifications(
        alerts: DataFrame, last_closed: Column, batch: MicroBatch
    ) -> DataFrame:
        is_late_digest = ~is_high_severity() & (end <= last_closed)
        alert_id = F.concat_ws(
            "-", "alert_id", F.when(is_late_digest, f"late-{batch.number}")
        )
        return triage(alerts, precedence).withColumn("alert_id", alert_id)

    def close_cycles(
        alerts: DataFrame, sizes: dict[int, int], batch: MicroBatch
    ) -> None:
        seen = closed_cycles.received_by(batch)
        last_closed = seen.agg(F.max(end)).first()[0] if batch.number else None
        retained_ids = seen.union(alerts.select(*seen.columns)).filter(
            end >= max(sizes) - dedup_ttl
        )
        closed_cycles.hand_over(retained_ids.distinct(), batch)
        if last_closed is not None and min(sizes) <= last_closed:
            alerts = alerts.select("*", triaged_id).join(
                seen.select(triaged_id), "triaged_id", "anti"
            )
        for step, (first, last) in enumerate(_chunk_cycles(sizes, job.rows_per_step)):
            notifications = build_notifications(
                alerts.filter(end.between(first, last)), F.lit(last_closed), batch
            )
            with cached(notifications):
                destinations.send(notifications, f"{batch.part}-{step:06d}")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            messages = batch_df.filter(~F.col("is_tick"))
            append_once_if_nonempty(
                rejects(messages, ALERT), destinations.quarantine, batch.part
            )
            pending = readable(messages, ALERT).unionByName(
                open_cycles.received_by(batch)
            )
            pending = with_cycle_end(pending, time_column, cycle)
            times = pending.select(
                end.alias("end"), to_micros(time_column).alias("instant")
            )
            times = times.unionByName(
                batch_df.select("instant"), allowMissingColumns=True
            )
            cycles = times.dropna(subset="instant").groupBy("end")
            if not (
                cycle_stats := cycles.agg(F.count("*"), F.max("instant")).collect()
            ):
                return
            cutoff = (
                max(max_time for *_, max_time in cycle_stats) - job.tolerance - disorder
            )
            open_cycles.hand_over(pending.filter(end > cutoff), batch)
            if sizes := {
                ts: n for ts, n, _ in cycle_stats if ts is not None and ts <= cutoff
            }:
                close_cycles(pending.filter(end <= cutoff), sizes, batch)

    idle_policy = IdlePolicy(
        "alerts", run_on=cycle + job.tolerance + disorder, patience=patience
    )
    stream_with_ticks = job.with_ticks(
        "alerts", decoded, time_column, idle_policy if job.mode is Mode.LIVE else None
    )
    job.each_batch("triage", stream_with_ticks, process_batch)


def start_cycle_triage(
    job: StreamJob,
    alert_log: MessageLog,
    destinations: Destinations,
    cycle: int = CYCLE_LENGTH,
) -> None:
    """Triage and deliver a raw alert log in arrival-time cycles."""
    start_cycles(
        job, read_decoded_stream(job, alert_log, ALERT), destinations, cycle=cycle
    )


def _triage_single_cycle(
    decoded: DataFrame,
    partitions: int,
    publish: Callable[[DataFrame], DataFrame],
    reports_path: str,
    part: str,
) -> None:
    """Triage messages as one cycle ending at the last arrival and publish its notifications."""
    aggregations = F.max(to_micros("arrived_at")), F.count_if(F.col("reason").isNull())
    last_arrival, alerts_read = decoded.agg(*aggregations).first()
    if last_arrival is None:
        return
    cycle_end = from_micros(F.lit(last_arrival // SECOND * SECOND)).alias("cycle_end")
    alerts = readable(decoded, ALERT).select("*", cycle_end)
    with cached(triage(alerts, arrival_precedence(partitions))) as notifications:
        published = publish(notifications)
    counts = F.lit(alerts_read).cast("long").alias("alerts_read"), F.count("*").alias(
        "notifications"
    )
    report = append_once(published.agg(cycle_end, *counts), reports_path, part)
    log.info(
        "read %d alerts, made %d notifications",
        alerts_read,
        report.first()["notifications"],
    )


def start_single_triage(
    job: StreamJob,
    alert_log: MessageLog,
    notifications_path: str,
    quarantine_path: str,
    reports_path: str,
    sender: Sender | None = None,
    ledger_path: str | None = None,
) -> None:
    """Triage all unread alerts in the log as one cycle, without buffering.

    Notifications are written urgent ones first. With a ``sender`` they are also delivered, and
    written with their outcomes. A row with the counts of alerts read and notifications created is
    appended to ``reports_path``.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def publish(notifications: DataFrame) -> DataFrame:
            if sender:
                destinations = Destinations(
                    sender, notifications_path, quarantine_path, ledger_path
                )
                return destinations.send(notifications, batch.part)
            splits = split_by_priority(notifications, batch.part)
            urgent, routine = [
                append_once(df, notifications_path, part) for df, part in splits
            ]
            return urgent.union(routine)

        with cached(batch_df):
            append_once_if_nonempty(
                rejects(batch_df, ALERT), quarantine_path, batch.part
            )
            _triage_single_cycle(
                batch_df, job.partitions, publish, reports_path, batch.part
            )

    job.each_batch("triage", read_decoded_stream(job, alert_log, ALERT), process_batch)


def triage_unread(
    messages: DataFrame,
    reader: AlertLogReader,
    destinations: Destinations,
    reports_path: str,
) -> None:
    """Triage and deliver a reader group's unread messages as one cycle, then commit the offset."""
    with reader.reading(messages) as (decoded, part):
        append_once_if_nonempty(rejects(decoded, ALERT), destinations.quarantine, part)
        _triage_single_cycle(
            decoded,
            reader.partitions,
            partial(destinations.send, part=part),
            reports_path,
            part,
        )


def triage_cycles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage the raw alert log in 15-second cycles and deliver it against the recorded outages."""
    workspace = new_workspace(spark, "triage")
    sender = OutageSender(load(spark, data_dir, "receiver_outages"))
    destinations = Destinations(
        sender, f"{workspace}/outcomes", f"{workspace}/quarantine"
    )
    with StreamJob(spark, f"{workspace}/job", Mode.BACKLOG) as job:
        start_cycle_triage(
            job, open_stored_log(spark, data_dir, ALERT.raw_table), destinations
        )
    return read_output(spark, destinations.outcomes, OUTCOME_SCHEMA).drop("error_text")


def triage_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage the raw alert log as one cycle into urgent notifications and a digest per security."""
    workspace = new_workspace(spark, "triage")
    table_paths = [
        f"{workspace}/{name}" for name in ("notifications", "quarantine", "reports")
    ]
    with StreamJob(spark, f"{workspace}/job") as job:
        start_single_triage(
            job, open_stored_log(spark, data_dir, ALERT.raw_table), *table_paths
        )
    return read_output(spark, table_paths[0], NOTIFICATION_SCHEMA)


def unread_alerts_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the ``triage`` reader group's unread alerts in one run and return the ledger."""
    workspace = new_workspace(spark, "triage")
    table_paths = [
        f"{workspace}/{name}" for name in ("outcomes", "quarantine", "ledger")
    ]
    destinations = Destinations(accept_all, *table_paths)
    append_once(
        load(spark, data_dir, "notification_ledger"), destinations.ledger, "opening"
    )
    messages = load(spark, data_dir, ALERT.raw_table)
    reader = create_reader_copy(spark, data_dir)
    triage_unread(messages, reader, destinations, f"{workspace}/reports")
    return listing(read_output(spark, destinations.ledger, LEDGER_ENTRY_SCHEMA))
