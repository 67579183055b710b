"""Convert alerts into notifications, one cycle at a time.

Alerts are deduplicated by id within each cycle, keeping the first. Each remaining ``HIGH`` alert
gets its own notification, and the others are aggregated into one digest per security. No state is
kept between cycles. A cycle is identified by the ``cycle_end`` column, which the caller supplies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.text import format_template, format_nullable
from tapewatch.functions.times import SECOND, period_end, period_index
from tapewatch.operators.rules import HIGH, MEDIUM, is_high_severity

CYCLE_LENGTH = 15 * SECOND
PAGE_SIZE = 50

# Id and message templates for the two notification types. The digest message is in Portuguese.
_URGENT_ID_TEMPLATE = "ALERT-{}"
_URGENT_MESSAGE_TEMPLATE = "{}: {}"
_DIGEST_ID_TEMPLATE = "DIGEST-{}-{}"
_DIGEST_MESSAGE_TEMPLATE = "{} eventos ({})"

_CONTENT_COLUMNS = ("security_id", "fraud_type", "severity", "details")


def arrival_precedence(num_partitions: int = 1) -> Column:
    """Return a sort key that orders alerts from a log by arrival, earliest first.

    Offsets aren't comparable across partitions, so multi-partition logs sort by arrival time first.
    """
    return (
        F.col("msg_offset")
        if num_partitions == 1
        else F.struct("arrived_at", "msg_offset")
    )


def content_precedence() -> Column:
    """Return a sort key independent of log order: earliest event first, with ``HIGH`` first on ties."""
    sort_keys = []
    for name in ("event_time", "severity", "details", "security_id", "fraud_type"):
        sort_keys += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    return F.struct(*sort_keys)


def with_cycle_end(
    alerts: DataFrame, time_column: str = "arrived_at", length: int = CYCLE_LENGTH
) -> DataFrame:
    """Add ``cycle_end``, the end of the epoch-aligned period that contains ``time_column``."""
    return alerts.withColumn("cycle_end", period_end(time_column, length))


def deduplicate_alerts(
    alerts: DataFrame, sort_key: Column, fields: Sequence[str] = _CONTENT_COLUMNS
) -> DataFrame:
    """Keep the alert with the lowest ``sort_key`` per cycle and id, with the row count as ``copies``.

    Null ids are grouped together. Partial aggregation reduces bursts of duplicates before the shuffle.
    """
    deduplicated = alerts.groupBy("cycle_end", "event_id").agg(
        F.min_by(F.struct(*fields), sort_key).alias("first"),
        F.count("*").alias("copies"),
    )
    return deduplicated.select("cycle_end", "event_id", "first.*", "copies")


def notification_id() -> Column:
    """Return a deduplicated alert's notification id: its own, or that of its security's digest."""
    return F.when(is_high_severity(), _urgent_id()).otherwise(_digest_id())


def _urgent_id() -> Column:
    return format_template(_URGENT_ID_TEMPLATE, format_nullable("event_id"))


def _digest_id() -> Column:
    return format_template(
        _DIGEST_ID_TEMPLATE,
        format_nullable("security_id"),
        period_index("cycle_end", SECOND),
    )


def urgent_notifications(deduplicated: DataFrame) -> DataFrame:
    """Build one notification for each deduplicated alert whose severity is exactly ``HIGH``."""
    return deduplicated.filter(is_high_severity()).select(
        "cycle_end",
        _urgent_id().alias("alert_id"),
        F.lit(HIGH).alias("severity"),
        format_template(
            _URGENT_MESSAGE_TEMPLATE,
            format_nullable("fraud_type"),
            format_nullable("details"),
        ).alias("message"),
        "security_id",
    )


def digests(deduplicated: DataFrame) -> DataFrame:
    """Build one digest per cycle and security with the count and types of its non-``HIGH`` alerts."""
    summaries = (
        deduplicated.filter(~is_high_severity())
        .groupBy("cycle_end", "security_id")
        .agg(
            F.count("*").alias("alerts"),
            F.collect_set(format_nullable("fraud_type")).alias("types"),
        )
    )
    types = F.array_join(F.sort_array("types"), ", ")
    return summaries.select(
        "cycle_end",
        _digest_id().alias("alert_id"),
        F.lit(MEDIUM).alias("severity"),
        format_template(_DIGEST_MESSAGE_TEMPLATE, F.col("alerts"), types).alias(
            "message"
        ),
        "security_id",
    )


def triage(alerts: DataFrame, sort_key: Column) -> DataFrame:
    """Return the urgent and digest notifications for every cycle, with their ``cycle_end``."""
    deduplicated = deduplicate_alerts(alerts, sort_key)
    return urgent_notifications(deduplicated).unionByName(digests(deduplicated))
