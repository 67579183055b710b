"""Trace flagged executions through triage and delivery to see whether they reach the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import millis_between
from tapewatch.operators.rules import (
    DEFAULT_RULES,
    RuleConfig,
    map_executions_to_alerts,
)
from tapewatch.operators.triage import (
    content_precedence,
    deduplicate_alerts,
    with_cycle_end,
    notification_id,
)
from tapewatch.workspace import materialize


def _key(*cols: Column | str) -> Column:
    """Build a null-safe join key by wrapping ``cycle_end`` and ``cols`` in a struct."""
    return F.struct("cycle_end", *cols).alias("key")


def trace_executions(
    executions: DataFrame,
    quotes: DataFrame,
    alerts: DataFrame,
    outcomes: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Return the notification, final status and delay per flagged execution and alert type.

    ``alerts`` and ``outcomes`` must come from a run with event-time cycles over the same market
    data. Each alert is traced through the deduplicated alert with its id, even if another execution
    raised that one. The status, ``fate``, is ``untimed`` if the alert has no cycle, ``rejected`` if
    the notification was invalid, ``lost`` if the receiver didn't accept it, and otherwise
    ``recorded``.
    """
    flagged = materialize(
        with_cycle_end(
            map_executions_to_alerts(executions, quotes, rules), "event_time"
        )
    )
    deduplicated = deduplicate_alerts(
        with_cycle_end(alerts.dropna(subset="event_time"), "event_time"),
        content_precedence(),
    )
    outcome = F.col("outcome")
    status = F.when(outcome == "invalid", "rejected").when(outcome != "sent", "lost")
    notification_statuses = outcomes.select(
        _key("alert_id", "security_id"), status.otherwise("recorded").alias("fate")
    )
    alert_statuses = (
        deduplicated.select(
            "cycle_end",
            "event_id",
            _key(notification_id().alias("alert_id"), "security_id"),
        )
        .join(notification_statuses, "key")
        .select(_key("event_id"), "key.alert_id", "fate")
    )
    is_untimed = F.col("execution_time").isNull()
    traced = (
        flagged.filter(~is_untimed)
        .withColumn("key", _key("event_id"))
        .join(alert_statuses, "key")
    )
    untimed = flagged.filter(is_untimed).withColumn("fate", F.lit("untimed"))
    received_at = F.when(F.col("fate") == "recorded", F.col("cycle_end"))
    return traced.unionByName(untimed, allowMissingColumns=True).select(
        "execution_offset",
        "fraud_type",
        "alert_id",
        "fate",
        received_at.alias("received_at"),
        millis_between("execution_time", received_at).alias("delay_ms"),
    )
