"""The three surveillance rules.

* Price: an execution deviates too far from the mid price of any recent quote for its security.
* No quote: an execution has no recent quote.
* Volume: a security has too many executions in one tumbling window.

Alerts are not deduplicated here. An execution that deviates from three quotes raises three alerts
with the same id, and a resent message counts again. Deduplication happens in triage.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.prices import deviation, mid
from tapewatch.functions.text import format_template
from tapewatch.functions.times import (
    MILLISECOND,
    SECOND,
    from_micros,
    format_timestamp_millis,
    period_index,
)
from tapewatch.operators.interval_join import interval_join
from tapewatch.operators.weighted import repeat_rows
from tapewatch.schemas import ALERT, PRICE, QUOTE

# Alert types and severities, as they appear in the alert log.
PRICE_DEVIATION = "PRICE_DEVIATION"
NO_RECENT_QUOTE = "NO_RECENT_QUOTE"
VOLUME_SPIKE = "VOLUME_SPIKE"
HIGH = "HIGH"
MEDIUM = "MEDIUM"

# Templates for the ids and details of the three alert types.
_PRICE_ID = "PDEV-{}"
_PRICE_DETAILS = "Execution price {} vs quote mid {}"
_NO_QUOTE_ID = "NOQ-{}"
_NO_QUOTE_DETAILS = "Execution without a quote in the previous {} ms"
_VOLUME_ID = "VOL-{}-{}"
_VOLUME_DETAILS = "{} executions in a {}s window"


@dataclass(frozen=True)
class RuleConfig:
    """Rule parameters. A limit must be strictly exceeded to raise an alert."""

    lookback_ms: int = 100
    deviation_limit: float = 0.01
    high_deviation_limit: float = 0.03
    window_seconds: int = 10
    volume_limit: int = 20

    def __post_init__(self) -> None:
        if self.lookback_ms < 0 or self.window_seconds < 1:
            raise ValueError(
                "the lookback can't be negative and a window lasts at least a second"
            )

    @property
    def lookback(self) -> int:
        return self.lookback_ms * MILLISECOND

    @property
    def window(self) -> int:
        return self.window_seconds * SECOND


DEFAULT_RULES = RuleConfig()


def is_high_severity() -> Column:
    """Check whether the severity is exactly ``HIGH``, using null-safe equality."""
    return F.col("severity").eqNullSafe(HIGH)


def join_recent_quotes(
    executions: DataFrame,
    quotes: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    how: str = "inner",
) -> DataFrame:
    """Join each execution to its security's ``quotes`` in the lookback window, bounds inclusive.

    Any ``msg_offset`` columns are renamed to ``execution_offset`` and ``quote_offset``.
    """
    return interval_join(
        executions.withColumnRenamed("msg_offset", "execution_offset").drop(
            "arrived_at"
        ),
        quotes.withColumnRenamed("msg_offset", "quote_offset").drop("arrived_at"),
        key="security_id",
        left_time="execution_time",
        right_time="quote_time",
        before=rules.lookback,
        how=how,
    )


def recent_mids(
    executions: DataFrame,
    quotes: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    how: str = "inner",
    *measures: Column,
) -> DataFrame:
    """Join each execution to every recent ``quote_time`` and ``mid``, and add its ``deviation``.

    Quotes are pre-aggregated by security, time and mid: ``quotes`` is the count, ``unnamed_quotes``
    counts those with a null id, and ``quote_offset`` is the highest offset. This bounds the join
    fan-out by the distinct timestamps and prices in the lookback window, regardless of quote volume.
    """
    last_offset = [
        F.max(name).alias(name) for name in quotes.columns if name == "msg_offset"
    ]
    mids = (
        quotes.filter(
            F.col("security_id").isNotNull() & F.col("quote_time").isNotNull()
        )
        .groupBy("quote_time", "security_id", mid().alias("mid"))
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(F.col("quote_id").isNull()).alias("unnamed_quotes"),
            *last_offset,
            *measures,
        )
    )
    pairs = join_recent_quotes(executions, mids, rules, how)
    return pairs.withColumn(
        "deviation", deviation(F.col("execution_price"), F.col("mid"))
    )


def count_executions_per_window(
    executions: DataFrame, window_length: int, *measures: Column
) -> DataFrame:
    """Compute ``execution_count`` and any ``measures`` per security and epoch-aligned ``window_no``."""
    return (
        executions.filter(F.col("execution_time").isNotNull())
        .groupBy(
            period_index("execution_time", window_length).alias("window_no"),
            "security_id",
        )
        .agg(F.count("*").alias("execution_count"), *measures)
    )


def with_window_count(
    executions: DataFrame, all_executions: DataFrame, window_length: int
) -> DataFrame:
    """Add ``execution_count``: the count of ``all_executions`` with the same security and window."""

    def build_window_key(window_no: Column) -> Column:
        # Wrapping the join key in a struct makes the join null-safe on security_id.
        return F.struct(window_no.alias("window_no"), "security_id").alias("window")

    counts = count_executions_per_window(all_executions, window_length).select(
        build_window_key(F.col("window_no")), "execution_count"
    )
    keyed_executions = executions.select(
        "*", build_window_key(period_index("execution_time", window_length))
    )
    return keyed_executions.join(counts, "window", "left").drop("window")


def _alert_columns(
    event_id: Column,
    fraud_type: str,
    severity: Column,
    details: Column,
    event_time: Column,
) -> list[Column]:
    values = [
        event_id,
        F.col("security_id"),
        F.lit(fraud_type),
        severity,
        details,
        event_time,
    ]
    return [value.alias(name) for value, name in zip(values, ALERT.fields, strict=True)]


class _QuoteRule(NamedTuple):
    """The alert columns for a ``recent_mids`` row and the number of copies to emit, often none."""

    alert: list[Column]
    copies: Column


def _price_deviation_rule(rules: RuleConfig) -> _QuoteRule:
    details = format_template(
        _PRICE_DETAILS, F.col("execution_price"), F.round("mid", 2)
    )
    severity = F.when(F.col("deviation") > rules.high_deviation_limit, HIGH).otherwise(
        MEDIUM
    )
    event_id = format_template(_PRICE_ID, F.col("execution_id"))
    return _QuoteRule(
        _alert_columns(
            event_id, PRICE_DEVIATION, severity, details, F.col("execution_time")
        ),
        F.when(F.col("deviation") > rules.deviation_limit, F.col("quotes")),
    )


def _no_quote_rule(rules: RuleConfig) -> _QuoteRule:
    """Build the no-quote rule. Each quote with a null id counts as missing and also raises the alert."""
    details = format_template(_NO_QUOTE_DETAILS, rules.lookback_ms)
    event_id = format_template(_NO_QUOTE_ID, F.col("execution_id"))
    return _QuoteRule(
        _alert_columns(
            event_id, NO_RECENT_QUOTE, F.lit(HIGH), details, F.col("execution_time")
        ),
        F.coalesce("unnamed_quotes", F.lit(1)),
    )


def _apply_quote_rules(pairs: DataFrame, *quote_rules: _QuoteRule) -> DataFrame:
    any_triggered = reduce(or_, [rule.copies > 0 for rule in quote_rules])
    alerts = [
        F.struct(*rule.alert, rule.copies.alias("copies")) for rule in quote_rules
    ]
    return repeat_rows(
        pairs.filter(any_triggered).select(F.inline(F.array(*alerts))), "copies"
    )


def detect_price_deviations(
    executions: DataFrame, quotes: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Apply only the price rule."""
    return _apply_quote_rules(
        recent_mids(executions, quotes, rules), _price_deviation_rule(rules)
    )


def detect_missing_quotes(
    executions: DataFrame, quotes: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Apply only the no-quote rule. An execution with a null security or timestamp matches no quote."""
    unpriced_quotes = quotes.withColumns(
        dict.fromkeys(QUOTE.price_columns, F.lit(None).cast(PRICE))
    )
    return _apply_quote_rules(
        recent_mids(executions, unpriced_quotes, rules, "left"), _no_quote_rule(rules)
    )


def detect_null_time_alerts(
    executions: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the alerts for executions with a null timestamp.

    Only the no-quote rule applies to these, so no join is needed.
    """
    return executions.filter(F.col("execution_time").isNull()).select(
        _no_quote_rule(rules).alert
    )


def _volume_alert_columns(rules: RuleConfig) -> list[Column]:
    window_end = from_micros((F.col("window_no") + 1) * rules.window)
    event_id = format_template(
        _VOLUME_ID, F.col("security_id"), format_timestamp_millis(window_end)
    )
    details = format_template(
        _VOLUME_DETAILS, F.col("execution_count"), rules.window_seconds
    )
    return _alert_columns(event_id, VOLUME_SPIKE, F.lit(MEDIUM), details, window_end)


def detect_volume_spikes(
    executions: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Apply only the volume rule."""
    counts = count_executions_per_window(executions, rules.window)
    return counts.filter(F.col("execution_count") > rules.volume_limit).select(
        _volume_alert_columns(rules)
    )


def detect(
    executions: DataFrame, quotes: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Apply all three rules. The two quote rules share one join."""
    pairs = recent_mids(executions, quotes, rules, "left")
    quote_alerts = _apply_quote_rules(
        pairs, _price_deviation_rule(rules), _no_quote_rule(rules)
    )
    return quote_alerts.unionByName(detect_volume_spikes(executions, rules))


def detect_incremental_quote_alerts(
    executions: DataFrame, quotes: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Apply the two quote rules incrementally, returning only the new alerts.

    A pair raises its price alert if either row ``is_new``. An execution raises its no-quote alerts
    if it ``is_due``, which should be true exactly once: when no more quotes are expected for it.
    """
    pairs = recent_mids(
        executions, quotes, rules, "left", F.count_if("is_new").alias("new_quotes")
    )
    new_pair_count = F.when(F.col("is_new"), F.col("quotes")).otherwise(
        F.col("new_quotes")
    )
    no_quote = _no_quote_rule(rules)
    no_quote_when_due = no_quote._replace(
        copies=F.when(F.col("is_due"), no_quote.copies)
    )
    return _apply_quote_rules(
        pairs.withColumn("quotes", new_pair_count),
        _price_deviation_rule(rules),
        no_quote_when_due,
    )


def map_executions_to_alerts(
    executions: DataFrame, quotes: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Map each execution to the type, id and time of every alert it raises or contributes to."""
    output_columns = [
        "execution_offset",
        "execution_time",
        "fraud_type",
        "event_id",
        "event_time",
    ]
    alert_structs = [
        F.when(rule.copies > 0, F.struct(*rule.alert))
        for rule in (_price_deviation_rule(rules), _no_quote_rule(rules))
    ]
    pairs = recent_mids(executions, quotes, rules, "left")
    quote_alerts = pairs.select(
        *output_columns[:2], F.inline(F.array_compact(F.array(*alert_structs)))
    )
    volume_alerts = (
        with_window_count(
            executions.dropna(subset="execution_time"), executions, rules.window
        )
        .filter(F.col("execution_count") > rules.volume_limit)
        .withColumn("window_no", period_index("execution_time", rules.window))
        .select(
            F.col("msg_offset").alias(output_columns[0]),
            output_columns[1],
            *_volume_alert_columns(rules),
        )
    )
    return (
        quote_alerts.select(output_columns)
        .distinct()
        .union(volume_alerts.select(output_columns))
    )
