"""Batch jobs that run the detection rules on quotes and executions and write the alert history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.prices import deviation, mid
from tapewatch.functions.times import DAY, from_micros, interval, millis_between
from tapewatch.operators.decoding import decode, readable, rejects
from tapewatch.operators.rules import (
    DEFAULT_RULES,
    RuleConfig,
    detect,
    join_recent_quotes,
    detect_missing_quotes,
    detect_price_deviations,
    detect_null_time_alerts,
    detect_volume_spikes,
)
from tapewatch.plans.history import (
    ALL_DATES,
    DateSelection,
    read_history,
    write_history,
)
from tapewatch.schemas import ALERT, EXECUTION, QUOTE
from tapewatch.sources.tables import append_once, load, load_market
from tapewatch.workspace import materialize, new_workspace


def detect_into_history(
    executions: DataFrame,
    quotes: DataFrame,
    history: str,
    rules: RuleConfig = DEFAULT_RULES,
    owned: DateSelection = (),
) -> None:
    """Detect alerts, overwrite the ``owned`` date partitions of ``history``, and merge the rest."""
    write_history(detect(executions, quotes, rules), history, owned)


def detect_for_date(
    executions: DataFrame,
    quotes: DataFrame,
    history: str,
    event_date: date | None,
    rules: RuleConfig = DEFAULT_RULES,
) -> None:
    """Recompute one date partition of ``history``, reading only the time range it depends on.

    Pass ``None`` to recompute the partition for executions with a null timestamp.
    """
    if event_date is None:
        write_history(detect_null_time_alerts(executions, rules), history, [event_date])
        return
    day_start = from_micros(F.unix_date(F.lit(event_date)).cast("long") * DAY)
    # Read back into the previous day, because a window ending at midnight belongs to the new date.
    since = day_start - interval(rules.window + rules.lookback)
    until = day_start + interval(DAY)
    alerts = detect(
        executions.filter(F.col("execution_time").between(since, until)),
        quotes.filter(F.col("quote_time").between(since, until)),
        rules,
    )
    write_history(
        alerts.filter(F.col("event_time").cast("date") == event_date),
        history,
        [event_date],
    )


def merge_session(
    execution_messages: DataFrame,
    quote_messages: DataFrame,
    session_name: str,
    history: str,
    quarantine_path: str,
    rules: RuleConfig = DEFAULT_RULES,
) -> None:
    """Decode a session's raw feeds, quarantine rejects, and merge its alerts into ``history``."""
    valid_feeds = []
    for messages, record in ((execution_messages, EXECUTION), (quote_messages, QUOTE)):
        decoded = materialize(decode(messages, record))
        append_once(
            rejects(decoded, record),
            quarantine_path,
            f"{session_name}-{record.raw_table}",
        )
        valid_feeds.append(readable(decoded, record))
    detect_into_history(*valid_feeds, history, rules)


def detect_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alert history for the stored market data."""
    history = f"{new_workspace(spark, 'history')}/alerts"
    detect_into_history(*load_market(spark, data_dir), history, owned=ALL_DATES)
    return read_history(spark, history)


def alert_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each alert's occurrences in the history before and after merging the raw session."""
    workspace = new_workspace(spark, "history")
    history = f"{workspace}/alerts"
    detect_into_history(*load_market(spark, data_dir), history)
    pre_merge = materialize(
        read_history(spark, history).withColumn("before", F.lit(True))
    )
    raw_feeds = [
        load(spark, data_dir, record.raw_table) for record in (EXECUTION, QUOTE)
    ]
    merge_session(*raw_feeds, "session", history, f"{workspace}/quarantine")
    snapshots = pre_merge.unionByName(
        read_history(spark, history).withColumn("before", F.lit(False))
    )
    return snapshots.groupBy(*ALERT.fields).agg(
        F.count_if("before").alias("stored_copies"),
        F.count_if(~F.col("before")).alias("copies"),
    )


def price_deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag executions priced more than 1% from the mid of a quote in the preceding 100 ms."""
    return detect_price_deviations(*load_market(spark, data_dir))


def no_recent_quote_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag executions whose security had no quote in the preceding 100 ms."""
    return detect_missing_quotes(*load_market(spark, data_dir))


def volume_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 10-second windows in which a security has more than 20 executions."""
    return detect_volume_spikes(load(spark, data_dir, EXECUTION.table))


def execution_quote_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the execution-quote pairs the price rule checks, with null deviation for zero mids."""
    return join_recent_quotes(*load_market(spark, data_dir)).select(
        "execution_offset",
        "quote_offset",
        "security_id",
        millis_between("quote_time", "execution_time").alias("quote_age_ms"),
        mid().alias("mid"),
        F.when(mid() != 0, deviation(F.col("execution_price"), mid())).alias(
            "deviation"
        ),
    )
