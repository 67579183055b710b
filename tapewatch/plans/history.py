"""Reads, writes and late-data corrections for the alert history, partitioned by ``event_date``."""

from collections.abc import Collection
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tapewatch.functions.times import SECOND
from tapewatch.operators.lateness import filter_on_time
from tapewatch.operators.rules import DEFAULT_RULES, RuleConfig, detect
from tapewatch.operators.weighted import repeat_rows
from tapewatch.schemas import ALERT, EXECUTION, QUOTE, columns
from tapewatch.sources import files
from tapewatch.sources.tables import (
    null_safe_isin,
    load_market,
    read_output,
    replace_partitions,
)
from tapewatch.workspace import materialize, new_workspace

# Either specific event dates (None selects alerts with a null event time) or all dates.
DateSelection = Collection[date | None] | Literal["all"]
ALL_DATES = "all"

_HISTORY_SCHEMA = StructType([*ALERT.schema, *columns(event_date=DateType())])


def _with_event_date(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("event_date", F.col("event_time").cast("date"))


def _collect_event_dates(df: DataFrame) -> set[date | None]:
    return {day for (day,) in df.select("event_date").distinct().collect()}


def _resolve_owned_dates(
    spark: SparkSession, history: str, owned: DateSelection, alert_dates: set
) -> set[date | None]:
    if owned != ALL_DATES:
        return set(owned)
    return alert_dates | _collect_event_dates(
        read_output(spark, history, _HISTORY_SCHEMA)
    )


def _replace(
    df: DataFrame, history: str, dates_to_clear: Collection[date | None] = ()
) -> None:
    """Overwrite the date partitions present in ``df`` and clear those in ``dates_to_clear``.

    Dynamic partition overwrite only replaces partitions that receive rows, so a date with no
    remaining alerts gets one null placeholder row, which ``read_history`` filters out.
    """
    if dates_to_clear:
        placeholders = df.sparkSession.createDataFrame(
            [(day,) for day in dates_to_clear], "event_date date"
        )
        df = df.unionByName(placeholders, allowMissingColumns=True)
    replace_partitions(df.hint("rebalance", "event_date"), history, "event_date")


def _append_missing_alerts(diff: DataFrame, history: str) -> None:
    """Append missing alerts without rewriting files. A job rerun adds only those still missing."""
    missing_alerts = repeat_rows(diff.filter(F.col("correction") == "add"), "copies")
    df = _with_event_date(missing_alerts.select(*ALERT.fields)).hint(
        "rebalance", "event_date"
    )
    df.write.partitionBy("event_date").mode("append").parquet(history)


def write_history(alerts: DataFrame, history: str, owned: DateSelection = ()) -> None:
    """Write ``alerts`` to ``history``, overwriting ``owned`` date partitions and merging the rest.

    A run owns a date if it has that date's complete market data. This cannot be inferred from the
    input, because feeds resend rows from earlier days. The merge keeps the greater of each alert's
    stored and incoming counts, so it is lossless and idempotent.
    """
    spark = alerts.sparkSession
    df = _with_event_date(alerts)
    if not files.exists(spark, history):
        _replace(df, history)
        return
    df = materialize(df)
    alert_dates = _collect_event_dates(df)
    owned_dates = _resolve_owned_dates(spark, history, owned, alert_dates)
    if owned_dates:
        _replace(
            df.filter(null_safe_isin("event_date", owned_dates)),
            history,
            owned_dates - alert_dates,
        )
    if merge_dates := alert_dates - owned_dates:
        incoming = df.filter(null_safe_isin("event_date", merge_dates)).drop(
            "event_date"
        )
        _append_missing_alerts(
            diff_alerts(read_history(spark, history, merge_dates), incoming), history
        )


def read_history(
    spark: SparkSession, history: str, dates: DateSelection = ALL_DATES
) -> DataFrame:
    """Read the stored alerts, optionally filtered to ``dates``."""
    stored = read_output(spark, history, _HISTORY_SCHEMA).filter(
        F.col("fraud_type").isNotNull()
    )
    if dates != ALL_DATES:
        stored = stored.filter(null_safe_isin("event_date", dates))
    return stored.drop("event_date")


def diff_alerts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Count the alert ``copies`` to ``add`` or ``retract`` to turn ``stored`` into ``expected``."""
    signed = stored.withColumn("sign", F.lit(-1)).unionByName(
        expected.withColumn("sign", F.lit(1))
    )
    count_delta = F.col("balance")
    return (
        signed.groupBy(*ALERT.fields)
        .agg(F.sum("sign").alias("balance"))
        .filter(count_delta != 0)
        .select(
            *ALERT.fields,
            F.when(count_delta > 0, "add").otherwise("retract").alias("correction"),
            F.abs(count_delta).alias("copies"),
        )
    )


def correct_history(
    executions: DataFrame,
    quotes: DataFrame,
    history: str,
    rules: RuleConfig = DEFAULT_RULES,
    owned: DateSelection = (),
) -> DataFrame:
    """Reconcile ``history`` with market data that is complete for the ``owned`` dates.

    Alerts can be added on any date but are retracted only on owned dates. Only changed partitions
    are written, so a rerun is a no-op. Returns the applied corrections.
    """
    spark = executions.sparkSession
    recomputed = materialize(_with_event_date(detect(executions, quotes, rules)))
    alert_dates = _collect_event_dates(recomputed)
    owned_dates = _resolve_owned_dates(spark, history, owned, alert_dates)
    stored = read_history(spark, history, alert_dates | owned_dates)
    diff = _with_event_date(diff_alerts(stored, recomputed.drop("event_date")))
    is_owned = null_safe_isin("event_date", owned_dates).eqNullSafe(True)
    corrections = materialize(diff.filter(is_owned | (F.col("correction") == "add")))
    changed_dates = _collect_event_dates(corrections)
    if overwrite_dates := changed_dates & owned_dates:
        _replace(
            recomputed.filter(null_safe_isin("event_date", overwrite_dates)),
            history,
            overwrite_dates - alert_dates,
        )
    if changed_dates - owned_dates:
        _append_missing_alerts(corrections.filter(~is_owned), history)
    return corrections.drop("event_date")


def detect_without_late_rows(
    executions: DataFrame,
    quotes: DataFrame,
    tolerance: int = 5 * SECOND,
    rules: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Detect alerts after dropping rows whose lateness exceeds ``tolerance``."""
    on_time_executions = materialize(filter_on_time(executions, EXECUTION, tolerance))
    return detect(on_time_executions, filter_on_time(quotes, QUOTE, tolerance), rules)


def late_data_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write alerts from on-time rows, reconcile with the full data, and return the corrections."""
    history = f"{new_workspace(spark, 'corrections')}/alerts"
    executions, quotes = load_market(spark, data_dir)
    write_history(detect_without_late_rows(executions, quotes), history)
    return correct_history(executions, quotes, history, owned=ALL_DATES)
