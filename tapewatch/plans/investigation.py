"""Market context for executions, used by investigators to confirm or dismiss alerts."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.prices import exact_mid_price, is_usable_quote
from tapewatch.functions.times import SECOND, interval, to_micros, millis_between
from tapewatch.operators.as_of import AsOfJoinSpec, as_of_join, join_nearest_facts
from tapewatch.operators.rules import DEFAULT_RULES, RuleConfig, recent_mids
from tapewatch.sources.tables import load_market
from tapewatch.workspace import materialize

_TRADE_COLUMNS = [
    "execution_offset",
    "security_id",
    "execution_price",
    "execution_time",
]
_QUOTE_ORDER = ["quote_time", "msg_offset"]


def _select_trades(executions: DataFrame) -> DataFrame:
    return executions.withColumnRenamed("msg_offset", "execution_offset").select(
        *_TRADE_COLUMNS
    )


def _find_deviating_trades(
    executions: DataFrame, quotes: DataFrame, rules: RuleConfig, threshold: float
) -> DataFrame:
    pairs = recent_mids(executions, quotes, rules)
    return materialize(
        pairs.filter(F.col("deviation") > threshold).select(*_TRADE_COLUMNS).distinct()
    )


def _join_quotes_as_of(
    trades: DataFrame,
    quotes: DataFrame,
    time: str = "execution_time",
    key: str = "security_id",
) -> DataFrame:
    order_cols = [col_name for col_name in _QUOTE_ORDER if col_name in quotes.columns]
    return as_of_join(trades, quotes, AsOfJoinSpec(key, time, order_cols))


def prevailing_quotes(executions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Classify each execution price against the prevailing usable quote, regardless of its age."""
    usable_quotes = quotes.filter(is_usable_quote())
    quote_prices = usable_quotes.select(
        "security_id", *_QUOTE_ORDER, "bid_price", "ask_price"
    )
    price, bid, ask = map(
        F.col, ("execution_price", "previous.bid_price", "previous.ask_price")
    )
    placement = (
        F.when(price > ask, "above_ask")
        .when(price < bid, "below_bid")
        .when(price.between(bid, ask), "inside")
    )
    return _join_quotes_as_of(_select_trades(executions), quote_prices).select(
        "execution_offset",
        F.col("previous.msg_offset").alias("quote_offset"),
        bid,
        ask,
        millis_between("previous.quote_time", "execution_time").alias("quote_age_ms"),
        placement.alias("placement"),
    )


def prevailing_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stored executions to their prevailing quotes and flag trades outside the spread."""
    return prevailing_quotes(*load_market(spark, data_dir))


def flag_superseded_alerts(
    executions: DataFrame, quotes: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return executions with a price alert and whether the alert is ``superseded``.

    An alert is superseded if the deviation from the latest matching quote is within the limit.
    """
    quote_sort_key = F.struct("quote_time", "quote_offset")
    exceeds_limit = F.col("deviation") > rules.deviation_limit
    return (
        recent_mids(executions, quotes, rules)
        .groupBy("execution_offset", "security_id")
        .agg(
            F.sum("quotes").alias("matching_quotes"),
            F.sum(F.when(exceeds_limit, F.col("quotes"))).alias("deviating_quotes"),
            F.max_by("quote_offset", quote_sort_key).alias("newest_quote_offset"),
            F.max_by(exceeds_limit.eqNullSafe(False), quote_sort_key).alias(
                "superseded"
            ),
        )
        .filter(F.col("deviating_quotes") > 0)
    )


def superseded_quote_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored executions were flagged only against superseded quotes."""
    return flag_superseded_alerts(*load_market(spark, data_dir))


def _normalize_security_id() -> Column:
    """Trim spaces from ``security_id`` and uppercase only its ASCII letters."""
    trimmed = F.trim("security_id")
    return F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase).alias(
        "spelling"
    )


def diagnose_missing_quotes(
    executions: DataFrame, quotes: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return a ``cause`` and the time to the nearest quotes for executions with no recent quote."""
    quote_age = to_micros("execution_time") - to_micros("previous.quote_time")
    has_recent_quote = (quote_age <= rules.lookback).eqNullSafe(True)
    unmatched = materialize(
        _join_quotes_as_of(
            _select_trades(executions), quotes.select("security_id", "quote_time")
        )
        .filter(~has_recent_quote)
        .select(
            "execution_offset",
            "security_id",
            "execution_time",
            _normalize_security_id(),
            millis_between("previous.quote_time", "execution_time").alias(
                "ms_since_quote"
            ),
            millis_between("execution_time", "next.quote_time").alias("ms_until_quote"),
        )
    )
    cause = (
        F.when(
            F.col("security_id").isNull() | F.col("execution_time").isNull(),
            "missing_field",
        )
        .when(has_recent_quote, "spelling")
        .when(F.col("ms_until_quote") <= rules.lookback_ms, "quote_just_after")
        .when(F.col("ms_since_quote").isNotNull(), "stale_quote")
        .otherwise("no_earlier_quote")
    )
    normalized_quotes = quotes.select(_normalize_security_id(), "quote_time")
    return _join_quotes_as_of(unmatched, normalized_quotes, key="spelling").select(
        "execution_offset",
        "security_id",
        "ms_since_quote",
        "ms_until_quote",
        cause.alias("cause"),
    )


def no_quote_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each stored execution that has no recent quote."""
    return diagnose_missing_quotes(*load_market(spark, data_dir))


def evidence(
    executions: DataFrame,
    quotes: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    count: int = 5,
    reach: int = 10 * SECOND,
) -> DataFrame:
    """Return up to ``count`` quotes on each side of every execution with a ``HIGH`` price alert."""
    nearest_quotes = join_nearest_facts(
        _find_deviating_trades(executions, quotes, rules, rules.high_deviation_limit),
        quotes.select("security_id", *_QUOTE_ORDER, "bid_price", "ask_price"),
        AsOfJoinSpec("security_id", "execution_time", _QUOTE_ORDER),
        count,
        reach,
    )
    return nearest_quotes.select(
        "execution_offset",
        F.col("place").alias("quote_place"),
        F.col("fact.msg_offset").alias("quote_offset"),
        millis_between("execution_time", "fact.quote_time").alias("ms_from_execution"),
        "execution_price",
        "fact.bid_price",
        "fact.ask_price",
    )


def alert_evidence_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five quotes on each side of stored executions with a ``HIGH`` price alert."""
    return evidence(*load_market(spark, data_dir))


def compute_markouts(
    executions: DataFrame,
    quotes: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    horizons_seconds: Sequence[int] = (1, 10, 60),
) -> DataFrame:
    """Compute markouts (mid at each horizon minus trade price) for executions with price alerts."""
    horizon_time = F.col("execution_time") + interval(SECOND) * F.col("horizon_seconds")
    trade_horizons = (
        _find_deviating_trades(executions, quotes, rules, rules.deviation_limit)
        .withColumn("horizon_seconds", F.explode(F.lit(list(horizons_seconds))))
        .withColumn("later", horizon_time)
    )
    usable_quotes = quotes.filter(is_usable_quote())
    mid_prices = usable_quotes.select(
        "security_id", *_QUOTE_ORDER, exact_mid_price().alias("mid")
    )
    horizon_mid = F.col("previous.mid")
    return _join_quotes_as_of(trade_horizons, mid_prices, time="later").select(
        "execution_offset",
        "horizon_seconds",
        "security_id",
        horizon_mid.alias("later_mid"),
        (horizon_mid - F.col("execution_price")).cast("decimal(12,3)").alias("markout"),
    )


def flagged_execution_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markouts at 1, 10 and 60 seconds for each stored execution with a price alert."""
    return compute_markouts(*load_market(spark, data_dir))
