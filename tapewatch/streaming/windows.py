"""Windowed aggregations over the market feeds. Each window is emitted once, when it closes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import HOUR, MINUTE, SECOND
from tapewatch.schemas import EXECUTION, QUOTE
from tapewatch.streaming.backlog import run_backlog_query
from tapewatch.streaming.clock import from_stream_time, tumbling_windows
from tapewatch.streaming.detection import MARKET_IDLE_POLICY
from tapewatch.streaming.job import StreamJob


def quote_window_counts(
    job: StreamJob, quotes: DataFrame, length: int = 10 * SECOND
) -> DataFrame:
    """Count quotes per security in tumbling windows on ``quote_time``."""
    stream = job.in_event_time(
        "quotes", quotes.select("security_id", "quote_time"), "quote_time"
    )
    return (
        stream.groupBy(tumbling_windows(length), "security_id")
        .agg(F.count("*").alias("quote_count"))
        .select(
            from_stream_time("window.start").alias("window_start"),
            from_stream_time("window.end").alias("window_end"),
            "security_id",
            "quote_count",
        )
    )


def quote_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored quotes and count them per security in 10-second windows."""
    return run_backlog_query(spark, data_dir, quote_window_counts, QUOTE.table)


def price_bars(
    job: StreamJob, executions: DataFrame, length: int = MINUTE
) -> DataFrame:
    """Compute OHLC bars from positive prices. The mean is unweighted as there are no quantities."""
    price = F.col("execution_price")
    sort_key = F.struct("execution_time", "msg_offset")
    valid_executions = executions.filter(F.col("security_id").isNotNull() & (price > 0))
    aggregations = {
        "open_price": F.min_by(price, sort_key),
        "high_price": F.max(price),
        "low_price": F.min(price),
        "close_price": F.max_by(price, sort_key),
        "executions": F.count("*"),
        "mean_price": F.sum(price).cast("double") / F.count("*"),
    }
    return (
        job.in_event_time("executions", valid_executions, "execution_time")
        .groupBy(tumbling_windows(length), "security_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .select(
            "security_id",
            from_stream_time("window.start").alias("bar_start"),
            *aggregations
        )
    )


def price_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored executions into one-minute price bars per security."""
    return run_backlog_query(spark, data_dir, price_bars, EXECUTION.table)


def quote_floods(
    job: StreamJob,
    executions: DataFrame,
    quotes: DataFrame,
    length: int = 10 * SECOND,
    quote_limit: int = 20,
    quotes_per_execution: int = 10,
) -> DataFrame:
    """Windows in which a security is quoted heavily but hardly traded.

    One aggregation over both feeds replaces a join of two: it needs a third of the state, and a
    window without executions needs no special case.
    """

    def with_event_time(name: str, df: DataFrame, time_col: str) -> DataFrame:
        return job.in_event_time(
            name, df.select("security_id", time_col), time_col, MARKET_IDLE_POLICY
        )

    quote_count = F.col("quote_count")
    return (
        with_event_time("quotes", quotes, "quote_time")
        .unionByName(
            with_event_time("executions", executions, "execution_time"),
            allowMissingColumns=True,
        )
        .filter(F.col("security_id").isNotNull())
        .groupBy(tumbling_windows(length), "security_id")
        .agg(
            F.count("quote_time").alias("quote_count"),
            F.count("execution_time").alias("execution_count"),
        )
        .filter(quote_count > quote_limit)
        .filter(quote_count > quotes_per_execution * F.col("execution_count"))
        .select(
            "security_id",
            from_stream_time("window.start").alias("window_start"),
            "quote_count",
            "execution_count",
        )
    )


def quote_flood_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10-second windows where a security has over 20 quotes and over 10 per execution."""
    return run_backlog_query(
        spark, data_dir, quote_floods, EXECUTION.table, QUOTE.table
    )


def hot_securities(job: StreamJob, quotes: DataFrame, share: float = 0.02) -> DataFrame:
    """Find securities with at least ``share`` of each arrival hour's quotes, plus some just below.

    Each hour's state is one fixed-size frequent-items sketch, regardless of the number of
    securities. It is sized to keep the count error below a tenth of ``share`` of the hour's quotes.
    """
    min_share = 0.75 * share
    k = math.ceil(1 / min_share)
    max_items_tracked = math.ceil(50 / share)
    valid_quotes = quotes.filter(F.col("security_id").isNotNull()).select(
        "security_id", "arrived_at"
    )
    top_k = F.call_function(
        "approx_top_k", "security_id", F.lit(k), F.lit(max_items_tracked)
    )
    return (
        job.in_event_time("quotes", valid_quotes, "arrived_at")
        .groupBy(tumbling_windows(HOUR))
        .agg(F.count("*").alias("hour_quotes"), top_k.alias("heaviest"))
        .select("window", "hour_quotes", F.inline("heaviest"))
        .filter(F.col("count") >= min_share * F.col("hour_quotes"))
        .select(
            from_stream_time("window.start").alias("hour_start"),
            F.col("item").alias("security_id"),
            "hour_quotes",
            F.col("count").alias("estimated_quotes"),
        )
    )


def hot_securities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities that account for about 2% or more of an hour's stored quotes."""
    return run_backlog_query(spark, data_dir, hot_securities, QUOTE.table)
