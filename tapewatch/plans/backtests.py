"""Backtests of the alert rules over parameter grids. Each grid is evaluated in a single pass."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import MILLISECOND, SECOND, floor_div, to_micros
from tapewatch.operators.rules import (
    RuleConfig,
    recent_mids,
    count_executions_per_window,
)
from tapewatch.schemas import EXECUTION
from tapewatch.sources.tables import load, load_market


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def backtest_price_rule(
    executions: DataFrame,
    quotes: DataFrame,
    lookbacks_ms: Sequence[int] = (50, 100, 250, 500),
    thresholds_bps: Sequence[int] = (50, 100, 200, 300),
) -> DataFrame:
    """Count price alerts, flagged executions and unmatched executions per lookback and threshold.

    A single join at the longest lookback covers the whole parameter grid.
    """
    param_grid = list(product(lookbacks_ms, thresholds_bps))
    pairs = recent_mids(
        executions, quotes, RuleConfig(lookback_ms=max(lookbacks_ms)), "left"
    )
    age = F.col("age")

    def count_alerts(lookback: int, bps: int) -> Column:
        is_alert = (age <= lookback * MILLISECOND) & (F.col("deviation") > bps / 10_000)
        return F.sum(F.when(is_alert, F.col("quotes"))).alias(
            f"alerts_{lookback}_{bps}"
        )

    def build_metrics(lookback: int, bps: int) -> Column:
        alert_count = F.col(f"alerts_{lookback}_{bps}")
        return F.struct(
            F.lit(lookback).alias("lookback_ms"),
            F.lit(bps).alias("threshold_bps"),
            _sum_or_zero(alert_count).alias("price_alerts"),
            F.count_if(alert_count > 0).alias("flagged_executions"),
            F.count_if(age.isNull() | (age > lookback * MILLISECOND)).alias(
                "unmatched_executions"
            ),
        )

    return (
        pairs.withColumn("age", to_micros("execution_time") - to_micros("quote_time"))
        .groupBy("execution_offset")
        .agg(F.min(age).alias("age"), *[count_alerts(*params) for params in param_grid])
        .agg(F.array(*[build_metrics(*params) for params in param_grid]).alias("cells"))
        .select(F.inline("cells"))
    )


def price_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the quote rules on the stored market data at four lookbacks and four thresholds."""
    return backtest_price_rule(*load_market(spark, data_dir))


def backtest_volume_rule(
    executions: DataFrame,
    window_seconds: Sequence[int] = (5, 10, 30, 60, 600),
    limits: Sequence[int] = (10, 20, 50, 100),
) -> DataFrame:
    """Count volume alerts, alerted securities and covered executions per window size and limit.

    Executions are pre-aggregated once at the GCD of the window sizes, then rolled up to each size.
    """
    base_seconds = math.gcd(*window_seconds)
    window_keys = [
        F.struct(
            F.lit(seconds).alias("window_seconds"),
            floor_div(F.col("window_no"), seconds // base_seconds).alias("window_no"),
        )
        for seconds in window_seconds
    ]
    exploded_limits = F.explode(F.lit(list(limits)))
    security_counts = (
        count_executions_per_window(executions, base_seconds * SECOND)
        .select("security_id", "execution_count", F.inline(F.array(*window_keys)))
        .groupBy("window_seconds", "window_no", "security_id")
        .agg(F.sum("execution_count").alias("executions"))
        .withColumn("count_limit", exploded_limits)
        .filter(F.col("executions") > F.col("count_limit"))
        .groupBy("window_seconds", "count_limit", "security_id")
        .agg(F.count("*").alias("alerts"), F.sum("executions").alias("executions"))
    )
    param_grid = (
        executions.sparkSession.range(1)
        .select(F.explode(F.lit(list(window_seconds))).alias("window_seconds"))
        .withColumn("count_limit", exploded_limits)
    )
    return (
        security_counts.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("window_seconds", "count_limit")
        .agg(
            _sum_or_zero(F.col("alerts")).alias("volume_alerts"),
            F.count("alerts").alias("alerted_securities"),
            _sum_or_zero(F.col("executions")).alias("covered_executions"),
        )
    )


def volume_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the volume rule on the stored executions at five window sizes and four limits."""
    return backtest_volume_rule(load(spark, data_dir, EXECUTION.table))
