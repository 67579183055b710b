"""Trading activity per security: sliding-window spikes, spike episodes and daily totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import (
    floor_div,
    from_micros,
    to_micros,
    period_end,
    period_index,
)
from tapewatch.operators.rules import (
    DEFAULT_RULES,
    RuleConfig,
    recent_mids,
    count_executions_per_window,
)
from tapewatch.schemas import EXECUTION
from tapewatch.sources.tables import load, load_market


def filter_complete_executions(executions: DataFrame) -> DataFrame:
    """Keep executions with a non-null security id and execution time."""
    return executions.filter(
        F.col("security_id").isNotNull() & F.col("execution_time").isNotNull()
    )


def detect_sliding_spikes(
    executions: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Find execution times at which a security's trailing count exceeds the volume limit.

    An execution enters the trailing count at its timestamp and leaves one window length later. The
    rows leaving during a tumbling window are those of the previous window, so they give its initial
    count. Each tumbling window is therefore an independent running sum, which avoids re-aggregating
    a sliding frame for every row.
    """
    execution_micros = to_micros("execution_time")
    boundary_events = F.array(
        F.struct(execution_micros.alias("instant"), F.lit(True).alias("enters")),
        F.struct(
            (execution_micros + rules.window).alias("instant"),
            F.lit(False).alias("enters"),
        ),
    )
    count_deltas = (
        filter_complete_executions(executions)
        .select("security_id", F.inline(boundary_events))
        .groupBy("instant", "security_id")
        .agg(
            F.count_if("enters").alias("entering"),
            F.count_if(~F.col("enters")).alias("leaving"),
        )
        .withColumn("window_no", floor_div(F.col("instant"), rules.window))
    )
    running_frame = Window.partitionBy("window_no", "security_id").orderBy("instant")
    full_frame = running_frame.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    curr_count = F.sum("entering").over(full_frame)
    prev_count = F.sum("leaving").over(full_frame)
    trailing_count = prev_count + F.sum(F.col("entering") - F.col("leaving")).over(
        running_frame
    )
    return (
        count_deltas.select(
            "security_id",
            from_micros(F.col("instant")).alias("execution_time"),
            trailing_count.alias("trailing_count"),
            (F.greatest(curr_count, prev_count) <= rules.volume_limit).alias(
                "missed_by_rule"
            ),
            "entering",
        )
        .filter(
            (F.col("entering") > 0) & (F.col("trailing_count") > rules.volume_limit)
        )
        .drop("entering")
    )


def sliding_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes of over 20 stored executions in any 10 seconds and flag those the rule missed."""
    return detect_sliding_spikes(load(spark, data_dir, EXECUTION.table))


def find_spike_episodes(
    executions: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Merge consecutive spike windows into episodes, with counts and first and last prices."""
    price = F.col("execution_price")
    price_point = F.when(
        price.isNotNull(), F.struct("execution_time", "msg_offset", price)
    )
    price_aggs = F.min(price_point).alias("first"), F.max(price_point).alias("last")
    counts = count_executions_per_window(
        filter_complete_executions(executions), rules.window, *price_aggs
    )
    # This window function only sees spikes: at most one row per security and tumbling window.
    row_num = F.row_number().over(
        Window.partitionBy("security_id").orderBy("window_no")
    )
    return (
        counts.filter(F.col("execution_count") > rules.volume_limit)
        .withColumn("episode", F.col("window_no") - row_num)
        .groupBy("security_id", "episode")
        .agg(
            from_micros(F.min("window_no") * rules.window).alias("episode_start"),
            from_micros((F.max("window_no") + 1) * rules.window).alias("episode_end"),
            F.count("*").alias("spike_windows"),
            F.sum("execution_count").alias("executions"),
            F.max("execution_count").alias("peak_count"),
            F.min("first")["execution_price"].alias("first_price"),
            F.max("last")["execution_price"].alias("last_price"),
        )
        .drop("episode")
    )


def volume_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive volume spikes in the stored executions into episodes."""
    return find_spike_episodes(load(spark, data_dir, EXECUTION.table))


def find_inflated_spikes(
    executions: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Find volume spikes that fall within the limit once resent messages are deduplicated."""
    window_end = period_end("execution_time", rules.window).alias("window_end")
    return (
        executions.filter(F.col("execution_time").isNotNull())
        .groupBy(*EXECUTION.fields)
        .count()
        .groupBy("security_id", window_end)
        .agg(F.sum("count").alias("messages"), F.count("*").alias("executions"))
        .filter(F.col("messages") > rules.volume_limit)
        .filter(F.col("executions") <= rules.volume_limit)
    )


def resend_inflated_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volume alerts on the stored executions that fire only because of duplicate messages."""
    return find_inflated_spikes(load(spark, data_dir, EXECUTION.table))


def build_daily_scorecard(
    executions: DataFrame, quotes: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Count the executions flagged by each rule and by multiple rules, per date and security."""
    timestamped = executions.filter(F.col("execution_time").isNotNull())
    worst_deviation = F.col("worst_deviation")
    window_counts = (
        recent_mids(timestamped, quotes, rules, "left")
        .groupBy("execution_offset", "security_id", "execution_time")
        .agg(
            F.max("deviation").alias("worst_deviation"), F.sum("quotes").alias("quotes")
        )
        .groupBy(
            period_index("execution_time", rules.window),
            F.col("execution_time").cast("date").alias("trade_date"),
            "security_id",
        )
        .agg(
            F.count("*").alias("executions"),
            F.count_if(worst_deviation > rules.deviation_limit).alias("price_flagged"),
            F.count_if(worst_deviation > rules.high_deviation_limit).alias(
                "price_high"
            ),
            F.count_if(F.col("quotes").isNull()).alias("unquoted"),
        )
    )

    def sum_if_spike(count: Column, default: Column | int = 0) -> Column:
        return F.sum(
            F.when(F.col("executions") > rules.volume_limit, count).otherwise(default)
        )

    # An unquoted execution has no deviation, so ``price_flagged`` and ``unquoted`` are disjoint.
    total = F.col("executions")
    quote_flagged = F.col("price_flagged") + F.col("unquoted")
    count_cols = ("executions", "price_flagged", "price_high", "unquoted")
    return window_counts.groupBy("trade_date", "security_id").agg(
        *[F.sum(col_name).alias(col_name) for col_name in count_cols],
        sum_if_spike(total).alias("in_spike"),
        sum_if_spike(quote_flagged).alias("multi_rule"),
        (sum_if_spike(total, default=quote_flagged) / F.sum(total)).alias(
            "flagged_share"
        ),
    )


def security_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the executions each rule flags in the stored market data, per security and day."""
    return build_daily_scorecard(*load_market(spark, data_dir))
