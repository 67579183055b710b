"""Reports over the decoded alert log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import (
    DAY,
    HOUR,
    SECOND,
    to_micros,
    millis_between,
    period_start,
)
from tapewatch.operators.ordered import running, cumulative, time_blocks
from tapewatch.operators.rules import NO_RECENT_QUOTE, is_high_severity
from tapewatch.schemas import ALERT
from tapewatch.sources.tables import load

# Quantile rank error is at most 1/1000 of the row count; distinct count error is about 0.8%.
_QUANTILE_ACCURACY = 1000
_SKETCH_BITS = 14


def _date_of(timestamp_col: str, alias: str) -> Column:
    return F.col(timestamp_col).cast("date").alias(alias)


def rollup_alert_totals(alerts: DataFrame) -> DataFrame:
    """Roll up counts of alerts, distinct ids and securities by date, type and severity.

    ``grain`` identifies the aggregation level of each row.
    """
    grains = F.lit(["severity", "type", "date", "total"])
    group_cols = ["alert_date", "fraud_type", "severity"]
    return (
        alerts.select("*", _date_of("event_time", "alert_date"))
        .rollup(*group_cols)
        .agg(
            grains[F.bit_count(F.grouping_id())].alias("grain"),
            F.count("*").alias("alerts"),
            F.count_distinct("event_id").alias("distinct_ids"),
            F.count_distinct("security_id").alias("securities"),
        )
        .select("grain", *group_cols, "alerts", "distinct_ids", "securities")
    )


def alert_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored alerts by day, type and severity, with subtotals and a grand total."""
    return rollup_alert_totals(load(spark, data_dir, ALERT.table))


def build_watchlist(alerts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's top securities by distinct ``HIGH`` alert ids, then all distinct ids."""
    rank_window = Window.partitionBy("alert_date").orderBy(
        F.desc("high_ids"), F.desc("alert_ids"), "security_id"
    )
    return (
        alerts.dropna(subset=["event_id", "security_id", "event_time"])
        .groupBy(_date_of("event_time", "alert_date"), "security_id", "event_id")
        .agg(F.bool_or(is_high_severity()).alias("high"))
        .groupBy("alert_date", "security_id")
        .agg(F.count_if("high").alias("high_ids"), F.count("*").alias("alert_ids"))
        .withColumn("list_place", F.row_number().over(rank_window))
        .filter(F.col("list_place") <= top_n)
        .select("alert_date", "list_place", "security_id", "high_ids", "alert_ids")
    )


def daily_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten securities with the most stored high-severity alerts for each day."""
    return build_watchlist(load(spark, data_dir, ALERT.table))


def detect_no_quote_storms(
    alerts: DataFrame, window_size: int = 10 * SECOND, factor: int = 3
) -> DataFrame:
    """Find windows in which no-quote alerts affect unusually many securities.

    A window qualifies if its security count is at least ``factor`` times the daily median. That
    many at once suggests a quote feed outage rather than market abuse. The median is computed over
    pre-aggregated rows, one per window of the day.
    """
    day_window = Window.partitionBy(F.col("window_start").cast("date"))
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY securities)")
    return (
        alerts.filter(F.col("fraud_type") == NO_RECENT_QUOTE)
        .dropna(subset=["security_id", "event_time"])
        .groupBy(period_start("event_time", window_size).alias("window_start"))
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct("security_id").alias("securities"),
        )
        .withColumn("usual_securities", lower_median.over(day_window).cast("long"))
        .filter(F.col("securities") >= factor * F.col("usual_securities"))
    )


def no_quote_alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10-second windows in which stored no-quote alerts affect unusually many securities."""
    return detect_no_quote_storms(load(spark, data_dir, ALERT.table))


def latency_quantiles(alerts: DataFrame) -> DataFrame:
    """Estimate event-to-arrival latency quantiles in milliseconds, per arrival date and type."""
    latency_ms = millis_between("event_time", "arrived_at")
    quantiles = F.percentile_approx(latency_ms, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        alerts.filter(F.col("event_time").isNotNull())
        .groupBy(_date_of("arrived_at", "arrival_date"), "fraud_type")
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(latency_ms > 10_000).alias("over_10s"),
            *[
                quantiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p90_ms", "p99_ms"))
            ],
        )
    )


def alert_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles of the stored alerts and count those over the 10-second target."""
    return latency_quantiles(load(spark, data_dir, ALERT.table))


def estimate_hourly_distinct_counts(alerts: DataFrame) -> DataFrame:
    """Estimate distinct ids and securities per arrival hour, plus cumulative distinct ids.

    Theta sketches can be merged across hours, and are insensitive to row order and duplicates.
    """

    def build_sketch(col_name: str) -> Column:
        # Sketches ignore empty strings, so add a prefix to count them as values.
        return F.theta_sketch_agg(F.concat(F.lit("#"), col_name), _SKETCH_BITS)

    def merge_sketches(col_name: str) -> Column:
        return F.theta_union_agg(col_name, _SKETCH_BITS)

    hourly_stats = alerts.groupBy(
        period_start("arrived_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("alerts"),
        build_sketch("event_id").alias("ids"),
        F.theta_sketch_estimate(build_sketch("security_id")).alias(
            "distinct_securities"
        ),
    )
    cumulative_stats = running(
        hourly_stats,
        blocks=time_blocks(to_micros("hour_start"), 7 * DAY),
        order=["hour_start"],
        ids_so_far=cumulative(merge_sketches, F.col("ids")),
    )
    return cumulative_stats.select(
        "hour_start",
        "alerts",
        F.theta_sketch_estimate("ids").alias("distinct_ids"),
        "distinct_securities",
        F.theta_sketch_estimate("ids_so_far").alias("distinct_ids_so_far"),
    )


def distinct_alerts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly counts of distinct ids and securities in the stored alerts."""
    return estimate_hourly_distinct_counts(load(spark, data_dir, ALERT.table))


def stratified_sample(
    alerts: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` alert ids per arrival date, type and severity.

    An id's first message determines its stratum. The ids with the lowest hashes are selected, so
    the sample is independent of row order and partitioning.
    """
    stratum = F.struct(_date_of("arrived_at", "arrival_date"), "fraud_type", "severity")
    population = (
        alerts.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min(F.struct("msg_offset", stratum.alias("stratum"))).alias("first"))
        .select("event_id", "first.*")
    )
    by_stratum = Window.partitionBy("stratum")
    hash_rank = F.row_number().over(
        by_stratum.orderBy(F.xxhash64(F.lit(seed), "event_id"), "msg_offset")
    )
    stratum_sizes = population.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    return (
        population.withColumn("lot", hash_rank)
        .filter(F.col("lot") <= sample_size)
        .withColumn("draw_no", F.row_number().over(by_stratum.orderBy("msg_offset")))
        .join(stratum_sizes, "stratum")
        .select("stratum.*", "draw_no", "stratum_size", "msg_offset", "event_id")
    )


def alert_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of the stored alerts, stratified by day, type and severity."""
    return stratified_sample(load(spark, data_dir, ALERT.table))
