"""Market feed audits: data quality, lateness, idle periods, duplicate IDs, coverage and skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tapewatch.functions.prices import is_usable_quote
from tapewatch.functions.times import (
    DAY,
    SECOND,
    floor_div,
    from_micros,
    to_micros,
    micros_to_millis,
)
from tapewatch.operators.lateness import with_lateness
from tapewatch.operators.ordered import TIME_BLOCK
from tapewatch.operators.rules import DEFAULT_RULES
from tapewatch.schemas import EXECUTION, QUOTE, RecordType
from tapewatch.sources.tables import load, load_market


def _audit_feeds(
    executions: DataFrame,
    quotes: DataFrame,
    audit_fn: Callable[[DataFrame, RecordType], DataFrame],
) -> DataFrame:
    """Apply ``audit_fn`` to both feeds and union the results, with a leading ``feed`` column."""
    quote_audit, execution_audit = [
        audit_fn(df, record).select(F.lit(record.table).alias("feed"), "*")
        for df, record in ((quotes, QUOTE), (executions, EXECUTION))
    ]
    return quote_audit.unionByName(execution_audit)


def defects(rows: DataFrame, record: RecordType) -> DataFrame:
    """Count the rows per arrival date with each defect that can cause missed or false alerts."""

    def is_null_or_empty(col_name: str) -> Column:
        return F.coalesce(col_name, F.lit("")) == ""

    event_time = F.col(record.time_column)
    price_cols = record.price_columns
    first_price = F.col(price_cols[0])
    last_price = F.col(price_cols[-1])
    checks = {
        "missing_id": is_null_or_empty(record.id_column),
        "missing_security": is_null_or_empty("security_id"),
        "odd_security": F.col("security_id").rlike("[^A-Z0-9]"),
        "missing_time": event_time.isNull(),
        "future_time": event_time > F.col("arrived_at"),
        "missing_price": first_price.isNull() | last_price.isNull(),
        "nonpositive_price": F.least(first_price, last_price) <= 0,
        "crossed_quotes": first_price > last_price,
    }
    return rows.groupBy(F.col("arrived_at").cast("date").alias("arrival_date")).agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(condition).alias(name) for name, condition in checks.items()],
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily defect counts for both stored feeds."""
    return _audit_feeds(*load_market(spark, data_dir), defects)


def late_shares(
    rows: DataFrame,
    record: RecordType,
    tolerances: Sequence[int] = (0, 1, 2, 5, 10, 30, 60, 600),
) -> DataFrame:
    """Return the count and share of timestamped rows that are late at each tolerance (seconds)."""

    def build_lateness_stats(tolerance_seconds: int) -> Column:
        late_count = F.count_if(F.col("lateness") > tolerance_seconds * SECOND)
        return F.struct(
            F.lit(tolerance_seconds).alias("tolerance_seconds"),
            F.count("*").alias("timed_rows"),
            late_count.alias("late_rows"),
            F.try_divide(late_count, F.count("*")).alias("late_share"),
        )

    timestamped = rows.filter(F.col(record.time_column).isNotNull())
    stats = F.array(*map(build_lateness_stats, tolerances)).alias("shares")
    return (
        with_lateness(timestamped, record.time_column)
        .agg(stats)
        .select(F.inline("shares"))
    )


def lateness_tolerance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late rows in both stored feeds at each of the eight default tolerances."""
    return _audit_feeds(*load_market(spark, data_dir), late_shares)


def repeated_ids(rows: DataFrame, record: RecordType) -> DataFrame:
    """Classify duplicate IDs as ``resent`` if all their records match, otherwise ``collision``."""
    versions = (
        rows.filter(F.col(record.id_column).isNotNull())
        .groupBy(*record.fields)
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    return (
        versions.groupBy(F.col(record.id_column).alias("record_id"))
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("versions"),
            F.when(F.count("*") == 1, "resent").otherwise("collision").alias("finding"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        .filter(F.col("messages") > 1)
    )


def id_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resent records and ID collisions in both stored feeds."""
    return _audit_feeds(*load_market(spark, data_dir), repeated_ids)


def find_idle_periods(
    executions: DataFrame, quotes: DataFrame, threshold: int = 5 * SECOND
) -> DataFrame:
    """Find intraday arrival gaps longer than ``threshold`` and count the other feed's rows in each.

    Arrivals are bucketed into slots of width ``threshold``. A longer gap cannot fit within one
    slot, so only the first and last arrival of each slot are needed to find every gap.
    """
    arrival_micros = F.col("instant")
    arrivals = _audit_feeds(
        executions,
        quotes,
        lambda df, _: df.select(to_micros("arrived_at").alias("instant")),
    ).withColumn("slot", floor_div(arrival_micros, threshold))
    gap_start = F.col("since")
    gap_end = F.col("until")
    gaps = (
        arrivals.groupBy("feed", floor_div(arrival_micros, DAY).alias("day"), "slot")
        .agg(F.min(arrival_micros).alias("until"), F.max(arrival_micros).alias("last"))
        .withColumn(
            "since",
            F.lag("last").over(Window.partitionBy("feed", "day").orderBy("slot")),
        )
        .filter(gap_end - gap_start > threshold)
        .withColumn(
            "slot", F.explode(F.sequence(floor_div(gap_start, threshold), "slot"))
        )
    )
    other_feed = F.when(F.col("feed") == QUOTE.table, EXECUTION.table).otherwise(
        QUOTE.table
    )
    other_feed_counts = arrivals.groupBy(
        other_feed.alias("feed"), "slot", "instant"
    ).count()
    is_in_gap = (gap_start < arrival_micros) & (arrival_micros < gap_end)
    return (
        gaps.join(other_feed_counts, ["feed", "slot"], "left")
        .groupBy("feed", "since", "until")
        .agg(
            F.sum(F.when(is_in_gap, F.col("count")).otherwise(0)).alias(
                "other_feed_rows"
            )
        )
        .select(
            "feed",
            from_micros(gap_start).alias("idle_from"),
            from_micros(gap_end).alias("idle_until"),
            micros_to_millis(gap_end - gap_start).alias("idle_ms"),
            "other_feed_rows",
        )
    )


def feed_idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a stored feed was idle for more than 5 seconds."""
    return find_idle_periods(*load_market(spark, data_dir))


def compute_quote_coverage(
    quotes: DataFrame, max_age_ms: int = DEFAULT_RULES.lookback_ms
) -> DataFrame:
    """Compute duration, freshness and time-weighted spread of usable quotes per security and date.

    A quote prevails until the next one. Durations are first computed within time blocks, so only
    the last quote of each block needs a lookup in the next block.
    """
    quote_micros = F.col("instant")
    duration = F.col("duration")
    group_keys = ["security_id", "day"]
    deduped_quotes = (
        quotes.filter(is_usable_quote())
        .groupBy(to_micros("quote_time").alias("instant"), "security_id")
        .agg(
            F.max_by(F.col("ask_price") - F.col("bid_price"), "msg_offset").alias(
                "spread"
            )
        )
        .withColumns(
            {
                "day": floor_div(quote_micros, DAY),
                "block": floor_div(quote_micros, TIME_BLOCK),
            }
        )
    )

    def millis_until_next(start_col: str, window: WindowSpec) -> Column:
        return F.coalesce(
            micros_to_millis(F.lead(start_col).over(window) - quote_micros), F.lit(0)
        )

    fresh_ms = F.least(duration, F.lit(max_age_ms))
    weighted_spread = duration * F.col("spread").cast("double")
    block_window = Window.partitionBy("block", *group_keys).orderBy("instant")
    day_window = Window.partitionBy(*group_keys).orderBy("block")
    block_stats = (
        deduped_quotes.withColumn(
            "duration", millis_until_next("instant", block_window)
        )
        .groupBy("block", *group_keys)
        .agg(
            F.count("*").alias("quotes"),
            F.sum(duration).alias("span"),
            F.sum(fresh_ms).alias("fresh"),
            F.max(duration).alias("longest"),
            F.sum(weighted_spread).alias("weighted"),
            F.min(quote_micros).alias("opening"),
            F.max(quote_micros).alias("instant"),
            F.max_by("spread", quote_micros).alias("spread"),
        )
        .withColumn("duration", millis_until_next("opening", day_window))
    )
    span_ms = F.sum(F.col("span") + duration)
    quote_date = from_micros(F.col("day") * DAY).cast("date").alias("quote_date")
    return (
        block_stats.groupBy(*group_keys)
        .agg(
            quote_date,
            F.sum("quotes").alias("quotes"),
            span_ms.alias("span_ms"),
            F.sum(F.col("fresh") + fresh_ms).alias("fresh_ms"),
            F.max(F.greatest("longest", duration)).alias("longest_gap_ms"),
            F.try_divide(F.sum(F.col("weighted") + weighted_spread), span_ms).alias(
                "mean_spread"
            ),
        )
        .drop("day")
    )


def quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fresh-quote coverage and time-weighted spread for each security."""
    return compute_quote_coverage(load(spark, data_dir, QUOTE.table))


def compute_quote_shares(quotes: DataFrame) -> DataFrame:
    """Return each security's quote count and share of all quotes."""
    count = F.count("*")
    share = F.try_divide(count, F.lit(quotes.count()))
    return quotes.groupBy("security_id").agg(
        count.alias("quote_count"), share.alias("quote_share")
    )


def quote_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skew of the stored quotes across securities."""
    return compute_quote_shares(load(spark, data_dir, QUOTE.table))
