"""Evaluate the detection rules against analysts' verdicts on executions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.rules import (
    DEFAULT_RULES,
    RuleConfig,
    recent_mids,
    with_window_count,
)
from tapewatch.sources.tables import load, load_market


def labels(reviews: DataFrame) -> DataFrame:
    """Label executions by latest verdict: 1 for ``abusive``, 0 for ``benign``. Drop the rest."""
    verdict = F.col("verdict")
    label = F.when(verdict == "abusive", 1).when(verdict == "benign", 0)
    latest = reviews.groupBy("execution_offset").agg(
        F.max_by(label, "review_id").alias("label")
    )
    return latest.dropna()


def compute_rule_precision(
    executions: DataFrame,
    quotes: DataFrame,
    reviews: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Compute each rule's flagged count, precision and recall on the labelled executions.

    Suspicious trades are reviewed more often, so the sample is biased. Use the metrics to compare
    rules, not as market-wide rates.
    """
    execution_labels = labels(reviews).withColumnRenamed(
        "execution_offset", "msg_offset"
    )
    quote_stats = (
        recent_mids(
            executions.join(execution_labels, "msg_offset"), quotes, rules, "left"
        )
        .groupBy("execution_offset", "label", "execution_time", "security_id")
        .agg(F.max("deviation").alias("worst"), F.sum("quotes").alias("quotes"))
    )
    features = with_window_count(quote_stats, executions, rules.window)
    predicates = {
        "price": F.col("worst") > rules.deviation_limit,
        "price_high": F.col("worst") > rules.high_deviation_limit,
        "no_quote": F.col("quotes").isNull(),
        "volume": F.col("execution_count") > rules.volume_limit,
    }
    predicates["any"] = (
        predicates["price"] | predicates["no_quote"] | predicates["volume"]
    )

    def build_metrics(rule: str, is_flagged: Column) -> Column:
        is_abusive = F.col("label") == 1
        true_positives = F.count_if(is_flagged & is_abusive)
        return F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(is_flagged).alias("caught"),
            true_positives.alias("abusive"),
            F.try_divide(true_positives, F.count_if(is_flagged)).alias("precision"),
            F.try_divide(true_positives, F.count_if(is_abusive)).alias("recall"),
        )

    metrics = F.array(
        *[build_metrics(rule, is_flagged) for rule, is_flagged in predicates.items()]
    )
    return features.agg(metrics.alias("lines")).select(F.inline("lines"))


def rule_precision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's precision and recall against the stored verdicts."""
    return compute_rule_precision(
        *load_market(spark, data_dir), load(spark, data_dir, "execution_reviews")
    )
