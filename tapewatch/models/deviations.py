"""Per-security statistics of price deviation from quotes, to validate the fixed price limits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.rules import DEFAULT_RULES, RuleConfig, recent_mids
from tapewatch.operators.weighted import weighted_quantiles
from tapewatch.schemas import DOUBLE, INT, LONG, TEXT, columns
from tapewatch.sources.tables import load_market
from tapewatch.workspace import BROADCAST_ROWS, materialize

_THRESHOLD_SCHEMA = columns(
    security_id=TEXT, pairs=LONG, kept_pairs=LONG, rounds=INT, threshold=DOUBLE
)
# Absolute and relative tolerances, so rounding can't clip a value on the threshold at any scale.
_CLIP_TOLERANCE = 1e-12
_ROUNDING_TOLERANCE = 1e-14


def compute_pair_deviations(
    executions: DataFrame, quotes: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Count execution-quote pairs with a positive mid per security and deviation, as ``weight``."""
    return (
        recent_mids(executions, quotes, rules)
        .filter((F.col("mid") > 0) & F.col("execution_price").isNotNull())
        .groupBy("security_id", "deviation")
        .agg(F.sum("quotes").alias("weight"))
    )


def deviation_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's p50, p95 and p99 deviation from the stored market data."""
    # Use exact quantiles: sketches don't support weights, and an active security has far more
    # pairs than distinct values.
    deviations = compute_pair_deviations(*load_market(spark, data_dir))
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return weighted_quantiles(
        deviations, "security_id", "deviation", quantiles
    ).withColumnRenamed("total", "pairs")


def compute_clipped_thresholds(
    deviations: DataFrame, sigmas: float = 3.0, max_iterations: int = 20
) -> DataFrame:
    """Compute each security's mean plus ``sigmas`` standard deviations by iterative sigma clipping.

    The output of ``compute_pair_deviations`` stays distributed regardless of skew. Each iteration
    only lowers a filter threshold, computing the mean first and then the variance about that mean.
    """
    value = F.col("deviation")
    weight = F.col("weight")
    upper_bound = F.col("threshold") * (1 + _ROUNDING_TOLERANCE) + _CLIP_TOLERANCE
    variance = F.sum(weight * F.pow(value - F.col("mean"), 2)) / F.sum(weight)

    values = materialize(deviations)

    def drop_outliers(thresholds: DataFrame) -> DataFrame:
        return values.join(thresholds, "security_id").filter(value <= upper_bound)

    pending = values.groupBy("security_id").agg(
        F.sum(weight).alias("pairs"), F.max(value).alias("threshold")
    )
    can_broadcast = pending.count() <= BROADCAST_ROWS
    join_hint = "broadcast" if can_broadcast else "shuffle_hash"
    results = []
    for iteration in range(max_iterations + 1):
        means = (
            drop_outliers(pending.hint(join_hint))
            .groupBy("security_id", "pairs", "threshold")
            .agg((F.sum(weight * value) / F.sum(weight)).alias("mean"))
        )
        stats = materialize(
            drop_outliers(means.hint(join_hint))
            .groupBy("security_id", "pairs", "mean")
            .agg(
                F.sum(weight).alias("kept_pairs"),
                F.lit(iteration).alias("rounds"),
                (F.col("mean") + sigmas * F.sqrt(variance)).alias("threshold"),
                F.max(value).alias("largest"),
            )
        )
        is_done = (F.col("largest") <= upper_bound) | F.lit(iteration == max_iterations)
        results.append(stats.filter(is_done).select(*_THRESHOLD_SCHEMA.fieldNames()))
        pending = stats.filter(~is_done)
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, results)


def clipped_deviation_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's sigma-clipped deviation threshold from the stored market data."""
    return compute_clipped_thresholds(
        compute_pair_deviations(*load_market(spark, data_dir))
    )
