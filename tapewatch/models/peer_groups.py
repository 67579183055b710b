"""Cluster securities into peer groups so that rules can be tuned per group."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.prices import is_usable_quote, mid
from tapewatch.operators.weighted import weighted_quantiles
from tapewatch.sources.tables import load_market
from tapewatch.workspace import materialize

PEER_FEATURES = ["log_quotes", "trade_ratio", "median_spread"]
_SECURITIES_PER_TASK = 100_000


def compute_median_spreads(quotes: DataFrame) -> DataFrame:
    """Compute each security's count of usable ``quotes`` and exact lower median relative spread."""
    spread = (
        F.col("ask_price").cast("double") - F.col("bid_price").cast("double")
    ) / mid()
    spreads = (
        quotes.filter(is_usable_quote())
        .groupBy("security_id", spread.alias("spread"))
        .agg(F.count("*").alias("weight"))
    )
    medians = weighted_quantiles(
        spreads, "security_id", "spread", {"median_spread": 0.5}
    )
    return medians.withColumnRenamed("total", "quotes")


def build_security_features(
    executions: DataFrame, quotes: DataFrame, min_quotes: int = 20
) -> DataFrame:
    """Compute ``PEER_FEATURES`` for each security with at least ``min_quotes`` usable quotes."""
    trade_counts = executions.groupBy("security_id").agg(F.count("*").alias("trades"))
    return (
        compute_median_spreads(quotes)
        .filter(F.col("quotes") >= min_quotes)
        .join(trade_counts, "security_id", "left")
        .select(
            "security_id",
            F.log("quotes").alias("log_quotes"),
            (F.coalesce("trades", F.lit(0)) / F.col("quotes")).alias("trade_ratio"),
            "median_spread",
        )
    )


def with_clusters(features: DataFrame, k: int = 4, num_runs: int = 3) -> DataFrame:
    """Add ``cluster_no`` from the best of ``num_runs`` k-means runs on standardized features."""
    features = materialize(features)
    # Seeded initialization is reproducible only with deterministic partitioning and row order.
    num_partitions = features.count() // _SECURITIES_PER_TASK + 1
    partitioned = features.repartition(
        num_partitions, "security_id"
    ).sortWithinPartitions("security_id")
    features = materialize(partitioned)

    stddev_exprs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in PEER_FEATURES
    ]
    means, stddevs = features.agg(
        F.array(*map(F.avg, PEER_FEATURES)), F.array(*stddev_exprs)
    ).first()
    if not any(stddevs):
        return features.withColumn("cluster_no", F.lit(0))
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(PEER_FEATURES, means, stddevs, strict=True)
    ]
    points = features.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(k=k, initSteps=k, maxIter=200, tol=1e-6, predictionCol="cluster_no")
    estimators = [kmeans.copy({kmeans.seed: seed}) for seed in range(num_runs)]
    with ThreadPoolExecutor(num_runs) as pool:
        models = list(pool.map(lambda estimator: estimator.fit(points), estimators))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(points).drop("features")


def security_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored securities into four peer groups by quote count, trade ratio and spread."""
    return with_clusters(build_security_features(*load_market(spark, data_dir)))
