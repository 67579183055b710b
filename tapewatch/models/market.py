"""Minute-level models: market sensitivity (beta) and activity anomaly scores."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.prices import exact_mid_price, is_usable_quote
from tapewatch.functions.times import MINUTE, from_micros, period_index
from tapewatch.schemas import QUOTE
from tapewatch.sources.tables import load, load_market
from tapewatch.workspace import materialize

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_THRESHOLD = 1e-12


def compute_minute_returns(quotes: DataFrame, max_abs_return: float = 0.1) -> DataFrame:
    """Compute log returns between the closes of consecutive minutes.

    Returns exceeding ``max_abs_return`` in magnitude are attributed to bad quotes and dropped.
    """
    close = F.max_by(
        exact_mid_price().cast("double"), F.struct("quote_time", "msg_offset")
    )
    closes = (
        quotes.filter(is_usable_quote())
        .groupBy(period_index("quote_time", MINUTE).alias("minute"), "security_id")
        .agg(close.alias("close"))
    )
    previous_closes = closes.select(
        (F.col("minute") + 1).alias("minute"),
        "security_id",
        F.col("close").alias("close_before"),
    )
    log_return = F.log(F.col("close") / F.col("close_before"))
    return (
        closes.join(previous_closes, ["minute", "security_id"])
        .select("minute", "security_id", log_return.alias("move"))
        .filter(F.abs("move") <= max_abs_return)
    )


def compute_market_sensitivity(quotes: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Estimate beta by OLS of each security's returns on the mean return of all securities."""
    returns = materialize(compute_minute_returns(quotes))
    market_returns = returns.groupBy("minute").agg(F.avg("move").alias("market"))
    minutes = F.col("minutes_used")
    beta = F.col("beta")
    residual_ss = F.greatest(F.col("total") - beta * F.col("joint"), F.lit(0.0))
    residual_sd = F.sqrt(residual_ss / (minutes - 2)).alias("residual_sd")
    return (
        returns.join(market_returns, "minute")
        .groupBy("security_id")
        .agg(
            F.count("*").alias("minutes_used"),
            F.regr_slope("move", "market").alias("beta"),
            F.regr_syy("move", "market").alias("total"),
            F.regr_sxy("move", "market").alias("joint"),
            (F.min("market") < F.max("market")).alias("market_varies"),
        )
        .filter((minutes >= min_minutes) & F.col("market_varies"))
        .select("security_id", minutes, beta, residual_sd)
    )


def market_sensitivity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each security's market beta and residual volatility from the stored quotes."""
    return compute_market_sensitivity(load(spark, data_dir, QUOTE.table))


def compute_minute_activity(executions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute quote and execution counts and the log range of positive prices by security-minute."""
    price = F.when(
        F.col("execution_price") > 0, F.col("execution_price").cast("double")
    )
    events = quotes.select("security_id", "quote_time").unionByName(
        executions.select("security_id", "execution_time", price.alias("price")),
        allowMissingColumns=True,
    )
    return (
        events.withColumn(
            "minute", period_index(F.coalesce("quote_time", "execution_time"), MINUTE)
        )
        .dropna(subset=["security_id", "minute"])
        .groupBy("minute", "security_id")
        .agg(
            from_micros(F.col("minute") * MINUTE).alias("minute_start"),
            F.count("quote_time").alias("quote_count"),
            F.count("execution_time").alias("execution_count"),
            F.coalesce(F.log(F.max("price") / F.min("price")), F.lit(0.0)).alias(
                "log_range"
            ),
        )
        .drop("minute")
    )


def with_anomaly_score(activity: DataFrame) -> DataFrame:
    """Add ``score``, the squared Mahalanobis distance from the mean, or null if undefined."""
    activity = materialize(activity)
    features = [F.log1p("quote_count"), F.log1p("execution_count"), F.col("log_range")]
    covariance_rows = [
        F.array(*[F.covar_pop(x, y) for y in features]) for x in features
    ]
    means, covariance = activity.agg(
        F.array(*map(F.avg, features)), F.array(*covariance_rows)
    ).first()
    covariance = np.array(covariance, dtype=float)
    if _is_singular(covariance):
        return activity.withColumn("score", F.lit(None).cast("double"))

    # Whiten with the inverse Cholesky factor so the score is a sum of squares and never negative.
    centred = [feature - mean for feature, mean in zip(features, means, strict=True)]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened = [
        sum(w * x for w, x in zip(row, centred, strict=True)) for row in whitening
    ]
    return activity.withColumn("score", sum(z * z for z in whitened))


def _is_singular(covariance: np.ndarray) -> bool:
    stddevs = np.sqrt(np.diag(covariance))
    if not np.all(stddevs > 0):
        return True
    return (
        np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        < _SINGULARITY_THRESHOLD
    )


def unusual_activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an activity anomaly score for each security and minute in the stored market data."""
    return with_anomaly_score(compute_minute_activity(*load_market(spark, data_dir)))
