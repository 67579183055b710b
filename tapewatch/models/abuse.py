"""Train a classifier for abusive executions from analyst verdicts.

The model is a logistic regression on a few quantized features. These have at most a few thousand
combinations, so one aggregation reduces any number of labeled examples to a small weighted table,
and training never rescans the executions.
"""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.prices import deviation, is_usable_quote, mid
from tapewatch.functions.times import to_micros
from tapewatch.operators.as_of import AsOfJoinSpec, as_of_join
from tapewatch.operators.rules import DEFAULT_RULES, RuleConfig, with_window_count
from tapewatch.plans.verdicts import labels
from tapewatch.sources import files
from tapewatch.sources.tables import load, load_market
from tapewatch.workspace import materialize, new_workspace

log = logging.getLogger(__name__)

FEATURES = ["deviation_percent", "unpriced", "unquoted", "in_spike", "log_window_count"]


class ModelMetrics(NamedTuple):
    """Class counts and AUC on the holdout set. ``auc`` is ``None`` unless both classes occur."""

    abusive: int
    benign: int
    auc: float | None


def _quantize(value: Column, step: float, top: float) -> Column:
    return F.floor(F.least(value, F.lit(top)) / step) * step


def build_execution_features(
    executions: DataFrame, quotes: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return ``execution_offset``, ``arrival_date`` and the ``FEATURES``, which are never null."""
    order_cols = ["quote_time", "msg_offset"]
    mids = quotes.filter(is_usable_quote()).select(
        "security_id", *order_cols, mid().alias("mid")
    )
    trades = executions.drop("execution_id")
    with_quotes = as_of_join(
        trades, mids, AsOfJoinSpec("security_id", "execution_time", order_cols)
    )

    price_deviation = deviation(F.col("execution_price"), F.col("previous.mid"))
    quote_age = to_micros("execution_time") - to_micros("previous.quote_time")
    window_count = F.coalesce("execution_count", F.lit(1))
    features = [
        _quantize(F.coalesce(price_deviation, F.lit(0.0)) * 100, step=0.25, top=6.0),
        price_deviation.isNull(),
        ~(quote_age <= rules.lookback).eqNullSafe(True),
        window_count > rules.volume_limit,
        _quantize(F.log2(window_count), step=0.5, top=8.0),
    ]
    return with_window_count(with_quotes, executions, rules.window).select(
        F.col("msg_offset").alias("execution_offset"),
        F.col("arrived_at").cast("date").alias("arrival_date"),
        *[
            value.cast("double").alias(name)
            for name, value in zip(FEATURES, features, strict=True)
        ],
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*FEATURES)))


def _aggregate_weighted_examples(examples: DataFrame) -> DataFrame:
    grouped = examples.dropna(subset=["label"]).groupBy(*FEATURES, "label")
    return grouped.agg(F.count("*").cast("double").alias("weight"))


def train(examples: DataFrame, model_dir: str) -> None:
    """Fit the model on rows with a ``label`` and save it in a new directory."""
    # A pseudocount of 0.5 per class keeps the fit defined when one or both classes are missing.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *[F.lit(0.0).alias(name) for name in FEATURES],
        F.col("id").cast("int").alias("label"),
        F.lit(0.5).alias("weight"),
    )
    train_df = _aggregate_weighted_examples(examples).unionByName(prior)
    # At most a few thousand rows, so sort them in one partition for a bitwise-reproducible model.
    train_df = train_df.repartition(1).sortWithinPartitions(*train_df.columns)
    estimator = LogisticRegression(weightCol="weight", regParam=0.001)
    estimator.fit(_with_feature_vector(materialize(train_df))).save(
        f"{model_dir}/model"
    )


def score(df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``score``, the probability of abuse predicted by the saved model."""
    predictions = LogisticRegressionModel.load(f"{model_dir}/model").transform(
        _with_feature_vector(df)
    )
    return predictions.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def evaluate(scored: DataFrame) -> ModelMetrics:
    """Compute class counts and ROC AUC for the scored rows that have a ``label``."""
    score_counts = materialize(
        scored.dropna(subset=["label"]).groupBy("score", "label").count()
    )
    class_counts = dict(score_counts.groupBy("label").sum("count").collect())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    )
    auc = evaluator.evaluate(score_counts) if len(class_counts) == 2 else None
    return ModelMetrics(class_counts.get(1, 0), class_counts.get(0, 0), auc)


def train_and_score(
    executions: DataFrame, quotes: DataFrame, reviews: DataFrame, model_dir: str
) -> tuple[DataFrame, ModelMetrics]:
    """Train with the latest arrival date held out, then score every execution.

    The model and its holdout metrics are saved in ``model_dir``.
    """
    (latest_date,) = executions.agg(F.max("arrived_at").cast("date")).first()
    is_held_out = F.col("arrival_date") == F.lit(latest_date)
    examples = materialize(
        build_execution_features(executions, quotes)
        .join(labels(reviews), "execution_offset", "left")
        .select("execution_offset", is_held_out.alias("held_out"), "label", *FEATURES)
    )
    train(examples.filter(~F.col("held_out")), model_dir)
    scored = score(examples, model_dir).drop(*FEATURES)
    metrics = evaluate(scored.filter("held_out"))
    files.create_json_atomically(
        executions.sparkSession, f"{model_dir}/quality.json", metrics._asdict()
    )
    log.info("held-out quality: %s", metrics)
    return scored, metrics


def abusive_execution_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored execution with its label, if any, and predicted probability of abuse."""
    reviews = load(spark, data_dir, "execution_reviews")
    model_dir = new_workspace(spark, "abuse-model")
    return train_and_score(*load_market(spark, data_dir), reviews, model_dir)[0]
