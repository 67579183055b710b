"""A weakly supervised quality classifier that needs no labelled data.

Overlapping heuristic labelling functions vote on every text. Expectation-maximisation estimates
their accuracies from their agreement and converts the votes into a probability that the text is
high quality. These posterior labels train a linear scorer over hashed words and word shapes.
Inference uses only the scorer, so it also covers texts on which the heuristics abstain or disagree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm import linear
from tapewatch.llm.arrays import apply_text_udf
from tapewatch.llm.frames import scratch_tables
from tapewatch.llm.label_models import (
    AGAINST,
    IndependentVoters,
    pack_votes,
    unpack_votes,
)
from tapewatch.llm.linear import Features, LinearScorer, SampleLimits
from tapewatch.llm.quality_signals import DIMENSION, LABELLERS, Signals

_NUM_VOTE_CHOICES = 3
# Features with less total mass in the sample could only get a negligible weight.
_MIN_FEATURE_MASS = 0.02


@dataclass(frozen=True)
class QualityModel:
    labellers: IndependentVoters
    scorer: LinearScorer

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality; 0 if null or without words."""
        weights = self.scorer.dense_weights(DIMENSION)
        bias = self.scorer.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            signals = Signals(texts)
            rows, columns = signals.occurrences()
            mean = np.bincount(rows, weights[columns], len(texts)) / np.maximum(
                signals.counts, 1
            )
            return pa.array(linear.sigmoid(bias + mean) * (signals.counts > 0))

        return apply_text_udf(score_batch, text, "double")


def _compute_vote_patterns(texts: pa.Array) -> pa.Array:
    return pa.array(pack_votes(Signals(texts).votes(), _NUM_VOTE_CHOICES))


def _unpack_vote_patterns(patterns: np.ndarray) -> np.ndarray:
    return unpack_votes(patterns, _NUM_VOTE_CHOICES, len(LABELLERS))


def _extract_features(texts: pa.Array) -> Features:
    signals = Signals(texts)
    rows, columns, counts = linear.count_features(*signals.occurrences())
    return Features(rows, columns, counts / signals.counts[rows])


def fit_quality_model(
    docs: DataFrame, sample_limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Fit the label model on all distinct texts, then train the scorer on a sample of them.

    Texts on which every labeller abstains are excluded. If none remain, the model accepts any text
    that contains words.
    """
    doc_votes = docs.select(
        linear.lot(),
        apply_text_udf(_compute_vote_patterns, "text", "long").alias("pattern"),
    )
    with scratch_tables(docs.sparkSession) as store:
        texts = store(doc_votes.distinct()).filter(F.col("pattern") != 0)
        pattern_counts = texts.groupBy("pattern").count().toArrow().sort_by("pattern")
        votes = _unpack_vote_patterns(pattern_counts["pattern"].to_numpy())
        at_most_one_against = (votes == AGAINST).sum(axis=1) <= 1
        label_model = IndependentVoters.fit(
            votes, pattern_counts["count"].to_numpy(), at_most_one_against
        )
        sample = linear.draw_sample(
            docs, texts, _extract_features, sample_limits, store
        )
        sample = linear.with_target(
            sample,
            lambda patterns: label_model.posterior(_unpack_vote_patterns(patterns)),
        )
        selected_features = linear.compute_feature_masses(sample).filter(
            F.col("mass") >= _MIN_FEATURE_MASS
        )
        return QualityModel(
            label_model,
            linear.fit_logistic(sample, selected_features, prior=0.9, ridge=0.05),
        )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``keep`` (``score >= threshold``) for every row.

    A null or empty text scores 0. Duplicate rows and rows with null ids are scored normally.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("keep", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") >= threshold)
