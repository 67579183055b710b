"""A toxicity classifier trained by weak supervision.

Lexicons and patterns vote on every text. If labelled documents are available, lexicons of words,
stems and bigrams are first learned from them to cover languages missing from the supplied lists. A
generative label model then estimates the voters' accuracies and correlations, and assigns each text
a posterior label. These labels train a linear classifier over hashed features. Its weights are
non-negative, so benign words cannot offset abusive ones. Scores depend only on the text.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm import linear
from tapewatch.llm.arrays import apply_text_udf
from tapewatch.llm.frames import scratch_tables
from tapewatch.llm.label_models import CorrelatedVoters, pack_votes, unpack_votes
from tapewatch.llm.linear import Features, LinearScorer, SampleLimits
from tapewatch.llm.toxicity_voters import (
    Voters,
    build_feature_mask,
    compute_feature_strengths,
)
from tapewatch.llm.words import ALPHANUMERIC, Words

# Limits the size of the vote pattern table.
MAX_VOTERS = 20


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    label_model: CorrelatedVoters
    scorer: LinearScorer

    def score(self, text: Column | str) -> Column:
        """Score the full text's toxicity from 0 to 1. Null or empty text gets the lowest score."""
        scorer = self.scorer
        feature_mask = build_feature_mask(self.scorer.columns)

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, columns, values = _extract_features(texts, feature_mask)
            weights = scorer.weights[np.searchsorted(scorer.columns, columns)]
            logits = scorer.bias + np.bincount(rows, weights * values, len(texts))
            return pa.array(linear.sigmoid(logits))

        return apply_text_udf(score_batch, text, "double")


def _extract_features(texts: pa.Array, wanted: np.ndarray | None = None) -> Features:
    words = Words(texts, ALPHANUMERIC)
    return compute_feature_strengths(words, words.hashes(), wanted)


def _fit_scorer(sample: DataFrame) -> LinearScorer:
    """Fit a logistic regression using only features strongly associated with the toxic class."""
    base_rate = sample.agg(F.avg("target")).first()[0] or 0.0
    is_toxic_feature = F.col("target_mass") >= (base_rate + (1 - base_rate) / 3) * (
        F.col("mass") + 1
    )
    selected_features = linear.compute_feature_masses(sample).filter(is_toxic_feature)
    return linear.fit_logistic(
        sample, selected_features, prior=0.01, ridge=0.01, lasso=0.5
    )


def _aggregate_by_text(
    docs: DataFrame, labels: DataFrame, how: str, *extra_cols: Column
) -> DataFrame:
    """Return one row per distinct text, averaging the ``toxic`` label across duplicates."""
    keyed_docs = docs.select("doc_id", linear.lot(), *extra_cols)
    by_text = keyed_docs.join(labels, "doc_id", how).groupBy(keyed_docs.columns[1:])
    return by_text.agg(F.avg("toxic").alias("toxic"))


def _fit_label_model(texts: DataFrame, num_voters: int) -> CorrelatedVoters:
    count_exprs = {
        "open": F.isnull("toxic"),
        "clean": 1 - F.col("toxic"),
        "toxic": F.col("toxic"),
    }
    sums = [
        F.sum(expr.cast("double")).alias(name) for name, expr in count_exprs.items()
    ]
    pattern_counts = (
        texts.groupBy("pattern").agg(*sums).fillna(0).toArrow().sort_by("pattern")
    )
    unlabelled_counts, *labelled_counts = (
        pattern_counts[name].to_numpy() for name in count_exprs
    )
    votes = unpack_votes(pattern_counts["pattern"].to_numpy(), 2, num_voters)
    return CorrelatedVoters.fit(votes, unlabelled_counts, np.array(labelled_counts))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = Voters(),
    sample_limits: SampleLimits = SampleLimits(),
    false_negative_cost: float = 4.0,
) -> ToxicityModel:
    """Fit the label model on all distinct texts, then train the classifier on posterior labels.

    ``labels`` has ``doc_id`` and ``toxic``, where any non-zero value means toxic; nulls are ignored
    and conflicting labels averaged. The posterior of a labelled text is its label. Training uses a
    labelled and an unlabelled sample, each bounded by ``sample_limits``. If nothing is labelled
    toxic and no voter fires, as in an empty corpus, the model classifies every text as non-toxic.

    Scores are biased towards toxic by ``false_negative_cost``, the cost of a false negative
    relative to a false positive.
    """
    num_voters = len(voters.names)
    if num_voters > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS} voters are supported; merge some lexicons"
        )
    if labels is None:
        labels = docs.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    doc_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("double")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.avg("toxic").alias("toxic"))

    with scratch_tables(docs.sparkSession) as store:
        draw_sample = partial(
            linear.draw_sample,
            docs,
            featurize=_extract_features,
            bound=sample_limits,
            store=store,
        )
        labelled = draw_sample(
            _aggregate_by_text(docs, doc_labels, "inner")
        ).withColumn("target", F.col("toxic"))
        lexicon = _fit_scorer(labelled)
        scaled_weights = lexicon.weights / max(-lexicon.bias, 1)
        voters = replace(
            voters, learned=dict(zip(lexicon.columns.tolist(), scaled_weights.tolist()))
        )

        pattern = apply_text_udf(
            lambda batch: pa.array(pack_votes(voters.votes(batch), 2)), "text", "long"
        )
        texts = store(
            _aggregate_by_text(docs, doc_labels, "left", pattern.alias("pattern"))
        )
        label_model = _fit_label_model(texts, num_voters)
        unlabelled = linear.with_target(
            draw_sample(texts.filter(F.isnull("toxic"))),
            lambda patterns: label_model.posterior(
                unpack_votes(patterns, 2, num_voters)
            ),
        )
        scorer = _fit_scorer(labelled.unionByName(unlabelled.drop("pattern")))
    return ToxicityModel(
        voters,
        label_model,
        replace(scorer, bias=scorer.bias + np.log(false_negative_cost)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``toxic`` (``score >= threshold``) for every row.

    Null text is treated as empty. Duplicate rows and rows with null ids are scored normally.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("toxic", F.col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)
