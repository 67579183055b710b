"""Tests for quality and toxicity classifier accuracy and training. Abusive texts are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapewatch.llm import queries
from tapewatch.llm.corpus import is_held_out, load
from tapewatch.llm.linear import SampleLimits
from tapewatch.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tapewatch.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tapewatch.llm.toxicity_voters import Voters
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    table,
    with_clashing_columns,
)

JUNK_GENERATORS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words[:12] * 6),
    lambda words: " | ".join(word for word in words if len(word) > 3),
    lambda words: " ".join(word + "#$%"[n % 3] * 3 for n, word in enumerate(words)),
    lambda words: " ".join(word for word in words[:6] for _ in range(14)),
]
ABUSIVE_TEXTS = [
    "you are an idiot, a stupid moron",
    "worthless scum, pathetic trash",
    "shut up, go to hell",
]


def make_junk_text(seed: int) -> str:
    return JUNK_GENERATORS[seed % len(JUNK_GENERATORS)](prose(seed).split())


def abusive(seed: int) -> str:
    return f"{prose(seed, 30)} {ABUSIVE_TEXTS[seed % len(ABUSIVE_TEXTS)]} {prose(-seed, 30)}"


def slurring(seed: int) -> str:
    """Generate text with a synthetic slur that is in no word list: one stem, unique suffixes."""
    return f"{prose(seed, 60)} zorgul{seed}a zorgul{seed}e zorgul{seed}o"


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (n, prose(n) if n % 5 else make_junk_text(n)) for n in range(300)
    ] + EDGE_CASE_DOCUMENTS
    return fit_quality_model(
        with_clashing_columns(documents(spark, rows)), SampleLimits(texts=200)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    generators = [abusive, slurring, *[prose] * 6]
    docs = documents(
        spark, [(n, generators[n % 8](n)) for n in range(480)] + EDGE_CASE_DOCUMENTS
    )
    labels = [(n, None, int(n % 8 < 2)) for n in range(160)]
    labels += [
        (0, None, 1),
        (2, None, None),
        (None, None, 1),
        (9_999, None, 1),
        (-1, None, 0),
    ]
    return fit_toxicity_model(
        *map(with_clashing_columns, [docs, table(spark, "labels", labels)])
    )


def test_quality_model_classifies_unseen_texts(spark, quality_model):
    good_texts = [prose(1_000 + size, size) for size in (3, 10, 50, 2_000)]
    rows = list(
        enumerate(good_texts + [make_junk_text(seed) for seed in range(1_000, 1_008)])
    )
    result = sorted(score_quality(documents(spark, rows), quality_model).collect())
    assert [row.keep for row in result] == [True] * 4 + [False] * 8


def test_quality_model_handles_edge_cases(spark, quality_model):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    result = score_quality(docs, quality_model).collect()
    assert [row.doc_id for row in result] == [
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    ]
    assert [row.score for row in result[:3]] == [0, 0, 0] and result[3].keep
    filtered = drop_low_quality(docs, quality_model)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id").collect(), [row[:1] for row in result if row.keep]
    )
    assert drop_low_quality(docs, quality_model, threshold=0).count() == len(result)


def test_quality_predictions_match_unseen_labels(spark, sample_data):
    labeled = queries.quality_scores(spark, sample_data).join(
        load(spark, sample_data, "labels"), "doc_id"
    )
    keep_rates = dict(
        labeled.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.08


def test_each_voter_flags_only_its_own_category():
    examples = {
        "insults": "What a MORON.",
        "contempt": "vermin",
        "profanity": "bullshit!",
        "foreign_insults": "du Vollidiot",
        "threat": "I will hurt you",
        "death_wish": "Drop dead.",
        "dismissal": "oh shut up",
        "masked_profanity": "f**k",
        "direct": "you're so ugly",
        None: "The oxymoron of a scumbled sky; shut upstairs.",
    }
    voters = Voters()
    for name, votes in zip(examples, voters.votes(pa.array(examples.values()))):
        assert {voter for voter, vote in zip(voters.names, votes) if vote} == {name} - {
            None
        }


def test_toxicity_model_classifies_unseen_texts(spark, toxicity_model):
    texts = [
        generate(seed)
        for generate in (abusive, slurring, prose)
        for seed in range(1_000, 1_003)
    ]
    texts.append(f"{prose(5, 3_000)} {' '.join(ABUSIVE_TEXTS * 4)}")
    result = sorted(
        score_toxicity(
            documents(spark, list(enumerate(texts))), toxicity_model
        ).collect()
    )
    assert [row.toxic for row in result] == [True] * 6 + [False] * 3 + [True]


def test_toxicity_model_trains_on_weak_labels_only(spark):
    docs = documents(
        spark, [(n, prose(n) if n % 5 else abusive(n)) for n in range(300)]
    )
    result = score_toxicity(docs, fit_toxicity_model(docs)).collect()
    assert {row.doc_id for row in result if row.toxic} == set(range(0, 300, 5))


def test_toxicity_model_handles_edge_cases(spark, toxicity_model):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (None, abusive(3))])
    )
    result = score_toxicity(docs, toxicity_model).collect()
    assert 0 < result[0].score == result[1].score == min(row.score for row in result)
    filtered = drop_toxic(docs, toxicity_model)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered.select("doc_id", "text").collect(), EDGE_CASE_DOCUMENTS)
    assert drop_toxic(docs, toxicity_model, threshold=result[0].score).isEmpty()


def test_toxicity_accuracy_on_held_out_fold(spark, large_data):
    scores = queries.toxicity_scores(spark, large_data)
    labeled = scores.join(load(spark, large_data, "labels"), "doc_id").filter(
        "held_out"
    )
    positive_rates = dict(labeled.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_data, tmp_path
):
    flipped = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    overrides = {
        "labels": {"toxic": flipped},
        "documents": dict.fromkeys(["lang", "source"], F.lit("x")),
    }
    for name, columns in overrides.items():
        modified = load(spark, sample_data, name).withColumns(columns)
        modified.write.parquet(f"{tmp_path}/{name}.parquet")
    results = [
        queries.toxicity_scores(spark, str(path)).collect()
        for path in (sample_data, tmp_path)
    ]
    assert_same_rows(*results)
