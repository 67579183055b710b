"""Tests for source mixing: Poisson resampling, target shares and shuffle order."""

import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from tapewatch.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns


def quantile(probability: float, mean: float) -> int:
    cdf = 0.0
    for copies in count():
        cdf += (
            math.exp(copies * math.log(mean) - mean - math.lgamma(copies + 1))
            if mean
            else 1
        )
        if cdf > probability:
            return copies


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 6_400 + ["books"] * 1_600 + [None] * 400
    return documents(
        spark, [(n, "ten bytes.", "en", source) for n, source in enumerate(sources)]
    )


def test_quantiles_match_poisson_distribution(spark):
    probabilities = [1e-9, 0.01, 0.3678, 0.3679, 0.5, 0.99, 0.999999]
    means = [0.0, 0.01, 1.0, 7.5, 2000.0]
    cases = spark.createDataFrame(
        [(p, m) for p in probabilities for m in means], ["chance", "mean"]
    )
    result = cases.withColumn(
        "copies", poisson_quantile(F.col("chance"), F.col("mean"))
    )
    for probability, mean, copies in result.collect():
        assert copies == quantile(probability, mean)


def test_sources_reach_their_target_shares(docs):
    weights = {"web": 2, "books": 5, None: 3, "absent": 10}
    source_counts = Counter(
        row.source for row in mix_sources(docs, weights, epochs=2).collect()
    )
    for source, share in {"web": 0.2, "books": 0.5, None: 0.3}.items():
        expected = share * 2 * 8_400
        assert abs(source_counts[source] - expected) < 4 * math.sqrt(expected)


def test_default_shares_are_proportional_to_sqrt_of_size(docs):
    shares = {
        row.source: row.target_share for row in compute_source_rates(docs).collect()
    }
    assert shares == pytest.approx({"web": 4 / 7, "books": 2 / 7, None: 1 / 7})


def test_global_shuffle_is_independent_of_partitioning(docs):
    mixed = mix_sources(docs).collect()
    assert mixed == mix_sources(docs.repartition(5)).collect()
    assert mixed != mix_sources(docs, seed=1).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        {row.shuffle_key for row in mixed}
    )
    assert {row.source for row in mixed[:50]} == {"web", "books", None}
    copies = Counter(row.doc_id for row in mixed)
    assert {(row.doc_id, row.copy_no) for row in mixed} == {
        (doc_id, n) for doc_id, total in copies.items() for n in range(total)
    }


def test_excludes_unlisted_sources_and_rejects_negative_weights(docs):
    assert {row.source for row in mix_sources(docs, {"books": 1}).collect()} == {
        "books"
    }
    assert mix_sources(docs, {"absent": 1}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})


def test_handles_edge_cases_and_extra_columns(spark):
    edge_case_docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    mixed = mix_sources(edge_case_docs, epochs=12)
    rows = mixed.collect()
    assert sorted(mixed.columns) == sorted(edge_case_docs.columns)
    assert {(row.doc_id, row.text) for row in rows} == set(EDGE_CASE_DOCUMENTS)
    assert {(row.rate, row.doc, row["odd.name"]) for row in rows} == {("theirs",) * 3}
    assert set(Counter(row.copy_no for row in rows if row.doc_id == -6).values()) == {2}
