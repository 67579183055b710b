"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewatch.llm import jaccard, tiles
from tapewatch.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similarity_classes,
)
from tapewatch.llm.tiles import BlockSize
from tests.compare import assert_same_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)


def brute_force(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - config.words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + config.words]) for start in starts}
        )
    degrees = [0] * len(rows)
    classes = [{n} for n in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                classes[a] | classes[b],
            )
            for member in merged:
                classes[member] = merged
    class_ids = [
        min({rows[n][0] for n in members} - {None}, default=None) for members in classes
    ]
    return list(
        zip(
            [row[0] for row in rows],
            map(len, shingle_sets),
            class_ids,
            map(len, classes),
            degrees,
        )
    )


def make_near_duplicate_corpus() -> list[tuple]:
    """Build borderline near-duplicates, a transitive chain, exact ties and short texts of common shingles."""
    rng = random.Random(3)
    tokens = [f"w{n}" for n in range(200)]
    texts = [replace_random_words(prose(1, 90), rng.randrange(5), n) for n in range(70)]
    texts += [" ".join(tokens[start : start + 60]) for start in range(0, 140, 7)]
    texts += [
        " ".join(f"t{n}" for n in range(length))
        for length in (3, 4, 5, 7, 8, 13, 16, 21)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 14))) for _ in range(120)]
    texts += [f"{prose(2, 40)} {prose(n, n)}" for n in range(3, 30)]
    texts += [
        prose(40),
        prose(40).upper(),
        prose(40).replace(" ", "\r\n"),
        "É a",
        "é a",
    ] * 2
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(boundary=3, block=BlockSize(sets=8, shingles=500)),
        SimilarityConfig(boundary=1_000),
        SimilarityConfig(words=2, percent=50, boundary=2),
    ],
    ids=["light and heavy in small tiles", "all light", "linked by one shingle"],
)
def test_classes_and_links_match_brute_force(spark, rule):
    rows = make_near_duplicate_corpus()
    result = find_similarity_classes(documents(spark, rows), rule)
    assert_same_rows(result.collect(), brute_force(rows, rule))


def test_deduplication_with_pruning_keeps_one_document_per_class(spark):
    rows = make_near_duplicate_corpus()
    config = SimilarityConfig(boundary=0, block=BlockSize(sets=4))
    deduped = drop_near_duplicates(documents(spark, rows), config).collect()
    assert sorted(row.doc_id for row in deduped) == sorted(
        {row[2] for row in brute_force(rows, config)}
    )


def test_deduplicates_large_cluster_with_linear_comparisons(spark, monkeypatch):
    block_counts, original_compare = [], tiles.compare

    def compare_spy(members, *args):
        block_counts.extend(members.selectExpr("sum(active_blocks)").dropna().collect())
        return original_compare(members, *args)

    monkeypatch.setattr(tiles, "compare", compare_spy)
    docs = documents(spark, [(n, f"{prose(1, 60)} visitor{n}") for n in range(600)])
    deduped = drop_near_duplicates(docs, SimilarityConfig(block=BlockSize(sets=20)))
    assert [row.doc_id for row in deduped.collect()] == [0]
    assert sum(blocks for (blocks,) in block_counts) == 600


def test_handles_edge_cases_and_extra_columns(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (5, replace_random_words(LONG_TEXT, 100, 1)),
        (6, prose(-9)),
        (7, prose(-8)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert_same_rows(
        find_similarity_classes(docs).collect(), brute_force(rows, SimilarityConfig())
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = set(EDGE_CASE_DOCUMENTS) - {(None, prose(-9))} | {(6, prose(-9))}
    assert_same_rows(deduped.select("doc_id", "text").collect(), expected)


def test_prefix_cutoff_depends_on_scan_cost(spark):
    def choose_cutoff(*set_stats):
        return jaccard.choose_prefix_cutoff(
            spark.createDataFrame(set_stats, "prefix int, longest_list long")
        )

    assert choose_cutoff() == choose_cutoff((2, 3), (50, 3)) == 0
    assert choose_cutoff((2, 5_000), (4, 5_000), (50, 5_000)) == 4
    assert choose_cutoff((2, 5_000), (4, 3), (50, 900_000)) == 50


@settings(deadline=None)
@given(*[st.lists(st.frozensets(st.integers(0, 5)), min_size=1, max_size=60)] * 2)
def test_overlap_counts_are_exact_for_short_and_long_posting_lists(left, right):
    sides = [
        pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right * 3)
    ]
    expected = [
        [len(left_set & right_set) for right_set in right * 3] for left_set in left
    ]
    assert np.array_equal(tiles.count_overlaps(*sides), expected)
