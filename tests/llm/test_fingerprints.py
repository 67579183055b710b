"""Tests for Order MinHash: agreement with a reference implementation and similarity properties."""

import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tapewatch.llm.fingerprints import (
    OrderMinHash,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)


def spark_hash(*values: int | str) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            value if isinstance(value, str | bytes) else struct.pack("<q", value), state
        )
    return state - (state >> 63 << 64)


def brute_force(text: str | None, scheme: OrderMinHash) -> str:
    """Compute a reference fingerprint, ranking all (k-mer, occurrence) pairs by each slot's hash."""
    tokens = [
        spark_hash(t)
        for t in re.split(scheme.separator, text or "", flags=re.ASCII)
        if t
    ]
    occurrences, kmers = Counter(), []
    for start in range(max(len(tokens) - scheme.kmer_size, 0) + 1):
        kmer = spark_hash(*tokens[start : start + scheme.kmer_size]) >> 31 << 31
        kmers.append(spark_hash(kmer, struct.pack("<i", occurrences[kmer])) >> 31 << 31)
        occurrences[kmer] += 1
    slot_hashes = []
    for slot in range(scheme.slots):
        offset = (2**64 * slot // scheme.slots - 2**63) >> 31 << 31
        ranked = sorted(
            range(len(kmers)), key=lambda pos: (kmers[pos] - offset) % 2**64
        )
        selected = [kmers[pos] for pos in sorted(ranked[: scheme.tuple_size])]
        slot_hashes.append(f"{spark_hash(offset, *selected) % 2**64 >> 32:08x}")
    return "".join(slot_hashes)


def compute_similarities(spark, original, variants, scheme=OrderMinHash(slots=256)):
    pairs = spark.createDataFrame(
        [(original, variant) for variant in variants], ["one", "other"]
    )
    similarity = fingerprint_similarity(
        scheme.fingerprint(F.col("one")), scheme.fingerprint(F.col("other"))
    )
    return [score for (score,) in pairs.coalesce(1).select(similarity).collect()]


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(4, 3, 10, separator="")]
)
def test_fingerprints_match_brute_force(spark, scheme):
    texts = [
        "a",
        "a b",
        "a b c",
        "b a " * 40,
        "a a a a a b a a",
        *(prose(n, 30 * n) for n in range(6)),
    ]
    result = fingerprint_documents(
        documents(spark, list(enumerate(texts))), scheme
    ).collect()
    assert_same_rows(
        result, [(n, brute_force(text, scheme)) for n, text in enumerate(texts)]
    )


def test_handles_edge_cases_and_extra_columns(spark):
    scheme = OrderMinHash(slots=4)
    result = fingerprint_documents(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), scheme
    )
    assert_same_rows(
        result.collect(),
        [(n, brute_force(text, scheme)) for n, text in EDGE_CASE_DOCUMENTS],
    )


def test_similarity_decreases_with_edit_distance(spark):
    text = prose(1, 1_000)
    scores = compute_similarities(
        spark,
        text,
        [
            *(replace_random_words(text, n, n) for n in (0, 10, 60, 250)),
            prose(2, 1_000),
        ],
    )
    assert scores[0] == 1 and scores[-1] == 0
    assert all(previous > current for previous, current in zip(scores, scores[1:]))


def test_similarity_depends_on_kmer_order_and_frequency(spark):
    words = [f"w{n}" for n in range(600)]
    variants = [" ".join(reversed(words)), " ".join(words * 3)]
    reversed_score, tripled_score = compute_similarities(
        spark, " ".join(words), variants, OrderMinHash(1, 2, 256)
    )
    assert reversed_score == 0 and 0 < tripled_score < 0.25
