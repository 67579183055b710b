"""Tests for winnowing-based decontamination against a brute-force comparison of all windows."""

import random
import re

import pytest

from tapewatch.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_same_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    table,
    with_clashing_columns,
)


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(docs: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    rows = []
    for doc_id, text in docs:
        words = tokenize_words(text)
        hits = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(words[start : start + size]):
                    hits.update(range(start, start + size))
                    matched_ids |= ids - {None}
        rows.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(hits),
                sorted(matched_ids),
                bool(hits),
            )
        )
    return rows


def collect_with_expanded_spans(df) -> list[tuple]:
    rows = df.collect()
    assert all(
        a.end < b.start for row in rows for a, b in zip(row.spans, row.spans[1:])
    )
    return [
        (*r[:3], [pos for span in r.spans for pos in range(*span)], *r[4:])
        for r in rows
    ]


@pytest.mark.parametrize(
    ("window", "bitmap_bits"), [(10, 20), (10, 1), (5, 20), (1, 20)]
)
def test_repetitive_texts_match_brute_force(spark, window, bitmap_bits):
    rng = random.Random(window)

    def make_text(min_words, max_words):
        words = rng.choices(
            ["a", "A", "b", "b", "é"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    docs = [(n, make_text(0, 90)) for n in range(150)] + [(150, "a " * 300)]
    items = [(n, make_text(6, 30)) for n in range(25)] + [(25, "a " * 40)]
    result = find_contamination(
        documents(spark, docs), table(spark, "benchmark", items), window, bitmap_bits
    )
    assert_same_rows(
        collect_with_expanded_spans(result), brute_force(docs, items, window)
    )


def test_detects_full_window_overlaps_and_ignores_shorter_ones(spark):
    item = [f"q{n}" for n in range(40)]
    docs = [
        (
            100 * size + start,
            f"{prose(start, start)} {' '.join(item[start : start + size])} end",
        )
        for size in (9, 10)
        for start in range(31)
    ]
    result = find_contamination(
        documents(spark, docs), table(spark, "benchmark", [(1, " ".join(item))])
    )
    assert {(row.doc_id // 100, row.n_hit) for row in result.collect()} == {
        (9, 0),
        (10, 10),
    }


def test_handles_edge_cases_and_extra_columns(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, LONG_TEXT[-300:]),
        (None, prose(-9)),
        (5, "漢字"),
    ]
    items += [(4, prose(-8))] * 2
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    benchmark = with_clashing_columns(table(spark, "benchmark", items))
    expected = brute_force(EDGE_CASE_DOCUMENTS, items, 10)
    assert_same_rows(
        collect_with_expanded_spans(find_contamination(docs, benchmark)), expected
    )
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert_same_rows(
        clean.select("doc_id").collect(), [row[:1] for row in expected if not row[-1]]
    )


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        documents(spark, [(1, prose(1))]), table(spark, "benchmark", [])
    )
    assert result.collect() == [(1, 80, 0, [], [], False)]
