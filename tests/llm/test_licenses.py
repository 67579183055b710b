"""Tests for license detection on synthetic documents, with pruning checked against brute force."""

import random
import textwrap

import pytest

from tapewatch.llm.license_templates import TEMPLATES, Template
from tapewatch.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under the terms of the GNU General Public Licence v2": "GPL-2.0",
    "It is released under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
    "Released under the MIT License.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Available under a Creative Commons Attribution-ShareAlike licence.": "CC-BY-SA",
    "© 2021 Nobody. ALL RIGHTS\nRESERVED": "All-Rights-Reserved",
    "All rights reserved. Licensed under the MIT License.": "MIT",
    "Released under the MIT License. Licensed under CC BY-ND 3.0.": "CC-BY-ND-3.0",
    "The general public is under the impression that MIT sells a license.": None,
}


def scan(spark, texts, *args):
    return sorted(
        scan_licenses(documents(spark, list(enumerate(texts))), *args).collect()
    )


def test_detects_notices_embedded_in_text(spark):
    result = scan(
        spark, [f"{prose(n)} {notice} {prose(-n)}" for n, notice in enumerate(NOTICES)]
    )
    assert [row.license for row in result] == list(NOTICES.values())
    assert result[-2].licenses == ["CC-BY-ND-3.0", "MIT"]


def test_distinguishes_similar_templates_regardless_of_formatting(spark):
    def as_comment(text):
        return textwrap.indent(textwrap.fill(" ".join(text.upper().split()), 50), " * ")

    result = scan(
        spark, [f"{prose(1)}\n{as_comment(t.text)}\n{prose(2)}" for t in TEMPLATES]
    )
    assert [(row.licenses, row.dice) for row in result] == [
        ([t.license], 1) for t in TEMPLATES
    ]


def test_pruned_search_matches_brute_force(spark):
    def bigrams(words):
        return set(zip(words, words[1:]))

    def best_dice(text, template):
        words = text.split()
        target = bigrams(template.split())
        passages = (
            bigrams(words[a:b]) for b in range(len(words) + 1) for a in range(b)
        )
        return max(
            2 * len(passage & target) / (len(passage) + len(target))
            for passage in passages
        )

    rng = random.Random(2)
    templates = [
        Template(
            f"L{size}", "permissive", " ".join(f"s{size}w{n}" for n in range(size))
        )
        for size in (3, 9, 25, 70)
    ]
    texts = []
    for n in range(60):
        words = replace_random_words(
            templates[n % 4].text, rng.randrange(n % 4 * 3 + 1), n
        ).split()
        pos = rng.randrange(len(words))
        words[pos:pos] = [f"extra{k}" for k in range(rng.choice([0, 1, 5, 20]))]
        texts.append(f"before it {' '.join(words)} after it")
    for text, row in zip(texts, scan(spark, texts, templates)):
        score, name = max((best_dice(text, t.text), t.license) for t in templates)
        assert (row.license, row.dice) == (
            (name, score) if score >= 0.8 else (None, None)
        )


def test_handles_edge_cases_and_extra_columns(spark):
    licensed_text = f"é {LONG_TEXT} Released under the MIT License."
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (1, licensed_text)])
    )
    *unmatched_rows, licensed_row = scan_licenses(docs).collect()
    assert_same_rows(
        unmatched_rows, [(n, None, None, None, [], []) for n, _ in EDGE_CASE_DOCUMENTS]
    )
    (match,) = licensed_row.matches
    assert (
        licensed_text.encode()[match.start : match.end]
        == b"Released under the MIT License"
    )


def test_rejects_template_without_bigrams(spark):
    with pytest.raises(ValueError, match="two words"):
        scan(spark, [], [Template("X", "permissive", "the licence")])
