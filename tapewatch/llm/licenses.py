"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

A licence is usually a small part of a document, so templates are compared with passages. Two bigram
sets can reach a coefficient t only if the smaller is at least t / (2 - t) times the size of the
larger. This bound prunes templates that are too large given the bigrams a text shares with the
template vocabulary, and caps the passage length to test against the rest. The scan needs no
shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    find_in_sorted,
    to_list_array,
    apply_text_udf,
    to_struct_array,
)
from tapewatch.llm.license_templates import CATEGORIES, TEMPLATES, Template
from tapewatch.llm.words import ALPHANUMERIC, Words, ngram_hashes, word_hashes

# Words ignored because they vary between copies of a licence, and canonical forms of variants.
_IGNORED_WORDS = ["a an the of terms version v 0 c ©", *map(str, range(1950, 2100))]
_CANONICAL_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "https": "http",
    "noderivs": "noderivatives",
    "owner": "holder",
} | {f"v{major}": str(major) for major in range(1, 5)}

_MATCH_SCHEMA = (
    "struct<license: string, category: string, dice: double, start: long, end: long>"
)
_ROUNDING_TOLERANCE = 1e-9


class _Match(NamedTuple):
    """A match on bigrams ``first`` to ``last``. ``evidence`` is shared minus differing bigrams."""

    evidence: int
    dice: float
    template: int
    first: int
    last: int


class _Normaliser:
    def __init__(self) -> None:
        replacements = dict.fromkeys(word_hashes(_IGNORED_WORDS), 0)
        replacements |= zip(
            word_hashes(_CANONICAL_WORDS), word_hashes(_CANONICAL_WORDS.values())
        )
        self._variants, self._meanings = np.array(
            sorted(replacements.items()), np.uint64
        ).T.copy()

    def bigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bigram hashes of the normalised texts and each bigram's two word indices."""
        hashes = words.hashes()
        hits, variant_idx = find_in_sorted(hashes, self._variants)
        hashes[hits] = self._meanings[variant_idx]
        word_idx = np.flatnonzero(hashes)
        same_text = np.diff(words.rows[word_idx]) == 0
        return (
            ngram_hashes(hashes[word_idx], 2)[same_text],
            word_idx[:-1][same_text],
            word_idx[1:][same_text],
        )


class _Scanner:
    """Matches texts against a boolean template-by-bigram matrix, sorted by template size."""

    def __init__(self, templates: Sequence[Template], threshold: float) -> None:
        self._normaliser = _Normaliser()
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._size_ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE
        words = Words(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        bigrams, first_words, _ = self._normaliser.bigrams(words)
        self._known, columns = np.unique(bigrams, return_inverse=True)
        has_bigram = np.zeros((len(templates), len(self._known)), bool)
        has_bigram[words.rows[first_words], columns] = True
        if not (len(templates) and has_bigram.any(axis=1).all()):
            raise ValueError(
                "a scan needs templates, each of two words or more once normalised"
            )
        order = np.argsort(has_bigram.sum(axis=1), kind="stable")
        self._templates = [templates[index] for index in order]
        self._has = has_bigram[order]
        self._sizes = self._has.sum(axis=1)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        bigrams, first_words, last_words = self._normaliser.bigrams(words)
        matches = [
            match._replace(first=start + match.first, last=start + match.last)
            for start, end in self._stretches(bigrams, words.rows[first_words])
            for match in _drop_overlapping_matches(
                self._matches(bigrams[start:end]), end - start
            )
        ]
        first = first_words[[match.first for match in matches]]
        last = last_words[[match.last for match in matches]]
        rows = words.rows[first]
        templates = [self._templates[match.template] for match in matches]
        match_structs = to_struct_array(
            license=pa.array([template.license for template in templates], pa.string()),
            category=pa.array(
                [template.category for template in templates], pa.string()
            ),
            dice=np.array([match.dice for match in matches], float),
            start=words.starts[first] - words.text_starts[rows],
            end=words.starts[last] + words.lengths[last] - words.text_starts[rows],
        )
        return to_list_array(np.bincount(rows, minlength=len(texts)), match_structs)

    def _stretches(
        self, bigrams: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return each text's span from first to last template bigram, if it has enough to match."""
        hits, _ = find_in_sorted(bigrams, self._known)
        offsets = np.flatnonzero(np.diff(rows[hits], prepend=-1))
        hit_counts = np.diff(offsets, append=len(hits))
        is_candidate = hit_counts >= self._sizes[0] * self._size_ratio
        return zip(
            hits[offsets[is_candidate]],
            hits[(offsets + hit_counts - 1)[is_candidate]] + 1,
        )

    def _matches(self, bigrams: np.ndarray) -> Iterator[_Match]:
        hits, columns = find_in_sorted(bigrams, self._known)
        distinct_columns = np.unique(columns)
        num_eligible = np.searchsorted(
            self._sizes, len(distinct_columns) / self._size_ratio, "right"
        )
        overlap = self._has[:num_eligible, distinct_columns].sum(axis=1)
        candidates = np.flatnonzero(
            overlap >= self._sizes[:num_eligible] * self._size_ratio
        )
        last_seen = _find_previous_occurrences(bigrams) if len(candidates) else None
        for template_idx in candidates:
            in_template = np.zeros(len(bigrams), bool)
            in_template[hits] = self._has[template_idx, columns]
            yield from self._passages(template_idx, in_template, last_seen)

    def _passages(
        self, template_idx: int, in_template: np.ndarray, last_seen: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the best match, if any, starting at each run of the template's bigrams."""
        size = self._sizes[template_idx]
        for first in np.flatnonzero(in_template & ~np.append(False, in_template[:-1])):
            window = slice(first, first + int(size / self._size_ratio))
            is_new = last_seen[window] < first
            overlap = np.cumsum(is_new & in_template[window])
            total = np.cumsum(is_new) + size
            best = np.argmax(overlap / total)
            dice = 2 * overlap[best] / total[best]
            if dice >= self._threshold:
                yield _Match(
                    3 * overlap[best] - total[best],
                    dice,
                    template_idx,
                    first,
                    first + best,
                )


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    prev_idx = np.full(len(values), -1)
    is_repeat = np.diff(values[order]) == 0
    prev_idx[order[1:][is_repeat]] = order[:-1][is_repeat]
    return prev_idx


def _drop_overlapping_matches(matches: Iterator[_Match], length: int) -> list[_Match]:
    """Greedily select non-overlapping matches by highest ``evidence``, returned in text order."""
    selected, covered = [], np.zeros(length, bool)
    for match in sorted(
        matches, key=lambda match: (-match.evidence, -match.dice, match.template)
    ):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Scan full texts for passages whose Dice coefficient with a template reaches ``threshold``.

    Matching ignores case, punctuation, line breaks, articles, years and common word variants.
    Returns, for every row: ``doc_id``; ``matches`` in text order, with licence, category,
    coefficient and byte range; the sorted ``licenses``; and the ``license``, ``category`` and
    ``dice`` of the most restrictive match. Ties go to the higher coefficient, then the earlier one.

    If nothing matches, as for a null or empty text, the arrays are empty and the other results are
    null. Duplicate rows and null ids are scanned like any other. Templates are serialised with the
    tasks, so they should be a small licence catalogue rather than a large dataset.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    scanner = _Scanner(templates, threshold)
    matches = apply_text_udf(scanner.scan, "text", f"array<{_MATCH_SCHEMA}>").alias(
        "matches"
    )
    ranked = F.transform(
        "matches",
        lambda match, idx: F.struct(
            F.array_position(F.lit(list(CATEGORIES)), match.category),
            -match.dice,
            idx,
            match.alias("match"),
        ),
    )
    most_restrictive = F.array_min(ranked)["match"]
    return docs.select("doc_id", matches).select(
        "doc_id",
        *[
            most_restrictive[name].alias(name)
            for name in ("license", "category", "dice")
        ],
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )
