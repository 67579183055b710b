"""Inputs to the toxicity model: lexicon and regex labeling functions, and hashed text features."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewatch.llm.arrays import find_in_sorted, mix64
from tapewatch.llm.linear import Features, count_features
from tapewatch.llm.words import ALPHANUMERIC, Words, ngram_hashes, word_hashes

# Words, stems and bigrams each have their own range of feature columns.
FEATURE_KINDS = ("words", "stems", "pairs")
KIND_BITS = 21
DIMENSION = len(FEATURE_KINDS) << KIND_BITS
STEM_BYTES = range(4, 9)

# Abusive vocabulary. Many of these words have benign uses; the label model estimates how often.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin stupid dumb dumbass jerk loser losers",
    "contempt": "scum vermin filth trash worthless pathetic disgusting despicable subhuman",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch wanker",
    "foreign_insults": """arschloch dummkopf vollidiot abschaum connard connasse salaud abruti
        imbécile ordure idiota estúpido imbécil gilipollas cabrón pendejo escoria""",
}

# RE2 patterns for abusive language, matched case-insensitively.
PATTERNS = {
    "direct": r"\byou(?: are|'re)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|ugly)\b",
    "threat": r"\b(?:i|we)(?: will|'ll| am going to) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"\b(?:kill yourself|drop dead|hope you die|deserves? to die)\b",
    "dismissal": r"\b(?:shut up|go to hell|piss off|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
}

# Vote thresholds on a learned lexicon's weighted score. A score of 1 suffices to mark a text toxic.
LEVELS = {"some": 0.2, "strong": 0.6}


def occurrences(
    words: Words, hashes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the text index and feature column of every word, stem and bigram."""

    def to_columns(kind: str, values: np.ndarray) -> np.ndarray:
        return (values >> 64 - KIND_BITS).view(np.int64) | FEATURE_KINDS.index(
            kind
        ) << KIND_BITS

    bigram_starts = np.flatnonzero(np.diff(words.rows) == 0)
    coords = [
        (words.rows, to_columns("words", hashes)),
        (
            words.rows[bigram_starts],
            to_columns("pairs", ngram_hashes(hashes, 2)[bigram_starts]),
        ),
    ]
    prefixes = words.heads()
    for size in STEM_BYTES:
        long_words = np.flatnonzero(words.lengths > size)
        coords.append(
            (
                words.rows[long_words],
                to_columns("stems", mix64(prefixes[long_words] << 64 - 8 * size)),
            )
        )
    return coords


def compute_feature_strengths(
    words: Words, hashes: np.ndarray, feature_mask: np.ndarray | None = None
) -> Features:
    """Compute each text's feature values, capped at 1 and optionally filtered by ``feature_mask``.

    Counts are normalized by the square root of the text length, so an isolated word has little
    effect while an abusive passage still registers in a long text.
    """
    coords = occurrences(words, hashes)
    if feature_mask is not None:
        selected = [np.flatnonzero(feature_mask[columns]) for _, columns in coords]
        coords = [
            (rows[idx], columns[idx]) for (rows, columns), idx in zip(coords, selected)
        ]
    rows, columns, counts = count_features(*map(np.concatenate, zip(*coords)))
    return Features(
        rows, columns, np.minimum(4 * counts / np.sqrt(words.counts + 100)[rows], 1)
    )


def build_feature_mask(columns: np.ndarray) -> np.ndarray:
    mask = np.zeros(DIMENSION, bool)
    mask[columns] = True
    return mask


@dataclass(frozen=True)
class Voters:
    """Labeling functions built from named lexicons, regexes and ``learned`` feature weights."""

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    learned: Mapping[int, float] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        learned_names = [
            f"{level}_{kind}" for kind in FEATURE_KINDS for level in LEVELS
        ]
        return [*self.lexicons, "several_listed", *self.patterns, *learned_names]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per ``names`` entry."""
        words = Words(texts, ALPHANUMERIC)
        num_texts = len(texts)
        hashes = words.hashes()
        lexicon_hits, _ = find_in_sorted(
            hashes, np.sort(word_hashes(self.lexicons.values()))
        )
        hit_rows = words.rows[lexicon_hits]
        vote_columns = [
            np.bincount(
                hit_rows,
                np.isin(hashes[lexicon_hits], word_hashes([lexicon])),
                num_texts,
            )
            > 0
            for lexicon in self.lexicons.values()
        ]
        vote_columns.append(np.bincount(hit_rows, minlength=num_texts) > 1)
        for pattern in self.patterns.values():
            matched = pc.match_substring_regex(texts, pattern, ignore_case=True)
            vote_columns.append(matched.fill_null(False).to_numpy(zero_copy_only=False))
        rows, columns, values = compute_feature_strengths(
            words, hashes, build_feature_mask(np.fromiter(self.learned, int))
        )
        weighted_values = values * [self.learned[column] for column in columns.tolist()]
        for kind in range(len(FEATURE_KINDS)):
            scores = np.bincount(
                rows, weighted_values * (columns >> KIND_BITS == kind), num_texts
            )
            vote_columns += [scores >= threshold for threshold in LEVELS.values()]
        return np.column_stack(vote_columns)
