"""Inputs to the quality model: votes from heuristic labelling functions, and hashed features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tapewatch.llm.arrays import find_in_sorted, mix64, value_counts
from tapewatch.llm.label_models import ABSTAIN, AGAINST, FOR
from tapewatch.llm.words import NOT_SPACE, Words, ngram_hashes, word_hashes

DIMENSION = 1 << 20

# The most common words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on are as with be by this from
    der die und den von zu das mit sich des auf ist im dem nicht ein eine
    le la les et un une du en est que pour dans qui par pas au sur avec
    el de y los las se del por con no una su para es al lo"""

_LOWER, _UPPER, _WIDE, _DIGIT, _STOP, _PAUSE, _EXCLAIM, _SYMBOL = (
    1 << bit for bit in range(8)
)
_LETTER = _LOWER | _UPPER | _WIDE
_MARK = _STOP | _PAUSE | _EXCLAIM | _SYMBOL


class Labeller(NamedTuple):
    """A labelling function that applies two thresholds to a text metric.

    Votes ``FOR`` at or beyond ``good`` and ``AGAINST`` at or beyond ``bad``. Abstains between the
    thresholds and on texts shorter than ``min_words``.
    """

    measure: str
    good: float
    bad: float
    min_words: int = 2


LABELLERS = (
    Labeller("plain_words", good=0.8, bad=0.55),
    Labeller("capitals", good=0.15, bad=0.5),
    Labeller("piled_marks", good=0.1, bad=0.3),
    Labeller("symbols", good=0.1, bad=0.3),
    Labeller("lone_marks", good=0.1, bad=0.3),
    Labeller("numbers", good=0.2, bad=0.6, min_words=40),
    Labeller("stop_words", good=0.12, bad=0.03, min_words=40),
    Labeller("sentence_ends", good=0.02, bad=0.002, min_words=80),
    Labeller("stutter", good=0.08, bad=0.3, min_words=6),
    Labeller("top_word", good=0.15, bad=0.3, min_words=12),
    Labeller("repeated_pairs", good=0.3, bad=0.5, min_words=12),
    Labeller("repeated_trigrams", good=0.3, bad=0.7, min_words=12),
    Labeller("vocabulary", good=3.0, bad=1.5, min_words=12),
)


def _classify_byte(code: int) -> int:
    byte = bytes([code])
    char_classes = {
        _WIDE: code > 127,
        _LOWER: byte.islower(),
        _UPPER: byte.isupper(),
        _DIGIT: byte.isdigit(),
        _STOP: byte in b".?",
        _PAUSE: byte in b",;:-'\"()",
        _EXCLAIM: byte == b"!",
        _SYMBOL: not byte.isspace(),
    }
    return next(
        (char_class for char_class, matches in char_classes.items() if matches), 0
    )


_BYTE_KINDS = bytes(map(_classify_byte, range(256)))
_STOP_WORD_HASHES = np.sort(word_hashes([STOP_WORDS]))


class Signals:
    """Quality signals for a batch of texts, tokenised on whitespace with punctuation retained."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts, NOT_SPACE)
        self.counts = words.counts
        self._rows = words.rows
        self._hashes = words.hashes()
        char_classes = np.frombuffer(words.data.translate(_BYTE_KINDS), np.uint8)
        ends = words.starts + words.lengths
        self._holds = np.bitwise_or.reduceat(char_classes, words.starts)
        self._first, self._last, self._before_last = char_classes[
            [words.starts, ends - 1, ends - 2]
        ]
        self._stutters = np.zeros(len(ends), bool)
        self._stutters[1:] = (np.diff(self._hashes) == 0) & (np.diff(self._rows) == 0)

    def _grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        ngrams = ngram_hashes(hashes, n)
        rows = self._rows[: len(ngrams)]
        in_same_text = rows == self._rows[n - 1 :]
        return rows[in_same_text], ngrams[in_same_text]

    def _frequencies(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and count of each distinct word n-gram in each text."""
        rows, hashes = self._grams(self._hashes, n)
        keys, counts = value_counts(rows << 40 | (hashes >> 24).view(np.int64))
        return keys >> 40, counts

    def measures(self) -> dict[str, np.ndarray]:
        """Return per-text metrics as fractions of the word count.

        The exception is ``vocabulary``: distinct words over the square root of the word count.
        """
        num_texts = len(self.counts)
        num_words = np.maximum(self.counts, 1)

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return np.bincount(self._rows[mask], minlength=num_texts) / num_words

        def duplicate_ngram_fraction(n: int) -> np.ndarray:
            rows, counts = self._frequencies(n)
            return np.bincount(rows, counts - 1, num_texts) / num_words

        is_all_caps = self._holds & (_LOWER | _UPPER) == _UPPER
        ends_in_punct_run = (self._last & _MARK > 0) & (self._before_last & _MARK > 0)
        has_symbol = self._holds & _SYMBOL > 0
        is_punct_only = self._holds & (_LETTER | _DIGIT) == 0
        word_rows, word_counts = self._frequencies(1)
        top_word_count = np.zeros(num_texts, int)
        np.maximum.at(top_word_count, word_rows, word_counts)
        return {
            "plain_words": word_fraction(
                ~(is_all_caps | ends_in_punct_run | has_symbol | is_punct_only)
            ),
            "capitals": word_fraction(is_all_caps),
            "piled_marks": word_fraction(ends_in_punct_run),
            "symbols": word_fraction(has_symbol),
            "lone_marks": word_fraction(is_punct_only),
            "numbers": word_fraction(self._holds & (_LETTER | _DIGIT) == _DIGIT),
            "stop_words": word_fraction(
                find_in_sorted(self._hashes, _STOP_WORD_HASHES)[0]
            ),
            "sentence_ends": word_fraction(self._last == _STOP),
            "stutter": word_fraction(self._stutters),
            "top_word": top_word_count / num_words,
            "repeated_pairs": duplicate_ngram_fraction(2),
            "repeated_trigrams": duplicate_ngram_fraction(3),
            "vocabulary": np.bincount(word_rows, minlength=num_texts)
            / np.sqrt(num_words),
        }

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per ``LABELLERS`` entry."""
        metrics, columns = self.measures(), []
        for name, good, bad, min_words in LABELLERS:
            severity = (metrics[name] - good) / (bad - good)
            conditions = [self.counts < min_words, severity >= 1, severity <= 0]
            columns.append(np.select(conditions, [ABSTAIN, AGAINST, FOR], ABSTAIN))
        return np.column_stack(columns)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return row and feature indices for every word, word shape, shape bigram and repetition."""
        shapes = self._stutters.astype(np.uint64)
        for class_bits in (self._holds, self._first, self._before_last, self._last):
            shapes = shapes << 8 | class_bits
        shapes = mix64(shapes)
        trigram_rows, trigram_counts = self._frequencies(3)
        repeat_rows = np.repeat(trigram_rows, trigram_counts - 1)
        feature_groups = [
            (self._rows, self._hashes),
            (self._rows, shapes),
            self._grams(shapes, 2),
            (repeat_rows, np.zeros(len(repeat_rows), np.uint64)),
            (self._rows[self._stutters], np.ones(self._stutters.sum(), np.uint64)),
        ]
        rows, hashes = map(np.concatenate, zip(*feature_groups))
        return rows, hashes.view(np.int64) & (DIMENSION - 1)
