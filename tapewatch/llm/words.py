"""Vectorized tokenization and word hashing for batches of text, with no per-word Python loop."""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tapewatch.llm.arrays import mix64, run_indices, concat_ranges


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([code]))) for code in range(256))


# Byte classes that define word characters. Both include every byte of a non-ASCII character.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as newline-delimited UTF-8, and their start offsets. Nulls become empty."""
    parts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    starts = np.cumsum([1, *(len(part) + 1 for part in parts)])
    return b"\n".join([b"", *parts, b"\n" * 8]), starts


class Words:
    """Tokenized texts, in order. ``rows`` is each word's text index; ``counts``, words per text."""

    def __init__(self, texts: pa.Array, word_bytes: bytes) -> None:
        self.data, self.text_starts = concat_texts(texts)
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.rows = run_indices(self.counts)
        self._octets = np.ndarray(
            len(self.data) - 7, "<u8", self.data.lower(), strides=1
        )

    def _bytes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return self._octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def heads(self) -> np.ndarray:
        """Return each word's first eight bytes, ASCII-lowercased, as a little-endian integer."""
        return self._bytes(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, ASCII-lowercased."""
        sums = mix64(self.heads()) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = self._bytes(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        np.add.at(sums, word_idx, mix64(mix64(chunks) + offsets.view(np.uint64)))
        return mix64(sums)

    def spaced(
        self, pad_width: int, pad_value: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes with ``pad_width`` padding around each text, and each text's offset."""
        offsets = np.cumsum(self.counts + pad_width) - self.counts
        hashes = np.full(
            len(self.rows) + pad_width * (len(offsets) + 1), pad_value, np.uint64
        )
        hashes[concat_ranges(offsets, self.counts)] = self.hashes()
        return hashes, offsets


def word_hashes(texts: Iterable[str], word_bytes: bytes = ALPHANUMERIC) -> np.ndarray:
    """Hash every word in a small collection of texts."""
    return Words(pa.array(list(texts), pa.string()), word_bytes).hashes()


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive hashes, indexed by start position."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:num_ngrams]
    for offset in range(1, n):
        combined = (combined ^ (combined >> 29)) * 0x9E3779B97F4A7C15 + hashes[
            offset : offset + num_ngrams
        ]
    return mix64(combined)
