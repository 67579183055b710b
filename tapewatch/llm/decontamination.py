"""Detect benchmark contamination in training documents using winnowing.

In each sliding window of words, the k-gram with the smallest hash is selected as a fingerprint.
The selection depends only on the window's contents, so a window shared by a document and a
benchmark item yields the same fingerprint in both (Schleimer, Wilkerson and Aiken, "Winnowing",
2003). The two sides are joined on fingerprint, and each match is extended using the context words
stored before and after it. This finds exactly the shared spans that are at least one window long.
Words are compared by their 64-bit hashes.

A fixed-size Bloom filter built from the benchmark removes most document fingerprints before the
join. It has no false negatives; a larger benchmark only raises the false positive rate.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    apply_text_udf,
    concat_ranges,
    to_struct_array,
)
from tapewatch.llm.corpus import row_key
from tapewatch.llm.frames import salted_join, stored
from tapewatch.llm.words import ALPHANUMERIC, Words, ngram_hashes

WINDOW_WORDS = 10
BITMAP_BITS = 27

_OFFSET_MASK = np.uint64(0xFFFF)
_WINNOWED_SCHEMA = """struct<n_words: long, marks: array<struct<
    fingerprint: long, window: long, start: long, end: long, before: array<long>, after: array<long>
>>>"""


def _winnow(
    hashes: np.ndarray, window_starts: np.ndarray, hashes_per_window: int
) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the leftmost on ties."""
    ranks = hashes & ~_OFFSET_MASK
    n_windows = max(len(hashes) - hashes_per_window + 1, 0)
    minima = ranks[:n_windows].copy()
    for offset in range(1, hashes_per_window):
        np.minimum(
            minima, ranks[offset : offset + n_windows] | np.uint64(offset), out=minima
        )
    is_selected = np.zeros(len(hashes), bool)
    is_selected[
        window_starts + (minima[window_starts] & _OFFSET_MASK).view(np.int64)
    ] = True
    return np.flatnonzero(is_selected)


def _compute_fingerprints(
    words: Words,
    window_counts: dict[int, np.ndarray],
    pad_value: int,
    prefilter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.Array:
    """Fingerprint each text. ``window_counts`` maps a window size to the window count per text.

    ``pad_value`` fills the positions outside a text. Each side of the join uses a different value
    so that a match cannot be extended past a text boundary.
    """
    hashes, text_offsets = words.spaced(max(window_counts), pad_value)
    text_index_chunks, record_chunks = [], []
    for window_size, counts in window_counts.items():
        ngram_size = window_size // 2 + 1
        context_offsets = np.arange(window_size - ngram_size)
        fingerprints = ngram_hashes(hashes, ngram_size) + np.uint64(window_size)
        positions = _winnow(
            fingerprints,
            concat_ranges(text_offsets, counts),
            window_size - ngram_size + 1,
        )
        if prefilter:
            positions = positions[prefilter(fingerprints[positions])]
        text_index_chunks.append(np.searchsorted(text_offsets, positions, "right") - 1)
        start = positions - text_offsets[text_index_chunks[-1]]
        record_chunks.append(
            to_struct_array(
                fingerprint=fingerprints[positions].view(np.int64),
                window=np.full(len(positions), window_size),
                start=start,
                end=start + ngram_size,
                before=matrix_to_list_array(
                    hashes.view(np.int64)[positions[:, None] - 1 - context_offsets]
                ),
                after=matrix_to_list_array(
                    hashes.view(np.int64)[
                        positions[:, None] + ngram_size + context_offsets
                    ]
                ),
            )
        )
    text_indices = np.concatenate(text_index_chunks)
    sorted_records = pa.concat_arrays(record_chunks).take(
        np.argsort(text_indices, kind="stable")
    )
    record_counts = np.bincount(text_indices, minlength=len(text_offsets))
    return to_struct_array(
        n_words=words.counts, marks=to_list_array(record_counts, sorted_records)
    )


def _fingerprint_benchmark_items(benchmark: DataFrame, window_size: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        short_sizes = {int(size) for size in words.counts if 0 < size < window_size}
        window_counts = {
            size: (words.counts == size).astype(int) for size in short_sizes
        }
        return _compute_fingerprints(
            words,
            window_counts
            | {window_size: np.maximum(words.counts - window_size + 1, 0)},
            1,
        )

    items = benchmark.select(
        "item_id",
        apply_text_udf(fingerprint_batch, "text", _WINNOWED_SCHEMA).alias("winnowed"),
    )
    return (
        items.select("item_id", F.inline("winnowed.marks"))
        .drop("start", "end")
        .distinct()
    )


def _build_bloom_filter(
    item_fingerprints: DataFrame, bits: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of ``2**bits`` bits with two probes, and return its lookup function."""
    mask, shifts = (1 << bits) - 1, (0, 32)
    probes = [
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND(mask) for shift in shifts
    ]
    cells = (
        item_fingerprints.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("value"))
        .toArrow()
    )
    bitmap = np.zeros((mask >> 6) + 1, np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["value"].to_numpy().view(np.uint64)

    def find_candidate_indices(fingerprints: np.ndarray) -> np.ndarray:
        indices = np.arange(len(fingerprints))
        for shift in shifts:
            bit = (fingerprints[indices] >> shift) & mask
            indices = indices[(bitmap[bit >> 6] >> (bit & 63)) & 1 == 1]
        return indices

    return find_candidate_indices


def _fingerprint_documents(
    docs: DataFrame,
    window_sizes: Sequence[int],
    prefilter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        window_counts = {
            size: np.maximum(words.counts - size + 1, 0) for size in window_sizes
        }
        return _compute_fingerprints(words, window_counts, 0, prefilter)

    winnowed = apply_text_udf(fingerprint_batch, "text", _WINNOWED_SCHEMA).alias(
        "winnowed"
    )
    return docs.select("doc_id", row_key(), winnowed).select(
        "doc_id", "row_key", "winnowed.*"
    )


def _match_extension_length(side: str) -> Column:
    """Count the consecutive words the document and item share on the given side of a match."""
    is_equal = F.zip_with(
        side, f"item_{side}", lambda doc_word, item_word: doc_word == item_word
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _positions_to_spans(positions: Column) -> Column:
    """Collapse a sorted array of word positions into contiguous ``[start, end)`` spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step)
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda low, high: F.struct(low.alias("start"), (high + 1).alias("end")),
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int, bitmap_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of every document, and the matches that span at least one window."""
    if not (0 < window_size <= _OFFSET_MASK and 0 < bitmap_bits <= 32):
        raise ValueError(
            f"window must be 1 to {_OFFSET_MASK} words, and bitmap_bits 1 to 32"
        )
    item_fingerprints = stored(_fingerprint_benchmark_items(benchmark, window_size))
    window_sizes = [
        size for (size,) in item_fingerprints.select("window").distinct().collect()
    ] or [window_size]
    winnowed_docs = stored(
        _fingerprint_documents(
            docs, window_sizes, _build_bloom_filter(item_fingerprints, bitmap_bits)
        )
    )
    doc_fingerprints = winnowed_docs.select("row_key", F.inline("marks"))
    item_fingerprints = item_fingerprints.withColumnsRenamed(
        {side: f"item_{side}" for side in ("before", "after")}
    )
    matches = (
        salted_join(
            doc_fingerprints,
            item_fingerprints,
            ["fingerprint", "window"],
            salt="row_key",
        )
        .withColumn("start", F.col("start") - _match_extension_length("before"))
        .withColumn("end", F.col("end") + _match_extension_length("after"))
        .filter(F.col("end") - F.col("start") >= F.col("window"))
    )
    return winnowed_docs.drop("marks"), matches.select(
        "row_key", "item_id", "start", "end"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    bitmap_bits: int = BITMAP_BITS,
) -> DataFrame:
    """Find where each document shares ``window_size`` consecutive words with a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter
    than ``window_size`` is treated as a single window. Null or empty text never matches.

    Returns one row per row of ``docs`` with ``doc_id``, ``n_words``, ``n_hit`` (number of words in
    a matched window), ``spans`` (matched word ranges, zero-based and end-exclusive), the sorted
    ``item_ids`` and ``contaminated``. Rows with a null or duplicate id are evaluated on their own
    text. Duplicate items count once, and an item with a null id can match but is omitted from
    ``item_ids``. An empty benchmark produces no matches.
    """
    word_counts, matches = _find_benchmark_matches(
        docs, benchmark, window_size, bitmap_bits
    )
    matched_positions = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda span: F.sequence(span.start, span.end - 1),
    )
    matches_by_doc = matches.groupBy("row_key").agg(
        F.sort_array(F.array_distinct(F.flatten(matched_positions))).alias("places"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return word_counts.join(matches_by_doc, "row_key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(_positions_to_spans(F.col("places")), F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("places").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    bitmap_bits: int = BITMAP_BITS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, preserving all columns."""
    _, matches = _find_benchmark_matches(docs, benchmark, window_size, bitmap_bits)
    keyed_docs = docs.select(F.struct("*").alias("doc"), row_key())
    return keyed_docs.join(
        matches.select("row_key").distinct(), "row_key", "left_anti"
    ).select("doc.*")
