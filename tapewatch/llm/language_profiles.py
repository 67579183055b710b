"""Per-language text likelihoods from naive Bayes over hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import matrix_to_list_array, apply_text_udf, iter_batch_slices
from tapewatch.llm.words import concat_texts

MAX_LANGUAGES = 256
BUCKET_BITS = 15

_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
# Weight of the uniform distribution mixed into each profile, so no trigram has zero probability.
_SMOOTHING = 0.01


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and the count per text."""
    data, starts = concat_texts(pc.utf8_lower(texts))
    letters = data.translate(_LETTERS_ONLY)
    centres = np.flatnonzero(np.frombuffer(letters, np.uint8) != 32)
    packed = (
        np.ndarray(len(letters) - 3, "<u4", letters, strides=1)[centres - 1] & 0xFFFFFF
    )
    buckets = packed * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
    return buckets.astype(np.intp), np.diff(centres.searchsorted(starts))


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram log probabilities: ``log_chances`` has a row per language and a column per bucket."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def likelihoods(self, text: Column | str) -> Column:
        """Return normalised likelihoods in ``languages`` order, or null for a text without letters.

        Trigrams overlap and repeat, so they are far from independent. Log-likelihoods are therefore
        scaled to grow with the square root of the trigram count, which lets other signals outweigh
        a short text.
        """
        log_probs = self.log_chances

        def score_texts(texts: pa.Array) -> pa.Array:
            buckets, counts = _hash_trigrams(texts)
            nonempty_rows = np.flatnonzero(counts)
            offsets = (np.cumsum(counts) - counts)[nonempty_rows]
            log_lik = np.column_stack(
                [np.add.reduceat(row[buckets], offsets) for row in log_probs]
            )
            odds = np.exp(
                (log_lik - log_lik.max(axis=1, keepdims=True))
                / np.sqrt(counts[nonempty_rows, None] + 9)
            )
            probs = matrix_to_list_array(odds / odds.sum(axis=1, keepdims=True))
            return probs.take(pa.array(np.cumsum(counts > 0) - 1, mask=counts == 0))

        return apply_text_udf(score_texts, F.make_valid_utf8(text), "array<double>")


def fit_language_profiles(
    examples: DataFrame, fallback_lang: str = "und"
) -> LanguageProfiles:
    """Fit a trigram profile per ``lang`` on the full texts, ignoring rows with a null ``lang``.

    If there are no labelled rows, the only language is ``fallback_lang``.
    """
    text = F.make_valid_utf8("text").alias("text")
    labelled_df = examples.select("lang", text).dropna(subset="lang")
    lang_rows = labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    languages = sorted(lang for (lang,) in lang_rows) or [fallback_lang]
    num_cells = len(languages) << BUCKET_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_cells, np.int64)
        for batch in batches:
            lang_idx = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for chunk in iter_batch_slices(batch["text"]):
                buckets, counts = _hash_trigrams(batch["text"][chunk])
                np.add.at(
                    totals,
                    np.repeat(lang_idx[chunk] << BUCKET_BITS, counts) + buckets,
                    1,
                )
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "count": totals[nonzero_cells]})

    partial_counts = labelled_df.mapInArrow(count_trigrams, "cell long, count long")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.bincount(
        cell_counts["cell"].to_numpy(), cell_counts["count"].to_numpy(), num_cells
    )
    counts = counts.reshape(len(languages), -1)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / (1 << BUCKET_BITS)
    return LanguageProfiles(tuple(languages), np.log(smoothed))
