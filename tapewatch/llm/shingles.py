"""Build word shingle sets from texts and prune them for a set similarity join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.llm.arrays import to_list_array, apply_text_udf, to_struct_array
from tapewatch.llm.corpus import row_key
from tapewatch.llm.frames import Store, skew_lookup_join
from tapewatch.llm.words import NOT_SPACE, Words, ngram_hashes


def build_shingle_set(shingle_size: int, sample_fraction: float) -> Column:
    """Build the shingle set of ``text``: a ``set_id`` hash, its ``size`` and hashed ``shingles``.

    ``shingles`` includes only hashes in the lowest ``sample_fraction`` of the hash range. A text
    with fewer than ``shingle_size`` words has one shingle, and a text without words has none.
    """
    max_hash = min(int(2**64 * sample_fraction) - 2**63, 2**63 - 1)

    def shingle_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts, NOT_SPACE)
        hashes, starts = words.spaced(shingle_size)
        shingles = ngram_hashes(hashes, shingle_size).view(np.int64)
        ends = starts + np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        full_sets = [_distinct(shingles[start:end]) for start, end in zip(starts, ends)]
        sampled_sets = [s[: s.searchsorted(max_hash, "right")] for s in full_sets]
        return to_struct_array(
            set_id=np.array([s.sum() for s in full_sets]),
            size=np.array([len(s) for s in full_sets]),
            shingles=to_list_array(
                np.array([len(s) for s in sampled_sets]), np.concatenate(sampled_sets)
            ),
        )

    return_type = "struct<set_id: long, size: long, shingles: array<long>>"
    return apply_text_udf(shingle_batch, "text", return_type).alias("set")


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def min_required_overlap(percent: int) -> Column:
    """Return the minimum number of shared shingles a set needs to reach ``percent`` similarity."""
    return F.expr(f"(size * {percent} + 99) div 100")


def deduplicate_by_row_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``row_key``. Spark prunes heavily duplicated rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, shingle_size: int, percent: int
) -> DataFrame:
    """Drop ``sets`` that provably have too many unshared shingles to reach ``percent`` similarity.

    Most texts have no near-duplicate, and a sample of their shingles is enough to prove it. All
    documents sample the same hash range, so a shingle sampled from only one set is unique to it.
    """
    sampled_sets = docs.select(
        build_shingle_set(shingle_size, 1.5 * (100 - percent) / 100)
    )
    unshared_counts = (
        sampled_sets.select("set.set_id", F.explode("set.shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .filter(F.col("set_id") == F.col("last"))
        .groupBy("set_id")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    return (
        sets.join(unshared_counts, "set_id", "left")
        .filter(max_overlap >= min_required_overlap(percent))
        .drop("own")
    )


def find_shared_shingles(
    docs: DataFrame, sets: DataFrame, shingle_size: int, percent: int, store: Store
) -> DataFrame:
    """Return the ``shingles`` each set shares with other ``sets``, in ascending frequency order.

    Sets below the minimum overlap are dropped. ``prefix`` is the prefix length that guarantees a
    common shingle with every similar set. ``longest_list`` is the length of the longest posting
    list among the prefix shingles.
    """
    texts = deduplicate_by_row_key(docs.select(row_key(), "text")).join(
        sets, "row_key", "left_semi"
    )
    full_sets = store(texts.select(build_shingle_set(shingle_size, 1)).select("set.*"))
    postings = full_sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("holders"))
    ranked = (
        skew_lookup_join(
            postings,
            store(frequencies.filter(F.col("holders") > 1)),
            ["shingle"],
            "holders",
        )
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked")
        )
        .join(sets, "set_id")
        .withColumn(
            "prefix", (F.size("ranked") - min_required_overlap(percent) + 1).cast("int")
        )
    )
    return ranked.filter(F.col("prefix") > 0).select(
        "set_id",
        "size",
        "copies",
        "prefix",
        F.element_at("ranked", F.col("prefix"))["holders"].alias("longest_list"),
        F.col("ranked.shingle").alias("shingles"),
    )
