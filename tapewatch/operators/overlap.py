"""Exact set similarity join that avoids comparing every pair of sets that share an item.

This uses prefix and positional filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection", 2008). With items ordered by increasing frequency, two sets can only be
similar if their prefixes share an item. The most frequent items, which would generate the most
pairs, fall in the suffix and are only looked up to verify candidates. Sets are represented as one
row per item throughout.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import floor_div
from tapewatch.workspace import materialize

_SETS_PER_TILE = 256


def _min_required_overlap(size: Column, ratio: Fraction, minimum: int) -> Column:
    return F.greatest(
        -floor_div(-size * ratio.numerator, ratio.denominator), F.lit(minimum)
    )


def group_identical_sets(members: DataFrame) -> DataFrame:
    """Group identical sets, returning one row per ``name`` with its set's ``size``.

    ``twins`` is the number of sets in the group, and ``leader`` is the group's smallest name.
    Sets are compared by their size and a 128-bit fingerprint.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)]
    sets = members.groupBy("name").agg(
        F.count("*").alias("size"), F.array(*hashes).alias("fingerprint")
    )
    groups = sets.groupBy("size", "fingerprint").agg(
        F.min("name").alias("leader"), F.count("*").alias("twins")
    )
    return sets.join(groups, ["size", "fingerprint"]).drop("fingerprint")


def find_overlapping_pairs(
    members: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the unique pairs ``(a, b)`` of sets that meet both thresholds.

    ``members`` has one row per ``name`` and ``item``.
    """
    item_frequencies = members.groupBy("item").agg(F.count("*").alias("holders"))
    frequency_window = Window.partitionBy("name").orderBy(F.desc("holders"), "item")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = materialize(
        members.join(item_frequencies, "item").withColumns(
            {
                "behind": F.row_number().over(frequency_window) - 1,
                "size": F.count("*").over(full_window),
            }
        )
    )
    candidates = _candidates(ranked, min_shared, min_jaccard)
    items_a = ranked.select(F.col("name").alias("a"), "item", "behind")
    items_b = ranked.select(
        F.col("name").alias("b"), "item", F.lit(True).alias("shared")
    )
    return (
        candidates.join(items_a, "a")
        .filter(F.col("behind") <= F.col("behind_last_seen"))
        .join(items_b, ["b", "item"])
        .groupBy("a", "b", "seen", "needed")
        .agg(F.count("shared").alias("from_last_seen"))
        .filter(F.col("seen") - 1 + F.col("from_last_seen") >= F.col("needed"))
        .select("a", "b")
    )


def _candidates(ranked: DataFrame, min_shared: int, min_jaccard: Fraction) -> DataFrame:
    """Return pairs that pass the prefix and positional filters, with ``a`` no larger than ``b``.

    Each prefix is sized for the smallest set that could match. Similarly sized sets need a much
    larger overlap than their suffixes can supply, so their prefixes must share several items.
    """
    num_tiles = floor_div(F.col("holders") - 1, _SETS_PER_TILE) + 1
    suffix_length = _min_required_overlap(F.col("size"), min_jaccard, min_shared) - 1

    def select_prefix(side: str, tile: Column) -> DataFrame:
        return ranked.filter(
            (F.col("behind") >= suffix_length) & (F.col("holders") > 1)
        ).select(
            "item",
            tile.alias("tile"),
            F.col("name").alias(side),
            F.col("size").alias(f"size_{side}"),
            F.col("behind").alias(f"behind_{side}"),
            suffix_length.alias(f"back_{side}"),
        )

    # Salt the join key with a tile number to spread items that occur in many prefixes across tasks.
    prefixes_a = select_prefix("a", F.pmod(F.xxhash64("name"), num_tiles))
    prefixes_b = select_prefix("b", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    size_a, size_b = F.col("size_a"), F.col("size_b")
    in_order = (size_a < size_b) | ((size_a == size_b) & (F.col("a") < F.col("b")))
    required_overlap = _min_required_overlap(
        size_a + size_b, min_jaccard / (1 + min_jaccard), min_shared
    )
    return (
        prefixes_a.join(prefixes_b, ["item", "tile"])
        .filter(in_order & (size_a >= required_overlap))
        .groupBy("a", "b", required_overlap.alias("needed"))
        .agg(
            F.count("*").alias("seen"),
            F.min("behind_a").alias("behind_last_seen"),
            F.min(F.least("behind_a", "behind_b", "back_b")).alias("room"),
        )
        .filter(F.col("seen") + F.col("room") >= F.col("needed"))
    )
