"""Exact pairwise comparison of sets within groups, in tasks of bounded size.

Each group is split into blocks, and each task processes a tile of one or two blocks. It counts
overlaps by scanning posting lists and emits one row per matched set rather than one per pair.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import find_in_sorted, concat_ranges, explode_list_array
from tapewatch.llm.frames import Store, skew_lookup_join

# Posting lists longer than this are processed together in one matrix multiplication.
_LONG_LIST_THRESHOLD = 16


class BlockSize(NamedTuple):
    """Approximate limits on the number of sets and total shingles per block.

    For parallelism, a group within these limits is still split into up to ``spread_blocks`` blocks
    of about ``spread_sets`` sets each.
    """

    sets: int = 1_000
    shingles: int = 250_000
    spread_sets: int = 128
    spread_blocks: int = 24


def count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the ``left`` and ``right`` sets."""
    (left_rows, probes), (right_rows, elements) = explode_list_array(
        left
    ), explode_list_array(right)
    order = np.argsort(elements)
    right_rows = right_rows[order]
    elements = elements[order]
    starts = elements.searchsorted(probes)
    lengths = elements.searchsorted(probes, "right") - starts

    is_long = lengths > _LONG_LIST_THRESHOLD
    lengths[is_long] = 0
    flat_indices = (
        np.repeat(left_rows * len(right), lengths)
        + right_rows[concat_ranges(starts, lengths)]
    )
    counts = np.bincount(flat_indices, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )
    if is_long.any():
        frequent, columns = np.unique(probes[is_long], return_inverse=True)
        found, positions = find_in_sorted(elements, frequent)
        incidence = np.zeros((len(left) + len(right), len(frequent)), np.float32)
        incidence[left_rows[is_long], columns] = incidence[
            len(left) + right_rows[found], positions
        ] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(int)
    return counts


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``size`` vertices with the smallest vertex in its connected component."""
    root = np.arange(size)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def _link_tile(tile: pa.Table, low: int, high: int, percent: int) -> pa.Table:
    tile = tile.take(pc.sort_indices(tile["set_id"]))
    ids, block, size, copies = (
        tile[name].to_numpy() for name in ("set_id", "block", "size", "copies")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    intersection, shared_earlier_groups = (
        count_overlaps(tile[name].take(left), tile[name].take(right))
        for name in ("shingles", "earlier")
    )
    union = size[left, None] + size[right] - intersection
    is_match = (100 * intersection >= percent * union) & (shared_earlier_groups == 0)
    src, dst = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    src, dst = left[src], right[dst]
    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    matched = np.flatnonzero(link_counts)
    roots = ids[_find_component_roots(len(ids), src, dst)]
    return pa.table(
        {
            "set_id": ids[matched],
            "root": roots[matched],
            "links": link_counts[matched].astype(np.int64),
        }
    )


def assign_blocks(members: DataFrame, block_size: BlockSize, store: Store) -> DataFrame:
    """Assign each group member a ``block`` index below the group's block count, ``blocks``.

    The first ``active_blocks`` blocks contain the ``active`` members. Inactive members are not
    compared with each other. ``length`` is a member's shingle count.
    """

    def count_blocks(condition: Column) -> Column:
        load = F.greatest(
            F.col("length") / block_size.shingles, F.lit(1 / block_size.sets)
        )
        required_blocks = F.sum(
            F.when(condition, F.least(load, F.lit(1.0))).otherwise(0)
        )
        parallelism = F.least(
            F.count_if(condition) / block_size.spread_sets,
            F.lit(block_size.spread_blocks),
        )
        return F.ceil(F.greatest(required_blocks, parallelism))

    members = members.select("group", "set_id", "active", "length", "earlier")
    is_active = F.col("active")
    groups = members.groupBy("group").agg(
        F.count("*").alias("members"),
        count_blocks(is_active).alias("active_blocks"),
        (count_blocks(is_active) + count_blocks(~is_active)).alias("blocks"),
    )
    member_hash = F.xxhash64("group", "set_id")
    active_blocks = F.col("active_blocks")
    block = F.when(is_active, F.pmod(member_hash, active_blocks)).otherwise(
        active_blocks + F.pmod(member_hash, F.col("blocks") - active_blocks)
    )
    joined = skew_lookup_join(members, store(groups), ["group"], "members")
    return joined.filter(active_blocks > 0).withColumn("block", block)


def compare(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each active block with every block in its group.

    Pairs that share an ``earlier`` group are compared in that group instead, so each match counts
    once. Returns one row per tile and matched ``set_id``, with the smallest set id in its component
    within the tile (``root``) and the total document count of the sets it matches (``links``).
    """
    block = F.col("block")
    active_blocks = F.col("active_blocks")
    num_partners = F.when(block < active_blocks, F.col("blocks")).otherwise(
        active_blocks
    )
    tiles = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    ).select(
        "group",
        F.least(block, "partner").alias("low"),
        F.greatest(block, "partner").alias("high"),
        "block",
        "set_id",
        "earlier",
    )

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _link_tile(tile, key[1].as_py(), key[2].as_py(), percent)

    tiles_with_sets = tiles.join(
        sets.select("set_id", "size", "copies", "shingles"), "set_id"
    )
    by_tile = tiles_with_sets.groupBy("group", "low", "high")
    return by_tile.applyInArrow(compare_tile, "set_id long, root long, links long")
