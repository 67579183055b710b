"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Implements a size-aware join (Deng, Tao and Li, "Overlap set similarity joins with theoretical
guarantees", 2018) over each set's prefix, i.e. its rarest shingles:

1. Deduplicate identical shingle sets, and prune sets with too many unshared shingles.
2. For light sets (those with a short prefix), enumerate all pairs of their rarest shingles and
   join on the pairs. This avoids long posting lists for short texts made of common phrases.
3. Match heavy sets against all sets in the posting lists of their prefix. A cost model chooses
   the cutoff between light and heavy.
4. Merge posting lists and pairs with the same smallest member into one candidate group, so near
   duplicates are shuffled a few times rather than once per shingle. Verify each group exactly, in
   tiles. The connected components of the resulting links are the similarity classes.

Shingles and sets are identified by 64-bit hashes. There are no other approximations or caps.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm import shingles, tiles
from tapewatch.llm.corpus import row_key
from tapewatch.llm.frames import Store, skew_lookup_join, scratch_tables, stored
from tapewatch.llm.tiles import BlockSize
from tapewatch.operators.components import with_components

# Approximate cost of enumerating and shuffling one subset, in posting list entries scanned.
SUBSET_COST = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``percent`` percent.

    ``words`` is the shingle length. Text is split on ASCII whitespace, with A-Z lowercased. The
    other two settings only affect performance: ``boundary`` is the maximum prefix length of a light
    set (chosen by the cost model by default), and ``block`` limits the size of a task.
    """

    words: int = 5
    percent: int = 75
    boundary: int | None = None
    block: BlockSize = BlockSize()

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")


def choose_prefix_cutoff(sets: DataFrame) -> int:
    """Choose the prefix cutoff that maximizes total savings from enumerating subsets over scanning.

    A set's posting lists mostly contain the same few neighbours, so the longest list approximates
    its scan cost. Collects one row per candidate prefix length to the driver.
    """
    n_subsets = F.col("prefix").cast("double") * (F.col("prefix") + 1) / 2
    saving = F.sum(F.col("longest_list") - SUBSET_COST * n_subsets).alias("saving")
    savings_by_length = sorted(
        sets.filter(F.col("prefix") <= 1_000).groupBy("prefix").agg(saving).collect()
    )
    lengths, savings = zip((0, 0.0), *savings_by_length)
    return lengths[np.cumsum(savings).argmax()]


def _pairs(values: Column) -> Column:
    def hash_with_preceding(value: Column, index: Column) -> Column:
        return F.transform(
            F.slice(values, 1, index), lambda previous: F.xxhash64(previous, value)
        )

    return F.flatten(F.transform(values, hash_with_preceding))


def _build_candidate_groups(
    sets: DataFrame, rule: SimilarityConfig, store: Store
) -> DataFrame:
    """Group sets so that every similar pair shares a group in which at least one is ``active``.

    For two similar sets, the rarest common shingle is in both prefixes, and the second rarest is at
    most one position past them. A set that can match on a single shingle may have no such shingle
    pair, so it is always treated as heavy.
    """
    cutoff = choose_prefix_cutoff(sets) if rule.boundary is None else rule.boundary
    is_light = (F.col("prefix") <= cutoff) & (
        shingles.min_required_overlap(rule.percent) > 1
    )

    def build_postings(
        rows: DataFrame, keys: Column, is_pair: bool, is_active: Column
    ) -> DataFrame:
        return rows.select(
            "set_id",
            F.size("shingles").alias("length"),
            F.lit(is_pair).alias("is_pair"),
            is_active.alias("active"),
            F.explode(keys).alias("key"),
        )

    pair_hashes = _pairs(F.slice("shingles", 1, F.col("prefix") + 1))
    postings = build_postings(
        sets.filter(is_light), pair_hashes, True, F.lit(True)
    ).unionByName(
        build_postings(sets, F.slice("shingles", 1, F.col("prefix")), False, ~is_light)
    )
    shared_keys = (
        postings.groupBy("is_pair", "key")
        .agg(
            F.min(F.when(F.col("active"), F.col("set_id"))).alias("hub"),
            F.count("*").alias("sets"),
        )
        .filter(F.col("sets") > 1)
    )
    return (
        skew_lookup_join(postings, store(shared_keys), ["is_pair", "key"], "sets")
        .filter(F.col("hub").isNotNull())
        .groupBy("set_id", "length", "is_pair", "active")
        .agg(F.sort_array(F.collect_set(F.xxhash64("is_pair", "hub"))).alias("groups"))
        .select("*", F.posexplode("groups").alias("place", "group"))
        .withColumn("earlier", F.slice("groups", 1, F.col("place")))
        .drop("groups", "place", "is_pair")
    )


def _with_similarity_classes(rows: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.selectExpr("set_id AS a", "root AS b").filter("a != b")
    return with_components(rows, "set_id", edges, ordered_passes=3)


def _find_all_links(
    members: DataFrame, sets: DataFrame, rule: SimilarityConfig, store: Store
) -> DataFrame:
    return store(
        tiles.compare(
            tiles.assign_blocks(members, rule.block, store), sets, rule.percent
        )
    )


def _find_spanning_links(
    members: DataFrame, sets: DataFrame, rule: SimilarityConfig, store: Store
) -> DataFrame:
    """Find enough links to connect each class, in linear time for a large near-duplicate group.

    Each group is first compared against its first block. Members that end up in the group's largest
    class need not be compared with each other. The rest are then compared against the whole group.
    """
    # Blocks can be small here because adding blocks does not increase set replication.
    small_block_size = rule.block._replace(spread_sets=48, spread_blocks=1_000)
    assignments = tiles.assign_blocks(
        members.withColumn("earlier", F.slice("earlier", 1, 0)), small_block_size, store
    )
    initial_links = store(
        tiles.compare(
            assignments.withColumn("active_blocks", F.lit(1)), sets, rule.percent
        )
    )
    pending = store(assignments.filter(F.col("active_blocks") > 1))
    if pending.isEmpty():
        return initial_links
    clustered = store(_with_similarity_classes(pending, initial_links))
    largest = F.max(F.struct("count", F.col("component").alias("main"))).alias(
        "largest"
    )
    largest_classes = (
        clustered.groupBy("group", "component").count().groupBy("group").agg(largest)
    )
    remaining = skew_lookup_join(
        clustered,
        store(largest_classes.select("group", "largest.*")),
        ["group"],
        "count",
    )
    remaining = store(
        remaining.withColumn("active", F.col("component") != F.col("main"))
    )
    return initial_links.unionByName(_find_all_links(remaining, sets, rule, store))


def _cluster_sets(
    docs: DataFrame,
    doc_sets: DataFrame,
    rule: SimilarityConfig,
    count_links: bool,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """Return distinct sets with ``component`` and ``links``, and each class's first row and size."""
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    distinct_sets = store(
        doc_sets.filter(F.col("size") > 0)
        .groupBy("set_id", "size")
        .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
    )
    candidates = distinct_sets.select("set_id", "size", "copies", "first.row_key")
    candidates = store(
        shingles.filter_candidate_sets(docs, candidates, rule.words, rule.percent)
    )
    sets = store(
        shingles.find_shared_shingles(docs, candidates, rule.words, rule.percent, store)
    )
    members = store(_build_candidate_groups(sets, rule, store))
    links = (_find_all_links if count_links else _find_spanning_links)(
        members, sets, rule, store
    )

    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    clustered = distinct_sets.join(
        _with_similarity_classes(link_counts, links), "set_id", "left"
    )
    clustered = store(
        clustered.withColumn("component", F.coalesce("component", "set_id"))
    )
    classes = clustered.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    return clustered.drop("first", "size"), classes


def _compute_set_sizes(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    shingled_docs = docs.select(
        "doc_id", row_key(), shingles.build_shingle_set(rule.words, 0)
    )
    return shingled_docs.select("doc_id", "row_key", "set.set_id", "set.size")


def find_similarity_classes(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``docs`` by full-text similarity, returning one row per input row.

    The columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the row's
    connected component), ``class_size`` and ``n_links`` (the number of other rows it directly links
    to). The similarity threshold is inclusive. Text shorter than the shingle length counts as one
    shingle; null text or text with no words has no shingles and no links. Duplicate rows count as
    separate copies. A row with a null id is linked normally but never supplies the class id.

    ``docs`` is scanned three times. Counting links takes time proportional to the number of links
    between distinct texts; ``drop_near_duplicates`` avoids that cost.
    """
    doc_sets = stored(_compute_set_sizes(docs, rule))
    with scratch_tables(docs.sparkSession) as store:
        sets, classes = _cluster_sets(docs, doc_sets, rule, True, store)
        class_by_set = stored(
            skew_lookup_join(sets, store(classes), ["component"], "class_size")
        )
    n_duplicates = F.coalesce("copies", F.lit(1)) - 1
    is_empty = F.col("size") == 0
    clustered = skew_lookup_join(
        doc_sets.filter(~is_empty), class_by_set, ["set_id"], "copies"
    )
    return clustered.unionByName(
        doc_sets.filter(is_empty), allowMissingColumns=True
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (n_duplicates + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each class from ``find_similarity_classes``.

    A row with a null id is kept only if every id in its class is null. Rows with no words are only
    deduplicated by exact id and text.
    """
    with scratch_tables(docs.sparkSession) as store:
        doc_sets = store(_compute_set_sizes(docs, rule))
        _, classes = _cluster_sets(docs, doc_sets, rule, False, store)
        empty_doc_keys = (
            doc_sets.filter(F.col("size") == 0).select("row_key").distinct()
        )
        retained_keys = stored(
            classes.select("first.row_key").unionByName(empty_doc_keys)
        )
    keyed_docs = shingles.deduplicate_by_row_key(
        docs.select(F.struct("*").alias("doc"), row_key())
    )
    return keyed_docs.join(retained_keys, "row_key", "left_semi").select("doc.*")
