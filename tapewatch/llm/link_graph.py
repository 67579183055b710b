"""Host-level trust and distrust scores from personalised PageRank over the link graph.

Trust propagates forward from trusted seeds, since good hosts seldom link to bad ones. Distrust
propagates backward from blocked seeds, since linking to a bad host is suspicious (Gyöngyi,
Garcia-Molina and Pedersen, "Combating web spam with TrustRank", 2004; Krishnan and Raj, "Web spam
detection with anti-trust rank", 2006). Both are computed in the same iterations.

Edges are shuffled once into cached adjacency lists, so each iteration shuffles only the scores.
High-degree hosts are salted into multiple lists to avoid skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.addresses import lower_ascii
from tapewatch.llm.frames import skew_lookup_join, scratch_tables, stored
from tapewatch.workspace import cached

_SENDER_KEYS = ["trusted", "host"]
_LINK_PATTERN = (
    r"(?i)<a\s(?![^<>]*nofollow)[^<>]*?(?<![\w-])href\s*=\s*"
    r"""["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """PageRank settings: the ``damping`` factor and the maximum number of ``hops`` from a seed.

    ``list_size`` is the approximate maximum length of an adjacency list. It affects performance
    only, not the result.
    """

    damping: float = 0.85
    hops: int = 20
    list_size: int = 10_000

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError("damping must be at least 0 and below 1")
        if self.list_size < 1:
            raise ValueError("list_size must be at least 1")


def extract_linked_hosts(html: Column | str) -> Column:
    """Return the distinct hosts of a page's absolute links, excluding nofollow links."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(html, F.lit(_LINK_PATTERN)), lower_ascii)
    )


def _build_adjacency_lists(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Collect ``receivers`` per sender and salt (``lane``), partitioned by those join keys."""
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        skew_lookup_join(edges, degrees, _SENDER_KEYS, "degree")
        .select(
            *_SENDER_KEYS,
            F.pmod(F.xxhash64("receiver"), "lanes").alias("lane"),
            "receiver",
        )
        .repartition(num_partitions, *_SENDER_KEYS, "lane")
        .groupBy(*_SENDER_KEYS, "lane")
        .agg(F.collect_list("receiver").alias("receivers"))
    )


def _propagate_one_hop(
    frontier: DataFrame, degrees: DataFrame, adjacency: DataFrame, damping: float
) -> DataFrame:
    """Return the ``mass`` each host receives from ``frontier`` after one hop."""
    contributions = frontier.join(degrees, _SENDER_KEYS).select(
        *_SENDER_KEYS,
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
        (damping * F.col("mass") / F.col("degree")).alias("share"),
    )
    return (
        adjacency.join(contributions, [*_SENDER_KEYS, "lane"])
        .select("trusted", F.explode("receivers").alias("host"), "share")
        .groupBy(_SENDER_KEYS)
        .agg(F.sum("share").alias("mass"))
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for each host reachable from the seeds.

    ``edges`` has ``source`` and ``target``; ``seeds`` has ``host`` and ``trusted``. Both are
    deduplicated, and self-loops and rows with nulls are ignored. Each seed starts with a mass of 1,
    so the scores are unnormalised PageRank and thresholds do not depend on the size of the graph.
    """
    bidirectional_expr = "stack(2, true, source, target, false, target, source) AS (trusted, host, receiver)"
    with scratch_tables(edges.sparkSession) as store:
        distinct_edges = (
            edges.select("source", "target").filter("source != target").distinct()
        )
        flow_edges = store(distinct_edges).selectExpr(bidirectional_expr)
        num_salts = F.ceil(F.count("*") / config.list_size).alias("lanes")
        degrees = store(
            flow_edges.groupBy(_SENDER_KEYS).agg(
                F.count("*").alias("degree"), num_salts
            )
        )
        reached = frontier = store(
            seeds.select(*_SENDER_KEYS, F.lit(1.0).alias("mass")).dropna().distinct()
        )
        with cached(_build_adjacency_lists(flow_edges, degrees)) as adjacency:
            for _ in range(config.hops):
                frontier = store(
                    _propagate_one_hop(frontier, degrees, adjacency, config.damping)
                )
                if frontier.isEmpty():
                    break
                reached = reached.unionByName(frontier)
        totals = [
            F.sum(
                F.when(F.col("trusted") == trusted, F.col("mass")).otherwise(0.0)
            ).alias(name)
            for name, trusted in [("trust", True), ("distrust", False)]
        ]
        return stored(reached.groupBy("host").agg(*totals))
