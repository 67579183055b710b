"""Allow or block pages by URL rules, falling back to link graph trust when no rule matches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.addresses import extract_host, extract_path
from tapewatch.llm.frames import skew_lookup_join, stored
from tapewatch.llm.link_graph import (
    PropagationConfig,
    extract_linked_hosts,
    propagate_trust,
)

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A rule matching a ``path`` prefix on a lowercase ``host`` and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``.

    Ties go to the longer host, then to the blocking rule. The result is null if no rule matches.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")

    def match_rule(rule: Rule) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(in_domain & F.col("path").startswith(rule.path), rule_struct)

    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    *,
    margin: float = 0.05,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Assign a ``verdict`` to every row of ``pages`` (``page_id``, ``url``, ``html``).

    A host is a trusted seed if the rules allow over half of its pages, and a blocked seed if they
    block over half. ``seeds`` supplies extra seeds (``host``, ``trusted``) and can be any size;
    ``rules`` are inlined in the query plan and should be few. A page with no matching rule is
    blocked if its host's distrust exceeds its trust by more than ``margin``, and allowed otherwise.

    Also returns ``page_id``, ``host``, ``path``, ``rule``, ``trust`` and ``distrust``. A URL that
    is null or lacks ``://`` has an empty host and path, is excluded from the graph and is allowed.
    Null HTML yields no links. Duplicate rows and null IDs are classified like any other row.
    """
    parsed = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        extract_linked_hosts("html").alias("targets"),
    )
    with_rules = stored(parsed.withColumn("rule", longest_matching_rule(rules)))
    has_host = F.col("host") != ""
    counts = [
        F.count_if(F.col("rule.verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    hosts = stored(with_rules.groupBy("host").agg(F.count("*").alias("pages"), *counts))

    seed_hosts = hosts.filter(
        has_host & (2 * F.greatest(ALLOW, BLOCK) > F.col("pages"))
    )
    all_seeds = seed_hosts.select(
        "host", (F.col(ALLOW) > F.col(BLOCK)).alias("trusted")
    )
    if seeds is not None:
        all_seeds = all_seeds.unionByName(
            seeds.select("host", "trusted").filter(has_host)
        )
    edges = with_rules.filter(has_host).selectExpr(
        "host AS source", "explode(targets) AS target"
    )
    scores = hosts.join(
        propagate_trust(edges, all_seeds, propagation), "host", "left"
    ).fillna(0.0)

    graph_verdict = F.when(
        F.col("distrust") - F.col("trust") > margin, BLOCK
    ).otherwise(ALLOW)
    return skew_lookup_join(with_rules, stored(scores), ["host"], "pages").select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", graph_verdict).alias("verdict"),
        "trust",
        "distrust",
    )
