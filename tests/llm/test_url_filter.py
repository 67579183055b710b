"""Tests for URL rules, and trust propagation against a matrix power series. Hosts are fictional."""

import random

import numpy as np
import pytest

from tapewatch.llm.link_graph import PropagationConfig, propagate_trust
from tapewatch.llm.queries import URL_RULES
from tapewatch.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.compare import assert_same_rows
from tests.llm.texts import table, with_clashing_columns


def make_html_links(*hosts: str) -> str:
    return "".join(
        f'<A class="x" HREF="https://{host}/page">text</a>' for host in hosts
    )


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark):
    cases = {
        "http://Example.COM/en/a?b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/es/?u=http://a.com/": ("net", "/es/", "net/es/", BLOCK),
        "http://a.net/es": ("a.net", "/es", None, ALLOW),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, ALLOW),
        "http://other.com#/en/": ("other.com", "", None, ALLOW),
        "http://tie.org/": ("tie.org", "/", "tie.org/", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(None, url, html) for url in cases for html in (None, "<a " * 20_000)]
    rules = [*URL_RULES, Rule(ALLOW, "tie.org"), Rule(BLOCK, "tie.org")]
    result = classify_urls(with_clashing_columns(table(spark, "pages", rows)), rules)
    assert_same_rows([row[1:5] for row in result.collect()], [*cases.values()] * 2)


def test_trust_propagates_forward_and_distrust_backward(spark):
    sites = {
        "good.org": (make_html_links("vouched.org"), ALLOW),
        "spam.org": (make_html_links("victim.org"), BLOCK),
        "listed.org": ("", BLOCK),
        "victim.org": ("", ALLOW),
        "farm.org": (make_html_links("SPAM.org", "farm.org"), BLOCK),
        "feeder.org": ("<a href=//farm.org>", BLOCK),
        "vouched.org": (make_html_links("spam.org"), ALLOW),
        "careful.org": (
            '<a href="http://spam.org" rel="nofollow"><a href="/spam.org">',
            ALLOW,
        ),
    }
    pages = table(
        spark,
        "pages",
        [(1, f"http://{host}/", html) for host, (html, _) in sites.items()],
    )
    seeds = spark.createDataFrame(
        [("listed.org", False)], "host string, trusted boolean"
    )
    result = classify_urls(
        pages, [Rule(ALLOW, "good.org"), Rule(BLOCK, "spam.org")], seeds
    ).collect()
    assert {row.host: row.verdict for row in result} == {
        h: v for h, (_, v) in sites.items()
    }


@pytest.mark.parametrize("list_size", [10_000, 2], ids=["whole lists", "split lists"])
def test_scores_match_personalized_pagerank(spark, list_size):
    rng, num_hosts = random.Random(1), 25
    config = PropagationConfig(damping=0.6, hops=4, list_size=list_size)
    edges = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(90)
    ]
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)

    def pagerank(matrix, seeds):
        transition = (
            config.damping * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        )
        power_sum = sum(
            np.linalg.matrix_power(transition, hop) for hop in range(config.hops + 1)
        )
        return power_sum[seeds].sum(axis=0)

    edge_rows = [(str(a), str(b)) for a, b in edges] + [(None, "1"), ("1", None)]
    seeds = [
        ("1", True),
        ("1", True),
        ("2", True),
        ("0", False),
        (None, True),
        ("3", None),
    ]
    result = propagate_trust(
        spark.createDataFrame(edge_rows, ["source", "target"]),
        spark.createDataFrame(seeds, ["host", "trusted"]),
        config,
    )
    scores = np.zeros((num_hosts, 2))
    for host, *host_scores in result.collect():
        scores[int(host)] = host_scores
    assert scores == pytest.approx(
        np.column_stack([pagerank(adjacency, [1, 2]), pagerank(adjacency.T, [0])])
    )
