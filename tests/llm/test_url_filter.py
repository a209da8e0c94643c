"""Tests for URL filtering, where rules take precedence over link scores. Hosts are fictitious."""

import random

import numpy as np
import pytest

from normalform.llm.queries import URL_RULES, url_verdicts
from normalform.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, rank_hosts
from tests.llm.corpus import create_dataframe
from tests.support import assert_same_rows


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.com/en/x?q=/a#b",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://b.com?u=http://a.net/fr/", "b.com", "", None, ALLOW),
        ("://net/es/\n", "net", "/es/\n", "net/es/", BLOCK),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, ALLOW),
        ("http://tie.org/", "tie.org", "/", "tie.org/", BLOCK),
        ("example.com/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rows = [(url, None, 7) for url, *_ in expected]
    pages = create_dataframe(spark, rows, "url string, html string, host int")
    result = filter_urls(
        pages, [*URL_RULES, Rule(ALLOW, "tie.org"), Rule(BLOCK, "tie.org")]
    )
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)


def test_links_propagate_trust_forward_and_distrust_backward(spark, like_a_cluster):
    links = {
        "good.test": ["endorsed.test"],
        "endorsed.test": ["spam.test"],
        "spam.test": ["victim.test"],
        "victim.test": [],
        "farm.test": ["SPAM.test", "spam.test", "farm.test"],
        "feeder.test": ["farm.test"],
    }
    rows = [
        (
            f"https://{host}/",
            "".join(f"<A class=x href='//{target}/page'>.</a>" for target in targets),
        )
        for host, targets in links.items()
    ]
    seeds = create_dataframe(
        spark, [("Spam.test", BLOCK), (None, None)], "host string, verdict string"
    )
    pages = create_dataframe(spark, rows * 2, "url string, html string")
    result = filter_urls(pages, [Rule(ALLOW, "good.test")], seeds).collect()
    assert len(result) == 2 * len(links)
    blocked = {row.host: row.distrust for row in result if row.verdict == BLOCK}
    assert blocked == pytest.approx(
        {"spam.test": 1, "farm.test": 0.425, "feeder.test": 0.36125}
    )


def test_ranks_match_exact_pagerank_solution(spark):
    rng, num_hosts = random.Random(1), 12
    links = {(rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(40)}
    matrix = np.array(
        [
            [a != b and (a, b) in links for a in range(num_hosts)]
            for b in range(num_hosts)
        ]
    )

    def solve(adjacency, seed):
        damped_transition = 0.3 * adjacency / np.maximum(adjacency.sum(axis=0), 1)
        return np.linalg.solve(
            np.eye(num_hosts) - damped_transition, np.eye(num_hosts)[seed]
        )

    edges = create_dataframe(spark, list(links), "source int, target int")
    seeds = create_dataframe(
        spark, [(0, ALLOW), (1, BLOCK)], "host int, verdict string"
    )
    ranks = np.zeros((num_hosts, 2))
    for host, *scores in rank_hosts(
        edges, seeds, damping=0.3, tolerance=1e-3
    ).collect():
        ranks[host] = scores
    assert ranks.T == pytest.approx(
        np.stack([solve(matrix, 0), solve(matrix.T, 1)]), abs=1e-3
    )


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert_same_rows(
        url_verdicts(spark, odd_corpus).select("page_id", "host", "rule", "verdict"),
        [
            (1, "a.com", "com/", ALLOW),
            *((page_id, "", None, ALLOW) for page_id in (None, 2, 2)),
        ],
    )
    assert url_verdicts(spark, empty_corpus).collect() == []
