"""Test URL filtering by matching rules, with the link graph as fallback. All hosts are made up."""

import numpy as np
import pytest

from tallywash.llm.host_rank import propagate_trust
from tallywash.llm.queries import URL_POLICY
from tallywash.llm.url_filter import Rule, UrlPolicy, apply_url_policy
from tests.building import values
from tests.llm.building import table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Each case is a URL followed by its expected host, path, matching rule and verdict.
CASES = [
    ("http://Example.COM/en/a?b#c", "example.com", "/en/a", "example.com/en/", "block"),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/x",
        "a.www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?x=/en/", "example.com", "", None, "allow"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("ftp://net/es/\nx://y", "net", "/es/\nx://y", "net/es/", "block"),
    ("http://É.example.net/fr", "É.example.net", "/fr", None, "allow"),
    ("http://best-casino.example.org/", "best-casino.example.org", "/", None, "block"),
    ("http://roads.example.org#/", "roads.example.org", "", None, "allow"),
    ("file:///en/", "", "/en/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id, case[0], None) for page_id, case in enumerate(CASES)]
    rows += [(None, CASES[0][0], "<a " * 200_000)] * 2
    pages = with_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "host", "rule", "seed"
    )
    assert values(apply_url_policy(pages, URL_POLICY).drop("trust", "distrust")) == [
        *[(None, *CASES[0][1:])] * 2,
        *((page_id, *case[1:]) for page_id, case in enumerate(CASES)),
    ]


def test_trust_propagates_forward_and_distrust_backward(spark):
    outlinks = {
        "bad.test": ["victim.test"],
        "farm.test": ["BAD.test"],
        "feeder.test": ["farm.test"],
        "good.test": ["news.test"],
        "news.test": ["bad.test", "news.test"],
        "victim.test": [],
    }
    rows = [
        (
            0,
            f"http://{host}/",
            "".join(
                f"<A id=1 HREF='//{target}/x'><a href=/home>" for target in targets
            ),
        )
        for host, targets in outlinks.items()
    ]
    policy = UrlPolicy([Rule("block", "bad.test"), Rule("allow", "good.test")], steps=2)
    verdicts_df = apply_url_policy(table(spark, rows, PAGE_SCHEMA), policy)
    blocked = values(verdicts_df.filter("verdict = 'block'"), "host", "rule")
    assert blocked == [
        ("bad.test", "bad.test/"),
        ("farm.test", None),
        ("feeder.test", None),
    ]


def test_blocks_link_farms_regardless_of_size(spark):
    sizes = (3, 4, 400)
    farm_links = {
        f"farm{n}.of{size}.test": f"bad{size}.test"
        for size in sizes
        for n in range(size)
    }
    other_links = {
        "good.test": "news.test",
        "news.test": "bad400.test",
        "bad400.test": "victim.test",
    }
    rows = [
        (0, f"http://{host}/", f"<a href=//{target}>")
        for host, target in (farm_links | other_links).items()
    ]
    rules = [
        Rule("allow", "good.test"),
        *(Rule("block", f"bad{size}.test") for size in sizes),
    ]
    pages = table(spark, [*rows, (0, "http://victim.test/", None)], PAGE_SCHEMA)
    verdicts_df = apply_url_policy(pages, UrlPolicy(rules, steps=2))
    allowed = values(verdicts_df.filter("verdict = 'allow'"), "host")
    assert allowed == ["good.test", "news.test", "victim.test"]
    assert values(verdicts_df.filter("host LIKE 'farm%'"), "distrust") == [0.85] * len(
        farm_links
    )


def test_trust_scores_match_power_iteration(spark, as_if_large):
    rng, num_hosts = np.random.default_rng(0), 30
    edges = [
        *rng.integers(num_hosts, size=(80, 2)).tolist(),
        *([host, 0] for host in range(num_hosts)),
    ]
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    np.fill_diagonal(adjacency, 0)

    def run_power_iteration(matrix, seeds):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        scores = seed_scores = np.isin(range(num_hosts), seeds).astype(float)
        for _ in range(7):
            scores = seed_scores + 0.85 * scores @ transitions
        return scores

    edges_df = table(spark, [*edges, (None, 1)], "a int, b int")
    trusted_df = table(spark, [[1], [2], [2]], "host int")
    blocked_df = table(spark, [[0], [None]], "host int")
    actual = np.zeros((num_hosts, 2))
    for host, *scores in propagate_trust(
        edges_df, trusted_df, blocked_df, steps=7
    ).collect():
        actual[host] = scores
    expected = np.column_stack(
        [run_power_iteration(adjacency, [1, 2]), run_power_iteration(adjacency.T, [0])]
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_empty_input_and_no_rules(spark):
    assert (
        values(apply_url_policy(table(spark, [], PAGE_SCHEMA), UrlPolicy(steps=1)))
        == []
    )
