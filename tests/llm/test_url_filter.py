"""Tests for URL filtering and trust propagation. All hosts and links are synthetic."""

import numpy as np
import pytest

from shutterkeep.llm.url_filter import (
    UrlRule,
    host_links,
    classify_urls,
    propagate_trust,
    seeds_from_rules,
)
from tests.support import collect_sorted_rows

LINKS_SCHEMA = "source string, target string, weight long"
SEEDS_SCHEMA = "host string, trusted double, blocked double"
SCORES_SCHEMA = "host string, trust double, distrust double"


def solve_fixed_point(weights, seeds, damping):
    """Compute exact personalized PageRank scores by solving the linear system."""
    transitions = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    teleport = (1 - damping) * seeds / seeds.sum()
    return np.linalg.solve(np.eye(len(seeds)) - damping * transitions.T, teleport)


def test_trust_and_distrust_converge_to_exact_solution(stressed):
    rng = np.random.default_rng(5)
    weights = rng.integers(1, 9, (25, 25)) * (rng.random((25, 25)) < 0.12)
    weights[:, 0], weights[3] = 4, 0
    np.fill_diagonal(weights, 0)
    trusted, blocked = np.zeros(25), np.zeros(25)
    trusted[[1, 2]], blocked[[0, 7]] = (1, 3), (1, 1)
    edges = [(str(a), str(b), int(weights[a, b])) for a, b in zip(*np.nonzero(weights))]
    invalid_edges = [("1", "1", 9), (None, "1", 9), ("1", "5", None), ("1", "6", -1)]
    seeds = [
        *zip(map(str, range(25)), trusted.tolist(), blocked.tolist()),
        (None, 1.0, None),
    ]
    scores = propagate_trust(
        stressed.createDataFrame(edges * 2 + invalid_edges, LINKS_SCHEMA),
        stressed.createDataFrame(seeds, SEEDS_SCHEMA),
        damping=0.4,
        tolerance=1e-4,
    )
    actual = np.zeros((2, 25))
    for host, *host_scores in scores.collect():
        actual[:, int(host)] = host_scores
    expected = [
        solve_fixed_point(weights, trusted, 0.4),
        solve_fixed_point(weights.T, blocked, 0.4),
    ]
    assert actual == pytest.approx(np.array(expected), abs=1e-4)


def test_hosts_are_penalized_only_for_outbound_links(spark):
    def make_page(host, *targets):
        anchors = (
            f"<A class=x HREF='https://{target.upper()}/p'>x</a>" for target in targets
        )
        return f"http://{host}/", "<a href=/local>home</a>" + "".join(anchors)

    pages = spark.createDataFrame(
        [
            make_page("school.edu", "news", "forum"),
            make_page("casino.bet", "victim"),
            make_page("farm", "casino.bet", "farm"),
            make_page("feeder", "farm"),
            make_page("forum", "casino.bet"),
            *(make_page(host) for host in ("news", "victim", "island")),
            (None, None),
        ],
        "url string, html string",
    )
    rules = [UrlRule("allow", "edu"), UrlRule("block", "bet")]
    scores = propagate_trust(host_links(pages), seeds_from_rules(pages, rules))
    blocked = classify_urls(pages, rules, scores).filter("verdict = 'block'")
    assert collect_sorted_rows(blocked, "host", "rule") == [
        ("casino.bet", "bet"),
        ("farm", None),
        ("feeder", None),
    ]


def get_host_verdicts(spark, hosts, links, seeds):
    scores = propagate_trust(
        spark.createDataFrame(links, LINKS_SCHEMA),
        spark.createDataFrame(seeds, SEEDS_SCHEMA),
    )
    pages = spark.createDataFrame(
        [(f"http://{host}/",) for host in hosts], "url string"
    )
    return dict(
        collect_sorted_rows(classify_urls(pages, [], scores), "host", "verdict")
    )


def test_isolated_seeds_do_not_cause_premature_convergence(spark):
    chain = [(f"h{n + 1}", f"h{n}", 1) for n in range(3)]
    seeds = [("h0", 0.0, 1.0), *((f"island{n}", 0.0, 1.0) for n in range(5000))]
    assert get_host_verdicts(spark, ["h3"], chain, seeds) == {"h3": "block"}


def test_distrust_propagates_until_below_min_score(spark):
    chain = [(f"h{n + 1}", f"h{n}", 1) for n in range(23)]
    seeds = [("h0", 0.0, 1.0)]
    assert get_host_verdicts(spark, ["h22", "h23"], chain, seeds) == {
        "h22": "block",
        "h23": "allow",
    }


def test_longest_matching_rule_overrides_scores(stressed):
    rules = [
        UrlRule("allow", "org", "/"),
        UrlRule("allow", "example.org", "/es/"),
        UrlRule("block", "example.org", "/es/"),
        UrlRule("allow", "a.example.org", "/es/"),
    ]
    expected = {
        "http://M.Example.ORG/es/X?a=/b": (
            "m.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://a.example.org/es/": (
            "a.example.org",
            "/es/",
            "a.example.org/es/",
            "allow",
        ),
        "http://example.org/ES/#x": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "block"),
        "x://É:80/a://b": ("É:80", "/a://b", None, "allow"),
        "http://h/" + "p" * 10**6: ("h", "/" + "p" * 10**6, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = stressed.createDataFrame(
        [(url, "old", 1) for url in expected] * 2,
        "url string, host string, fitting int",
    )
    scores = stressed.createDataFrame(
        [("example.org", 0.1, 0.9), ("h", 0.25, 0.5)], SCORES_SCHEMA
    )
    rows = classify_urls(pages, rules, scores).collect()
    assert len(rows) == 2 * len(expected) and {row["fitting"] for row in rows} == {1}
    assert {
        r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows
    } == expected


def test_empty_input_returns_empty_result(spark):
    pages = spark.createDataFrame([], "url string, html string")
    scores = propagate_trust(host_links(pages), seeds_from_rules(pages, []))
    assert scores.isEmpty() and classify_urls(pages, [], scores).isEmpty()
