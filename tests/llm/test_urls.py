import numpy as np
import pytest

from gridtally.llm.link_graph import propagate_trust
from gridtally.llm.queries import URL_RULES
from gridtally.llm.urls import ALLOW, BLOCK, Rule, filter_urls, extract_host_links
from tests.llm.made_up import collect_sorted, uses_python_udf, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/x">x</a>' for host in hosts)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    # These URLs are synthetic test data.
    cases = {
        "http://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?u=http://x.net/es/": ("example.com", "", None, ALLOW),
        "x://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", BLOCK),
        "http://É.x.net/es": ("É.x.net", "/es", None, ALLOW),
        "http://x.net:80/es/": ("x.net:80", "/es/", None, ALLOW),
        "http://casino-win.org/": ("casino-win.org", "/", None, BLOCK),
        "http://casino-win.com/": ("casino-win.com", "/", "com/", ALLOW),
        "http://roads.org/"
        + "a" * 50_000: ("roads.org", "/" + "a" * 50_000, None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = spark.createDataFrame(
        [(None, url, None) for url in cases] * 2, PAGES_SCHEMA
    )
    result_df = filter_urls(with_conflicting_columns(pages_df), URL_RULES)
    rows = collect_sorted(result_df, "url", "host", "path", "rule", "verdict")
    assert rows == collect_sorted(
        [(url, *expected) for url, expected in cases.items()] * 2
    )
    assert not uses_python_udf(result_df)


def test_falls_back_to_link_graph_when_no_rule_matches(spark, any_plan):
    links = {
        "good.test": ["friend.example", "careless.example"],
        "bad.test": ["victim.example"],
        "farm.example": ["bad.test", "bad.test"],
        "feeder.example": ["farm.example"],
        "careless.example": ["bad.test"],
        "other.example": ["bad.test", "good.test"],
        "friend.example": [],
        "victim.example": [],
        "listed.example": [],
    }
    pages = [
        (1, f"http://{host}/", make_html_links(*targets))
        for host, targets in links.items()
    ]
    rules = [Rule(ALLOW, "good.test"), Rule(ALLOW, "bad.test"), Rule(BLOCK, "bad.test")]
    seeds_df = spark.createDataFrame(
        [("listed.example", False)], "host string, trusted boolean"
    )
    result_df = filter_urls(
        spark.createDataFrame(pages, PAGES_SCHEMA), rules, more_seeds=seeds_df
    )
    assert {row.host for row in result_df.collect() if row.verdict == BLOCK} == {
        "bad.test",
        "farm.example",
        "feeder.example",
        "other.example",
        "listed.example",
    }


def test_scores_solve_the_pagerank_equations(spark, random):
    edges = [
        (random.randrange(20), random.choice([0, random.randrange(20)]))
        for _ in range(80)
    ]
    seeds_df = spark.createDataFrame(
        [(1, True), (2, True), (0, False)], "host int, trusted boolean"
    )
    edges_df = spark.createDataFrame([*edges, (None, 1)], "source int, target int")
    scores = np.zeros((20, 2))
    for host, *values in propagate_trust(
        edges_df, seeds_df, damping=0.5, tolerance=1e-3
    ).collect():
        scores[host] = values

    adjacency = np.zeros((20, 20))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    for actual, matrix, seeds in [
        (scores[:, 0], adjacency, [1, 2]),
        (scores[:, 1], adjacency.T, [0]),
    ]:
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(20) - 0.5 * transitions.T, np.isin(range(20), seeds)
        )
        assert actual == pytest.approx(expected, abs=2e-3)


def test_trust_propagates_through_wide_fan_out_and_fan_in(spark):
    edges = [edge for host in range(2, 500) for edge in [(0, host), (host, 1)]]
    seeds_df = spark.createDataFrame([(0, True)], "host int, trusted boolean")
    scores_df = propagate_trust(
        spark.createDataFrame(edges, "source int, target int"), seeds_df
    )
    assert scores_df.filter("host = 1").first().trust == pytest.approx(0.85**2)


def test_extracts_edges_only_from_hyperlinks_with_a_host(spark):
    html = """<A class=x HREF='//B.test'> <a href=HTTP://c.test/p> <a href="/here">
              <a data-href="//d.test"> <link href="//e.test"> <a href="mailto:x@f.test">"""
    pages_df = spark.createDataFrame(
        [(1, "http://a.test", html), (2, None, html)], PAGES_SCHEMA
    )
    assert collect_sorted(extract_host_links(pages_df), "*") == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_handles_empty_table_and_no_rules(spark):
    assert (
        filter_urls(
            spark.createDataFrame([], PAGES_SCHEMA), [], blocked_words=[]
        ).collect()
        == []
    )
