"""Tests for URL filtering and link-based trust scores, using synthetic hosts and pages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintworks.llm.link_graph import propagate_trust
from stintworks.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    extract_host_links,
)


def make_pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "page_id long, url string, html string")


def html_with_links(*hosts):
    return "".join(
        f'<p><a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def exact_pagerank(num_nodes, edges, seeds, damping):
    restart = np.isin(np.arange(num_nodes), seeds) / len(seeds)
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target in edges:
        transitions[target, source] = source != target
    out_degrees = transitions.sum(axis=0)
    transitions = np.where(
        out_degrees > 0, transitions / np.maximum(out_degrees, 1), restart[:, None]
    )
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transitions, (1 - damping) * restart
    ) * len(seeds)


def test_trust_and_distrust_match_exact_pagerank(spark, no_broadcasts):
    rng = random.Random(1)
    edges = [(rng.randrange(25), rng.randrange(30)) for _ in range(70)]
    edges += [(3, host) for host in range(30)] + edges[:5]
    links = [(str(a), str(b)) for a, b in edges] + [(None, "1"), ("1", None)]
    seeds = [
        ("0", "trust"),
        ("3", "trust"),
        ("3", "trust"),
        ("7", "distrust"),
        (None, "trust"),
    ]
    actual = propagate_trust(
        spark.createDataFrame(links, "source string, target string"),
        spark.createDataFrame(seeds, "host string, signal string"),
        damping=0.4,
        edges_per_part=4,
    ).collect()
    scores = np.zeros((30, 2))
    for row in actual:
        scores[int(row.host)] = row.trust, row.distrust
    reversed_edges = [(target, source) for source, target in edges]
    assert scores[:, 0] == pytest.approx(
        exact_pagerank(30, edges, [0, 3], 0.4), abs=1e-3
    )
    assert scores[:, 1] == pytest.approx(
        exact_pagerank(30, reversed_edges, [7], 0.4), abs=1e-3
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        Rule(BLOCK, "test", "/"),
        Rule(ALLOW, "a.test", "/en/"),
        Rule(ALLOW, "test", "/"),
    ]
    cases = [
        ("http://WWW.A.test/en/X?q=/de#f", "www.a.test", "/en/X", "a.test/en/", ALLOW),
        ("https://a.test/EN/", "a.test", "/EN/", "test/", BLOCK),
        ("https://ba.test/en/", "ba.test", "/en/", "test/", BLOCK),
        ("https://c.test?to=http://a.test/", "c.test", "", None, ALLOW),
        ("x://Éa.contest/a\nb#c", "Éa.contest", "/a\nb", None, ALLOW),
        ("a.test/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = make_pages(spark, [(case[0], None) for case in cases]).withColumn(
        "host", F.lit(1)
    )
    actual = sorted(filter_urls(pages_df.union(pages_df), rules).collect())
    assert [row[1:5] for row in actual[::2]] == [case[1:] for case in cases]
    assert actual[::2] == actual[1::2]


def test_hosts_linking_to_blocked_host_are_blocked_unless_trusted(spark):
    sites = {
        "casino.test": html_with_links("victim.test"),
        "tout.test": html_with_links("casino.test", "tout.test"),
        "feeder.test": "filler " * 200_000 + html_with_links("TOUT.test"),
        "victim.test": "",
        "library.test": html_with_links("press.test"),
        "press.test": html_with_links("casino.test"),
    }
    pages_df = make_pages(
        spark, [(f"http://{host}/", html) for host, html in sites.items()]
    )
    actual = filter_urls(pages_df, [Rule(ALLOW, "library.test")]).collect()
    blocked = {row.host for row in actual if row.verdict == BLOCK}
    assert blocked == {"casino.test", "tout.test", "feeder.test"}


def test_host_variants_share_normalized_host_score(spark):
    blocked = {
        "bad.test": "",
        "m.bad.test": "",
        "WWW.bad.test.:8080": "",
        "good.test@bad.test": "",
        "www.tout.test": html_with_links("mobile.BAD.test:443"),
        "tout.test": "",
    }
    allowed = dict.fromkeys(
        ["bad.test@good.test", "mbad.test", "m.test", ":80", ""], ""
    )
    sites = blocked | allowed
    pages_df = make_pages(
        spark, [(f"http://{host}/", html) for host, html in sites.items()]
    )
    seeds = [("www.Bad.test", "distrust"), ("test", "distrust")]
    actual_df = filter_urls(
        pages_df, seeds=spark.createDataFrame(seeds, "host string, signal string")
    )
    expected = {host.lower(): BLOCK if host in blocked else ALLOW for host in sites}
    assert dict(actual_df.select("host", "verdict").collect()) == expected


def test_extracts_links_only_from_anchors_with_a_host(spark):
    html = """<A\nHREF=//b.test>b</A> <a href='http://c.test?x'>c</a> <a href="/d.test">d</a>
        <link href="http://e.test"> <a data-href="http://f.test">f</a> <abbr href="//g.test">"""
    links = extract_host_links(
        make_pages(spark, [("http://a.test/", html), (None, html)])
    ).collect()
    assert sorted(map(tuple, links)) == [("a.test", "b.test"), ("a.test", "c.test")]


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_pages(spark, []), blocked_words=()).collect() == []
