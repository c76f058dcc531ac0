"""Tests for URL rules and link-graph trust propagation. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse.functions.frames import create_local_dataframe
from meterhouse.llm import queries
from meterhouse.llm.link_graph import (
    PropagationSettings,
    extract_host_links,
    propagate_trust,
)
from meterhouse.llm.url_filter import classify_pages
from tests.checks import assert_same_rows, collect_by_key, collect_records
from tests.llm.corpus import collect_multiset, run_reference_sql, with_clashing_columns


def make_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    pages_df = create_local_dataframe(
        spark, rows_with_ids, "page_id long, url string, html string"
    )
    return with_clashing_columns(pages_df)


def make_page(host, *targets):
    anchors = "".join(
        f'<a href="https://{target}.test/">more</a>' for target in targets
    )
    return f"https://{host}.test/", anchors


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://M.Example.COM/en/1?x=/#y": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "ftp://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=ftp://a.net/es/": ("example.com", "", None, "allow"),
        "://net/fr/\n://": ("net", "/fr/\n://", "net/fr/", "block"),
        "x://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_pages_df(spark, [(url, None) for url in expected])
    duplicated_df = pages_df.union(pages_df.withColumn("page_id", F.lit(None)))
    actual = collect_multiset(
        classify_pages(duplicated_df, queries.URL_RULES),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert sorted(actual.elements(), key=str) == sorted(
        [*expected.values()] * 2, key=str
    )


def test_extracts_only_followable_links_to_external_hosts(spark):
    html = """
        <A class=x HREF = 'HTTP://One.test/p'> <a href=//two.test>  <a\nhref="https://one.test?q">
        <a href="/local"> <a href="https://own.test/"> <a href="mailto:x@no.test">
        <a rel="external nofollow" href="https://no.test"> <img src="https://no.test/i">
        <!-- <a href="https://no.test"> --> <script>w('<a href="https://no.test">')</script>
    """
    long_html = "<p>text</p>" * 100_000 + '<a href="https://end.test">'
    rows = [
        ("https://own.test/", html),
        ("https://own.test/b", long_html),
        (None, html),
    ]
    links_df = extract_host_links(make_pages_df(spark, rows))
    targets = ["end.test", "one.test", "two.test"]
    assert sorted(links_df.collect()) == [("own.test", target) for target in targets]


def test_scores_match_linear_system_solution_on_graph_with_hub(spark):
    rng = random.Random(1)
    num_hosts = 40
    damping = 0.5
    edges = {(rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(70)}
    edges |= {(host, 0) for host in range(1, num_hosts)}
    seeds = {"trust": [1, 2], "distrust": [0, 2]}
    links_df = create_local_dataframe(
        spark,
        [(str(src), str(dst)) for src, dst in edges],
        "source string, target string",
    )
    seed_rows = [
        (str(host), kind) for kind, hosts in seeds.items() for host in hosts * 2
    ]
    settings = PropagationSettings(damping, tolerance=1e-4)
    scores = propagate_trust(
        links_df,
        create_local_dataframe(spark, seed_rows, "host string, kind string"),
        settings,
    )
    scores = collect_by_key(scores, "host")

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    for kind, graph in (("trust", adjacency), ("distrust", adjacency.T)):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T,
            np.isin(range(num_hosts), seeds[kind]),
        )
        actual = [scores.get(str(host), {}).get(kind, 0) for host in range(num_hosts)]
        assert actual == pytest.approx(expected, abs=4e-4)


def test_distrust_propagates_to_link_sources_not_targets(spark):
    pages = [
        make_page("farm", "spam", "victim"),
        make_page("feeder", "farm"),
        make_page("victim"),
        make_page("news", "critic"),
        make_page("critic", "spam"),
        make_page("island"),
    ]
    classified_df = classify_pages(
        make_pages_df(spark, pages), {"spam.test/": "block", "news.test/": "allow"}
    )
    blocked_df = classified_df.filter("verdict = 'block'").select("host", "rule")
    assert sorted(blocked_df.collect()) == [("farm.test", None), ("feeder.test", None)]


@pytest.mark.parametrize("verdict", ["allow", "block"])
def test_unrelated_seeds_do_not_affect_verdicts(spark, verdict):
    pages = [
        make_page("farm", "spam"),
        make_page("feeder", "farm"),
        make_page("fan", "feeder"),
    ]
    pages += [
        make_page("news", "desk"),
        make_page("desk", "critic"),
        make_page("critic", "spam"),
    ]
    unrelated_pages = [make_page(f"host{i}.crowd") for i in range(2_000)]
    rules = {"spam.test/": "block", "news.test/": "allow", "crowd.test/": verdict}

    def collect_verdicts(rows):
        classified_df = classify_pages(make_pages_df(spark, rows), rules).filter(
            F.col("page_id") < len(pages)
        )
        return collect_multiset(
            classified_df,
            "host",
            "verdict",
            F.round("trust", 9),
            F.round("distrust", 9),
        )

    actual = collect_verdicts(pages + unrelated_pages)
    blocked_hosts = {
        host for host, host_verdict, *_ in actual if host_verdict == "block"
    }
    assert blocked_hosts == {"farm.test", "feeder.test", "fan.test"}
    assert actual == collect_verdicts(pages)


def test_cycle_scores_converge_within_tolerance_with_many_seeds(spark):
    links_df = create_local_dataframe(
        spark, [("a", "b"), ("b", "a")], "source string, target string"
    )
    seed_rows = [
        ("a", "trust"),
        ("b", "distrust"),
        *((str(host), "trust") for host in range(2_000)),
    ]
    settings = PropagationSettings(damping=0.6, tolerance=0.02)
    scores_df = propagate_trust(
        links_df,
        create_local_dataframe(spark, seed_rows, "host string, kind string"),
        settings,
    )
    actual = collect_by_key(scores_df, "host")["a"]
    expected = [1 / (1 - 0.6**2), 0.6 / (1 - 0.6**2)]
    assert [actual["trust"], actual["distrust"]] == pytest.approx(
        expected, abs=settings.tolerance
    )


@pytest.mark.usefixtures("narrow_lanes")
def test_classifies_hosts_with_skewed_page_and_link_counts(spark):
    linking_hosts = [f"fan{i}" for i in range(50)]
    pages = [make_page("farm", "spam")] * 100 + [
        make_page(host, "farm") for host in linking_hosts
    ]
    classified_df = classify_pages(make_pages_df(spark, pages), {"spam.test/": "block"})
    assert collect_multiset(classified_df, "verdict", F.round("distrust", 6)) == {
        ("block", 0.85): 100,
        ("allow", round(0.85**2 / len(linking_hosts), 6)): len(linking_hosts),
    }


def test_accepts_empty_input_and_rejects_unknown_verdict(spark):
    assert classify_pages(make_pages_df(spark, []), {}).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        classify_pages(make_pages_df(spark, []), {"com/": "maybe"})


def test_url_verdicts_query_matches_reference_sql(spark, city_dir):
    actual_df = queries.url_verdicts(spark, city_dir).drop("trust", "distrust")
    rule_verdicts_df = actual_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_same_rows(
        collect_records(rule_verdicts_df), run_reference_sql("url_rules", city_dir)
    )
