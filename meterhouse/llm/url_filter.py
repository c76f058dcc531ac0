"""Allow or block web pages using URL rules, falling back to link-based host scores.

Hosts where the rules allow most pages are trust seeds, and hosts where they block most are
distrust seeds. Both scores propagate over the link graph (:mod:`meterhouse.llm.link_graph`).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.frames import create_local_dataframe
from meterhouse.llm.link_graph import (
    PropagationSettings,
    extract_host_links,
    propagate_trust,
    url_host,
    url_path,
)
from meterhouse.llm.skew import join_lookup_table
from meterhouse.session import materialize_as_table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlSettings:
    """A host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust.

    For scale, a blocked seed has a distrust of 1; if only one host links to it, that host gets 0.85.
    """

    min_distrust: float = 0.05
    propagation: PropagationSettings = PropagationSettings()


def classify_pages(
    pages: DataFrame, rules: Mapping[str, str], settings: UrlSettings = UrlSettings()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to "allow" or "block". A
    rule matches its host and all subdomains. The longest matching rule takes precedence, with ties
    broken by the longer host. A host that appears only as a link target counts as one page at ``/``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null HTML has no
    links. Duplicate rows each get a verdict, and other columns are ignored.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    links = materialize_as_table(extract_host_links(pages))
    uncrawled_hosts = links.select(F.col("target").alias("host")).subtract(
        urls.select("host").distinct()
    )
    all_urls = urls.unionByName(
        uncrawled_hosts.withColumn("path", F.lit("/")), allowMissingColumns=True
    )
    host_rules = materialize_as_table(_rules_by_host(all_urls, rules))

    scores = propagate_trust(
        links,
        _derive_seed_hosts(_apply_url_rules(all_urls, host_rules)),
        settings.propagation,
    )
    is_distrusted = (F.col("distrust") >= settings.min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK), F.lit(ALLOW))
    return (
        join_lookup_table(_apply_url_rules(urls, host_rules), scores, "host", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            "trust",
            "distrust",
        )
        .fillna(0.0, ["trust", "distrust"])
    )


def _rules_by_host(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Collect the rules for each distinct host and its parent domains, highest precedence first."""
    rows = []
    for rule, verdict in rules.items():
        domain, slash, path = rule.partition("/")
        rows.append(
            (domain.lower(), len(rule), len(domain), rule, slash + path, verdict)
        )
    schema = "domain string, length int, domain_length int, rule string, prefix string, verdict string"
    fields = ["length", "domain_length", "rule", "prefix", "verdict"]
    max_labels = max((row[0].count(".") + 1 for row in rows), default=1)
    domains = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    return (
        urls.select("host")
        .distinct()
        .withColumn("domain", F.explode(F.array_distinct(domains)))
        .join(create_local_dataframe(urls.sparkSession, rows, schema), "domain")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias("rules"))
    )


def _apply_url_rules(urls: DataFrame, host_rules: DataFrame) -> DataFrame:
    best_match = F.get(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["prefix"])), 0
    )
    urls_with_rules = join_lookup_table(urls, host_rules, "host", "left").withColumn(
        "winner", best_match
    )
    return urls_with_rules.select(*urls.columns, "winner.rule", "winner.verdict")


def _derive_seed_hosts(url_verdicts: DataFrame) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    seed_kind = F.when(is_majority(ALLOW), "trust").when(is_majority(BLOCK), "distrust")
    return url_verdicts.groupBy("host").agg(seed_kind.alias("kind"))
