"""Build the host-level link graph and propagate trust and distrust scores over it.

Trust is personalised PageRank from the trusted seeds (Gyongyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust runs the same algorithm from the blocked seeds on the reversed graph, so
a host is penalised for outbound links to bad hosts but not for inbound links from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterhouse.functions.frames import explode_variants, union_all
from meterhouse.llm.skew import SkewedRows
from meterhouse.llm.words import ascii_lower
from meterhouse.session import Store, materialize_as_table, scratch_tables

SCORE_KINDS = ("trust", "distrust")

# Consume HTML comments and scripts in full so that anchors inside them are skipped.
_ANCHOR_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<a\s[^<>]*)"
_HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*(?:["'][^"']*)?\b(?:nofollow|sponsored|ugc)\b"""


@dataclass(frozen=True)
class PropagationSettings:
    """``damping`` is the fraction of its incoming mass that a host propagates.

    ``tolerance`` bounds the total underestimate across all hosts for each score kind. Like the
    score thresholds, it is an absolute value, in units of one seed's initial mass.
    """

    damping: float = 0.85
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("the damping must be in [0, 1) and the tolerance positive")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is no ``://``.

    The host is everything after the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path without query or fragment, or an empty string if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) host pairs from the anchors in ``html``.

    Same-host links and links marked ``nofollow``, ``sponsored`` or ``ugc`` are excluded.
    """
    anchors = F.regexp_extract_all("html", F.lit(_ANCHOR_PATTERN), 1)
    target = ascii_lower(F.regexp_extract("anchor", _HREF_HOST_PATTERN, 1))
    return (
        pages.select(
            url_host("url").alias("source"), F.explode(anchors).alias("anchor")
        )
        .filter(
            F.col("anchor").contains("//") & ~F.col("anchor").rlike(_NOFOLLOW_PATTERN)
        )
        .select("source", target.alias("target"))
        .filter("source != '' AND target != '' AND source != target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached from a seed.

    ``seeds`` has columns ``host`` and ``kind``. Each seed starts with unit mass, so scores do not
    shrink as the graph grows. Mass at dangling nodes is not redistributed. Each kind iterates until
    its maximum remaining contribution is within the tolerance, regardless of the number of seeds.
    """
    with scratch_tables(links.sparkSession) as store:
        transitions = SkewedRows(
            store(_build_transitions(store(links), store)), "kind", "host"
        )
        mass_aggs = [
            F.sum(F.when(F.col("kind") == kind, F.col("mass"))).alias(kind)
            for kind in SCORE_KINDS
        ]
        # Geometric series bound: later iterations add at most this multiple of the current mass.
        residual_factor = settings.damping / (1 - settings.damping)
        contributions, active_kinds = [], SCORE_KINDS
        frontier = (
            seeds.select("kind", "host")
            .dropna()
            .distinct()
            .withColumn("mass", F.lit(1.0))
        )
        while active_kinds:
            observation = Observation()
            contributions.append(store(frontier.observe(observation, *mass_aggs)))
            mass = observation.get
            active_kinds = [
                kind
                for kind in active_kinds
                if (mass[kind] or 0) * residual_factor > settings.tolerance
            ]
            frontier = (
                transitions.join(
                    contributions[-1].filter(F.col("kind").isin(active_kinds))
                )
                .groupBy("kind", F.col("next").alias("host"))
                .agg(
                    F.sum(F.col("mass") * F.col("share") * settings.damping).alias(
                        "mass"
                    )
                )
            )
        scores = (
            union_all(contributions)
            .groupBy("host")
            .pivot("kind", SCORE_KINDS)
            .sum("mass")
        )
        return materialize_as_table(scores.fillna(0.0))


def _build_transitions(links: DataFrame, store: Store) -> DataFrame:
    """Compute the transition probability (``share``) from ``host`` to ``next`` per ``kind``."""
    source, target = F.col("source"), F.col("target")
    edges = links.select(
        explode_variants(
            [
                {"kind": "trust", "host": source, "next": target},
                {"kind": "distrust", "host": target, "next": source},
            ]
        )
    )
    transition_probs = store(
        edges.groupBy("kind", "host").agg((1 / F.count("*")).alias("share"))
    )
    return SkewedRows(edges, "kind", "host").join(transition_probs)
