"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

This uses the pivot-based similarity join in :mod:`meterhouse.llm.metric_join`. That join cannot
partition the whole corpus with a few random pivots: unrelated texts are all at distance 1 from
every pivot, so each would fall into every window. The first-level pivots are therefore derived
from rare shingles. Two similar sets must share one of their rarest shingles, and the first set
containing such a shingle becomes the pivot of a region with all other sets that contain it.

One set represents all its exact duplicates and *equivalent sets* ("twins" in column names): sets of
the same size that differ from it only in shingles no other set has, such as one page with many
timestamps. Any other set is equidistant from all of them, so a group of any size costs one
comparison. Other near-duplicates of a text are compared with their common centre
(:mod:`meterhouse.llm.balls`), and those close to it are never compared pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from meterhouse.functions.frames import broadcast_if_under_byte_limit
from meterhouse.llm import tasks
from meterhouse.llm.balls import find_balls, summarise_ball_links
from meterhouse.llm.components import connected_components
from meterhouse.llm.metric_join import (
    RegionSettings,
    assign_blocks_by_ball,
    join_leaves,
    split_into_leaf_regions,
)
from meterhouse.llm.shingles import sets_to_list_array, shingle_sets
from meterhouse.llm.skew import SkewedRows, join_lookup_table
from meterhouse.session import Store, materialize_as_table, scratch_tables

_PROFILE_SCHEMA = "doc_id long, version int, n_shingles long, digest binary, head array<long>, slack long"
_SHINGLE_SET_SCHEMA = "set_id long, doc_id long, shingles array<long>"
# Extend a set's prefix beyond the required minimum by one shingle per this many in the set.
_PREFIX_MARGIN = 16


@dataclass(frozen=True)
class JaccardSettings:
    """Words per shingle (``shingle_words``) and the minimum Jaccard ``similarity`` for a match."""

    shingle_words: int = 5
    similarity: float = 0.8
    regions: RegionSettings = RegionSettings()

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")

    @property
    def threshold(self) -> Fraction:
        """The similarity as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator(1_000_000)


def cluster_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` is the
    number of other rows it matches. Exact duplicates are compared once, however many there are. A
    text shorter than the shingle size is treated as a single shingle.

    A row with no words or a null id matches nothing and forms its own component. Duplicate rows
    match each other, and rows with the same id always belong to the same component.
    """
    texts = tasks.documents(docs)
    with scratch_tables(docs.sparkSession) as store:
        # Prefixes and shared shingles use the most disk, so drop each as soon as its step is done.
        with scratch_tables(docs.sparkSession) as temp_store:
            prefixes = tasks.map_slices(
                texts,
                partial(_compute_set_profiles, settings=settings),
                _PROFILE_SCHEMA,
            )
            prefixes = temp_store(
                prefixes.withColumn("set_id", F.monotonically_increasing_id())
            )
            profiles = store(prefixes.drop("head"))
            distinct_sets = store(_deduplicate_sets(profiles))
            candidates = store(_apply_prefix_filter(distinct_sets, prefixes))
        sets = store(_build_candidate_sets(texts, candidates, settings.shingle_words))
        with scratch_tables(docs.sparkSession) as temp_store:
            outlines = _outlines(sets, settings.threshold, temp_store)
            outlines = store(outlines.join(candidates, "set_id"))
        links = _links(outlines, sets, settings, store)
        return materialize_as_table(_classes(profiles, distinct_sets, links, store))


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`cluster_near_duplicates`.

    Ties are broken by keeping the row whose text sorts last. Rows with a null id are all kept.
    """
    is_representative = F.col("doc_id") == F.col("component_id")
    duplicate_ids = materialize_as_table(
        cluster_near_duplicates(docs, settings)
        .dropna(subset="doc_id")
        .groupBy("doc_id", is_representative.alias("is_first"))
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
    )
    packed_docs = tasks.pack_documents(docs)
    unique_docs = packed_docs.join(
        broadcast_if_under_byte_limit(duplicate_ids.select("doc_id")),
        "doc_id",
        "left_anti",
    )
    tied_docs = packed_docs.join(
        broadcast_if_under_byte_limit(duplicate_ids.filter("is_first")),
        "doc_id",
        "left_semi",
    )
    tiebreaker = F.struct("document.text", F.col("document").cast("string"))
    deduplicated_docs = tied_docs.groupBy("doc_id").agg(
        F.max_by("document", tiebreaker).alias("document")
    )
    return unique_docs.select("document.*").union(
        deduplicated_docs.select("document.*")
    )


def _compute_set_profiles(
    docs: pa.RecordBatch, settings: JaccardSettings
) -> tasks.Columns:
    """Compute each shingle set's size, digest, prefix (``head``) and ``slack``.

    At most ``max_missing`` of a set's shingles are absent from a matching set, so its k-th common
    shingle is among its first ``max_missing + k``. The prefixes of two matching sets therefore
    share at least ``min_overlap`` shingles, and at most ``slack`` prefix shingles can be unshared.
    """
    sets = shingle_sets(docs["text"], settings.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    numerator, denominator = (1 - settings.threshold).as_integer_ratio()
    max_missing = sizes * numerator // denominator
    prefix_lengths = np.minimum(sizes, max_missing + 1 + sizes // _PREFIX_MARGIN)
    min_overlap = 1 + (sizes - max_missing) // _PREFIX_MARGIN
    digests = [
        xxh3_128_digest(shingles) if has_id and len(shingles) else None
        for shingles, has_id in zip(
            sets, docs["doc_id"].is_valid().to_pylist(), strict=True
        )
    ]
    prefixes = sets_to_list_array(
        [shingles[:n] for shingles, n in zip(sets, prefix_lengths, strict=True)]
    )
    return [
        docs["doc_id"],
        docs["version"],
        sizes,
        digests,
        prefixes,
        prefix_lengths - min_overlap,
    ]


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return the first document and the row count for each distinct shingle set."""
    first_doc = F.min(F.struct("doc_id", "version", "set_id", "n_shingles", "slack"))
    return (
        profiles.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(first_doc.alias("first"), F.count("*").alias("copies"))
        .select("digest", "copies", "first.*")
    )


def _apply_prefix_filter(distinct_sets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Prune sets whose prefix has too many unshared shingles to match any other set."""
    unshared_counts = (
        profiles.join(
            broadcast_if_under_byte_limit(distinct_sets.select("set_id")),
            "set_id",
            "left_semi",
        )
        .select("set_id", F.explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("own"))
    )
    return (
        distinct_sets.join(unshared_counts, "set_id", "left")
        .filter(F.coalesce("own", F.lit(0)) <= F.col("slack"))
        .select("set_id", "doc_id", "version", "copies")
    )


def _build_candidate_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    def with_shingles(docs: pa.RecordBatch) -> tasks.Columns:
        shingles = sets_to_list_array(shingle_sets(docs["text"], shingle_words))
        return [docs["set_id"], docs["doc_id"], shingles]

    candidate_texts = texts.join(
        broadcast_if_under_byte_limit(candidates), ["doc_id", "version"]
    ).distinct()
    return tasks.map_slices(candidate_texts, with_shingles, _SHINGLE_SET_SCHEMA)


def _outlines(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Return the ``rare`` shingles and equivalence key (``likeness``) of each set that can match.

    A match requires an overlap of at least ``threshold`` times the set size. With shingles sorted
    by descending frequency, the rarest one that two matching sets share has at least that rank in
    both.
    """
    size = F.col("n_shingles")
    n_shared = F.size("shared").cast("long")
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = F.ceil(size * numerator / denominator)
    exploded_shingles = sets.select(
        "set_id",
        F.size("shingles").cast("long").alias("n_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_counts = store(
        exploded_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    # Materialize so the shuffle by shingle is released before the shuffle by set is written.
    shared_shingles = store(
        SkewedRows(exploded_shingles, "shingle").join(shingle_counts)
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )
    return (
        shared_shingles.repartition("set_id")
        .groupBy("set_id", "n_shingles")
        .agg(by_frequency_desc["shingle"].alias("shared"))
        .filter(n_shared >= min_overlap)
        .select(
            "set_id",
            "n_shingles",
            F.slice("shared", min_overlap.cast("int"), F.size("shared")).alias("rare"),
            F.array(F.xxhash64(size, "shared"), F.xxhash64("shared", size)).alias(
                "likeness"
            ),
            (n_shared * denominator >= (2 * size - n_shared) * numerator).alias(
                "twins_link"
            ),
        )
    )


def _links(
    outlines: DataFrame, sets: DataFrame, settings: JaccardSettings, store: Store
) -> DataFrame:
    """Join one representative per ``likeness`` and propagate its matches to equivalent sets."""
    representatives = store(
        outlines.groupBy("likeness")
        .agg(
            F.min(F.struct("set_id", "doc_id")).alias("first"),
            F.sum("copies").alias("copies"),
        )
        .select("likeness", "first.*", "copies")
    )
    representative_counts = broadcast_if_under_byte_limit(
        representatives.select("set_id", "copies")
    )
    members = store(
        _assign_initial_regions(
            outlines.join(representative_counts, "set_id", "left_semi"), store
        )
    )
    matches = store(
        _join_within_regions(
            members, sets.join(representative_counts, "set_id"), settings, store
        )
    )

    degrees = matches.groupBy("set_id").agg(F.sum("links").alias("outward"))
    groups = representatives.join(degrees, "set_id", "left").selectExpr(
        "likeness",
        "doc_id AS root",
        "copies AS twins",
        "zeroifnull(outward) AS outward",
    )
    intra_group_links = F.when(
        F.col("twins_link"), F.col("twins") - F.col("copies")
    ).otherwise(0)
    return store(
        SkewedRows(outlines.drop("rare"), "likeness")
        .join(groups)
        .select(
            "set_id",
            "doc_id",
            "root",
            (F.col("outward") + intra_group_links).alias("links"),
        )
        .filter(F.col("links") > 0)
        .union(matches.withColumn("links", F.lit(0)))
    )


def _join_within_regions(
    members: DataFrame, sets: DataFrame, settings: JaccardSettings, store: Store
) -> DataFrame:
    """Split regions into leaves, resolve metric balls in oversized leaves, and compare the rest."""
    leaves = split_into_leaf_regions(
        members, sets, settings.threshold, settings.regions, store
    )
    oversized_leaves = leaves.filter(
        (F.col("blocks") > 1) & (F.col("size") > settings.regions.leaf_sets)
    )
    if not oversized_leaves.count():
        return join_leaves(leaves, sets, settings.threshold)
    balls = find_balls(oversized_leaves, sets, settings.threshold, store)
    remaining = assign_blocks_by_ball(leaves, balls, settings.regions, store)
    return join_leaves(remaining, sets, settings.threshold).union(
        summarise_ball_links(balls, store)
    )


def _assign_initial_regions(outlines: DataFrame, store: Store) -> DataFrame:
    """Assign each set to a region per rare shingle, keyed by the first set with that shingle."""
    rare_shingles = outlines.select(
        "set_id", "n_shingles", F.explode("rare").alias("shingle")
    )
    pivots = store(
        rare_shingles.groupBy("shingle").agg(
            F.xxhash64(F.min("set_id")).alias("region")
        )
    )
    return (
        SkewedRows(rare_shingles, "shingle")
        .join(pivots)
        .groupBy("set_id", "n_shingles")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
        .select("*", F.posexplode("regions").alias("earlier", "region"))
        .select(
            "region",
            "set_id",
            "n_shingles",
            F.slice("regions", 1, "earlier").alias("marks"),
        )
    )


def _classes(
    profiles: DataFrame, distinct_sets: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    matched_sets = store(
        distinct_sets.join(degrees, "set_id", "left")
        .select(
            "digest",
            F.col("doc_id").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    doc_links = join_lookup_table(
        profiles.select("doc_id", "n_shingles", "digest"),
        matched_sets,
        "digest",
        "left",
    )
    edges = (
        doc_links.select("doc_id", "root")
        .dropna()
        .union(links.select("doc_id", "root"))
    )
    components = connected_components(edges, store).toDF("doc_id", "component_id")
    return doc_links.join(
        broadcast_if_under_byte_limit(components), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
