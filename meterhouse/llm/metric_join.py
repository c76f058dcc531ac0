"""Exact set similarity join under Jaccard distance, using recursive Voronoi partitioning.

The Jaccard distance ``d`` is a metric. Pivots split a region into Voronoi cells. By the triangle
inequality, a set whose nearest pivot is ``h`` can be within ``radius`` of a set in the cell of
``p`` only if ``d(x, p) - d(x, h) <= 2 * radius``. Sets in that window are replicated to the cell
(``is_guest``), and cells are split recursively until they are small or splitting saves no work.
See Jacox and Samet, "Metric Space Similarity Joins" (2008).

Replication can put the same pair in several regions. To count each edge exactly once, every replica
carries deduplication tags (``marks``), and pairs that share a tag are left to another region. Pairs
within a ball (:mod:`meterhouse.llm.balls`) are known to match, so the ball id is also used as a tag.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.frames import union_all
from meterhouse.llm import tasks
from meterhouse.llm.shingles import intersection_sizes, intersection_and_union_sizes
from meterhouse.llm.skew import join_lookup_table
from meterhouse.session import Store

_MEMBER_COLUMNS = ["region", "set_id", "n_shingles", "marks"]
_CELL_SCHEMA = "region long, set_id long, n_shingles long, marks array<long>, pivot long, is_guest boolean"
# A split must reduce the pair count to at most this fraction, which also guarantees termination.
_MAX_SPLIT_COST_RATIO = 0.75
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class RegionSettings:
    """Partition sizing options. These do not affect results.

    A region with more than ``leaf_sets`` sets is split using ``pivots`` pivots. Regions are processed
    in blocks of about ``block_sets`` sets or ``block_shingles`` shingles, two blocks at a time.
    """

    leaf_sets: int = 32
    pivots: int = 16
    block_sets: int = 512
    block_shingles: int = 500_000


def split_into_leaf_regions(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    settings: RegionSettings,
    store: Store,
) -> DataFrame:
    """Split regions while it reduces work, keeping all pairs that meet ``threshold`` co-located.

    ``members`` has ``region``, ``set_id``, ``n_shingles`` and ``marks``; ``sets`` has ``set_id``,
    ``doc_id``, ``copies`` and ``shingles``. Returns the members of the leaf regions, each with its
    region's ``size``, its own ``block`` and the number of ``blocks`` to compare it against.
    """
    leaves = []
    while True:
        regions = store(_compute_region_sizes(members, settings))
        members = join_lookup_table(members, regions, "region").withColumn(
            "block", _hash_to_block("blocks")
        )
        is_large = F.col("size") > settings.leaf_sets
        if not regions.filter(is_large).count():
            return union_all([*leaves, members])

        cells = store(
            _partition_by_pivot(
                members.filter(is_large), sets, threshold, settings.pivots
            )
        )
        pair_counts = cells.groupBy("region", "pivot").agg(
            F.pow(F.count("*"), 2).alias("pairs")
        )
        split_regions = store(
            pair_counts.groupBy("region")
            .agg(F.sum("pairs").alias("pairs"))
            .join(regions.filter(is_large), "region")
            .filter(F.col("pairs") <= _MAX_SPLIT_COST_RATIO * F.pow("size", 2))
            .select("region", F.lit(True).alias("is_split"))
        )
        if not split_regions.count():
            return union_all([*leaves, members])

        unsplit_members = join_lookup_table(
            members, split_regions, "region", "left"
        ).filter(F.isnull("is_split"))
        leaves.append(unsplit_members.drop("is_split"))
        cell_id = F.xxhash64("region", "pivot")
        marks = F.when(F.col("is_guest"), F.array_append("marks", cell_id)).otherwise(
            F.col("marks")
        )
        members = join_lookup_table(cells, split_regions, "region")
        members = members.withColumns({"region": cell_id, "marks": marks}).select(
            *_MEMBER_COLUMNS
        )


def assign_blocks_by_ball(
    leaves: DataFrame, balls: DataFrame, settings: RegionSettings, store: Store
) -> DataFrame:
    """Reassign blocks so that sets in a region's largest ball are never compared with each other.

    These sets go in the region's trailing blocks and are compared only with the leading blocks,
    which contain all other sets.
    """
    members = store(leaves.join(balls.select("set_id", "ball"), "set_id", "left"))
    ball_loads = store(
        members.groupBy("region", "ball").agg(_block_count(settings).alias("load"))
    )
    largest_ball = F.max(F.when(F.isnotnull("ball"), F.struct("load", "ball")))["ball"]
    is_inner = F.coalesce(F.col("ball") == F.col("largest"), F.lit(False))
    block_counts = store(
        ball_loads.join(
            ball_loads.groupBy("region").agg(largest_ball.alias("largest")), "region"
        )
        .groupBy("region", "largest")
        .agg(
            F.ceil(F.sum(F.when(is_inner, F.col("load")).otherwise(0))).alias("inner"),
            F.ceil(F.sum(F.when(is_inner, 0).otherwise(F.col("load")))).alias("outer"),
        )
    )
    n_inner, n_outer = F.col("inner"), F.col("outer")
    updated_columns = {
        "marks": F.array_compact(F.array_append("marks", F.col("ball"))),
        "block": F.when(is_inner, n_outer + _hash_to_block("inner")).otherwise(
            _hash_to_block("outer")
        ),
        "blocks": F.when(is_inner, n_outer).otherwise(n_outer + n_inner),
    }
    reassigned = join_lookup_table(members, block_counts, "region").withColumns(
        updated_columns
    )
    return reassigned.filter(F.col("blocks") > 0).select(*leaves.columns)


def join_leaves(leaves: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs in the same region with disjoint ``marks`` and similarity of at least ``threshold``.

    Individual pairs are not emitted. For each set, a task reports the number of linked documents
    (``links``) and the smallest document id in its local connected component (``root``).
    """
    tiles = (
        leaves.join(sets, "set_id")
        .withColumn("other", F.explode(_all_block_ids()))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    return tasks.map_groups(
        tiles,
        ["region", "low", "high"],
        partial(_join_tile, threshold=threshold),
        "set_id long, doc_id long, root long, links long",
    )


def _compute_region_sizes(members: DataFrame, settings: RegionSettings) -> DataFrame:
    """Return the ``size`` and number of ``blocks`` of each region with at least two members."""
    size = F.count("*").alias("size")
    n_blocks = F.ceil(_block_count(settings)).alias("blocks")
    return members.groupBy("region").agg(size, n_blocks).filter(F.col("size") > 1)


def _block_count(settings: RegionSettings) -> Column:
    """Return an aggregate expression for the fractional number of blocks a group needs."""
    blocks_by_shingles = F.sum("n_shingles") / settings.block_shingles
    return F.greatest(F.count("*") / settings.block_sets, blocks_by_shingles)


def _hash_to_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), block_count_col)


def _all_block_ids() -> Column:
    return F.sequence(F.lit(0), F.col("blocks") - 1)


def _partition_by_pivot(
    members: DataFrame, sets: DataFrame, threshold: Fraction, n_pivots: int
) -> DataFrame:
    # Spark applies the row limit before the shuffle, so a huge region is not sent to a single task.
    sample_window = Window.partitionBy("region").orderBy(
        F.xxhash64("region", "set_id"), "set_id"
    )
    pivots = members.withColumn("lot", F.row_number().over(sample_window)).filter(
        F.col("lot") <= n_pivots
    )
    pivots = pivots.select(*_MEMBER_COLUMNS, F.explode(_all_block_ids()).alias("block"))
    member_rows = members.select(*_MEMBER_COLUMNS, "block")
    combined = pivots.withColumn("is_pivot", F.lit(True)).union(
        member_rows.select("*", F.lit(False))
    )
    return tasks.map_groups(
        combined.join(sets.select("set_id", "shingles"), "set_id"),
        ["region", "block"],
        partial(_assign_cells, radius=float(1 - threshold)),
        _CELL_SCHEMA,
    )


def _assign_cells(block: pa.RecordBatch, radius: float) -> tasks.Columns:
    pivots = block.filter(block["is_pivot"]).sort_by("set_id")
    members = block.filter(pc.invert(block["is_pivot"]))
    intersections, unions = intersection_and_union_sizes(
        pivots["shingles"], pivots["shingles"]
    )
    # Drop pivots within 2 * radius of an earlier pivot, since their windows would fully overlap.
    pivots = pivots.filter(
        ~np.tril(1 - intersections / unions <= 2 * radius, -1).any(axis=1)
    )

    intersections, unions = intersection_and_union_sizes(
        members["shingles"], pivots["shingles"]
    )
    distances = 1 - intersections / unions
    nearest_pivot = distances.argmin(axis=1)
    in_window = (
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * radius + _FLOAT_TOLERANCE
    )
    # Each set of a matching pair is in the other's window, so replicating one way is sufficient.
    rows, cells = np.nonzero(
        in_window & (np.arange(len(pivots)) <= nearest_pivot[:, None])
    )
    replicas = members.select(_MEMBER_COLUMNS).take(rows)
    return [
        *replicas.columns,
        pivots["set_id"].take(cells),
        cells != nearest_pivot[rows],
    ]


def _join_tile(tile: pa.RecordBatch, threshold: Fraction) -> tasks.Columns:
    tile = tile.sort_by("doc_id")
    block_ids = tile["block"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    intersections, unions = intersection_and_union_sizes(
        tile["shingles"].take(left), tile["shingles"].take(right)
    )
    is_match = intersections * threshold.denominator >= unions * threshold.numerator
    is_match &= (
        intersection_sizes(tile["marks"].take(left), tile["marks"].take(right)) == 0
    )
    rows, columns = np.nonzero(
        np.triu(is_match, 1) if tile["low"][0] == tile["high"][0] else is_match
    )
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])

    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    link_counts = np.bincount(src, copy_counts[dst], len(tile)).astype(np.int64)
    matched = np.flatnonzero(link_counts)
    doc_ids = tile["doc_id"]
    return [
        tile["set_id"].take(matched),
        doc_ids.take(matched),
        doc_ids.take(roots[matched]),
        link_counts[matched],
    ]
