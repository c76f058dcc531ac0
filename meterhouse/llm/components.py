"""Distributed connected components for graphs that are too large for one machine.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which converges in few iterations even on long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.frames import explode_variants
from meterhouse.llm.skew import join_lookup_table
from meterhouse.session import Store


def connected_components(pairs: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Root nodes get no row of their own.
    """
    edges = pairs.select(
        F.greatest(*pairs).alias("node"), F.least(*pairs).alias("root")
    )
    edges = store(_drop_self_loops(edges))
    while not _is_star_forest(edges):
        edges = store(_small_star_step(store(_large_star_step(edges, store)), store))
    return edges


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has no other edge."""
    endpoints = edges.select(
        explode_variants(
            [
                {"end": F.col("node"), "points": True},
                {"end": F.col("root"), "points": False},
            ]
        )
    )
    is_unconverged = F.max("points") & (F.count("*") > 1)
    return (
        not endpoints.groupBy("end")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .count()
    )


def _find_min_neighbours(edges: DataFrame, store: Store) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star_step(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges, store).withColumnRenamed(
        "node", "root"
    )
    joined = join_lookup_table(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star_step(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup_table(edges, _find_min_neighbours(edges, store), "node")
    endpoints = F.explode(F.array("node", "root"))
    return _drop_self_loops(joined.select(endpoints, "lowest").toDF("node", "root"))
