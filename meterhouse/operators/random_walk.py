"""PageRank of taxi zones: the stationary distribution of a random walk over observed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.frames import explode_variants
from meterhouse.session import materialize

DAMPING = 0.85
TOLERANCE = 1e-10

_ITERATIONS_PER_CHECKPOINT = 8
# Teleports go through this virtual node, so they need two edges per zone instead of one per pair.
_TELEPORT_NODE_ID = -(2**63)


def zone_flow_rank(
    routes: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each zone's ``pickups``, ``dropoffs`` and PageRank ``score``.

    ``routes`` holds ``trips`` by pickup and dropoff zone, and is read more than once. With
    probability ``damping`` the walk follows an outgoing trip; otherwise, or if the zone has none,
    it teleports to a random zone. Each iteration is a join and a sum. Iteration stops when no
    score's relative change since the last checkpoint exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    trips = F.col("trips")
    endpoints = [
        {"location_id": F.col("pulocationid"), "pickups": trips, "dropoffs": 0},
        {"location_id": F.col("dolocationid"), "pickups": 0, "dropoffs": trips},
    ]
    zones = materialize(
        routes.select(explode_variants(endpoints))
        .groupBy("location_id")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    zone_count = zones.count()
    if not zone_count:
        return zones.withColumn("score", F.lit(0.0))
    transitions = materialize(
        _build_transitions(routes, zones, damping, zone_count)
    ).persist()
    try:
        ranks = _iterate_until_converged(
            zones.select("location_id", F.lit(1.0).alias("share")),
            transitions,
            tolerance,
        )
    finally:
        transitions.unpersist()
    ranks = zones.join(ranks, "location_id")
    total_rank = ranks.select(F.sum("share")).scalar()
    return ranks.select(*zones.columns, (F.col("share") / total_rank).alias("score"))


def _build_transitions(
    routes: DataFrame, zones: DataFrame, damping: float, zone_count: int
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``location_id`` to ``target``."""
    zone = F.col("location_id")
    teleport_node = F.lit(_TELEPORT_NODE_ID)
    trip_edges = (
        routes.groupBy(F.col("pulocationid").alias("location_id"), "dolocationid")
        .agg(F.sum("trips").alias("trips"))
        .join(zones, "location_id")
        .select(zone, "dolocationid", damping * F.col("trips") / F.col("pickups"))
    )
    teleport_probability = F.when(F.col("pickups") > 0, 1 - damping).otherwise(1.0)
    teleport_edges = [
        {"location_id": zone, "target": teleport_node, "chance": teleport_probability},
        {"location_id": teleport_node, "target": zone, "chance": 0.5 / zone_count},
        # A self-loop with total probability 0.5 prevents oscillation without changing the scores.
        {
            "location_id": teleport_node,
            "target": teleport_node,
            "chance": 0.5 / zone_count,
        },
    ]
    return zones.select(explode_variants(teleport_edges)).union(trip_edges)


def _iterate_until_converged(
    ranks: DataFrame, transitions: DataFrame, tolerance: float
) -> DataFrame:
    while True:
        previous_ranks = ranks.withColumnRenamed("share", "before")
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            ranks = (
                transitions.join(ranks, "location_id")
                .groupBy(F.col("target").alias("location_id"))
                .agg(F.sum(F.col("share") * F.col("chance")).alias("share"))
            )
        ranks = materialize(ranks)
        max_relative_change = F.max(F.abs(F.col("before") / F.col("share") - 1))
        if (
            ranks.join(previous_ranks, "location_id")
            .agg(max_relative_change)
            .first()[0]
            <= tolerance
        ):
            return ranks
