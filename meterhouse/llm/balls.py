"""Link near-duplicate sets using the triangle inequality instead of pairwise comparisons.

Pivot partitioning cannot split a dense cluster of near-duplicates. However, any two sets within
half the join's Jaccard distance threshold of a common centre are within that threshold of each
other. The centre of a dense region is the set of shingles found in a majority of its members. It
approximates their source text, whether or not that text is in the corpus. The sets within half the
distance threshold of the centre form the region's metric *ball*.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.skew import join_lookup_table
from meterhouse.session import Store


def find_balls(
    dense_regions_df: DataFrame, sets_df: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return ``set_id``, ``doc_id``, ``copies`` and ``ball`` for each set that lies in a ball.

    ``dense_regions_df`` has ``set_id``, ``region`` and the region's ``size``. Each set is compared
    only with the centre of its largest region, so balls do not overlap.
    """
    assignments_df = dense_regions_df.groupBy("set_id").agg(
        F.max(F.struct("size", "region")).alias("home")
    )
    members_df = sets_df.join(
        store(assignments_df.select("set_id", "home.*")), "set_id"
    )
    # A centre's size is bounded: it has fewer than twice the members' average shingle count.
    centres_df = store(
        members_df.select("region", "size", F.explode("shingles").alias("shingle"))
        .groupBy("region", "size", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("size"))
        .groupBy("region")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    intersection_size = F.size(F.array_intersect("shingles", "centre")).cast("long")
    union_size = F.size("shingles") + F.size("centre") - intersection_size
    radius_num, radius_denom = (1 - threshold).as_integer_ratio()
    return store(
        join_lookup_table(members_df, centres_df, "region")
        .filter(
            2 * radius_denom * (union_size - intersection_size)
            <= radius_num * union_size
        )
        .select(
            "set_id",
            "doc_id",
            "copies",
            F.xxhash64("region", F.lit("ball")).alias("ball"),
        )
    )


def summarise_ball_links(balls_df: DataFrame, store: Store) -> DataFrame:
    """Return the link count and root document for each set in a ball.

    ``links`` counts the documents in the ball's other sets; ``root`` is its lowest ``doc_id``.
    """
    totals_df = balls_df.groupBy("ball").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("all")
    )
    link_count = (F.col("all") - F.col("copies")).alias("links")
    return join_lookup_table(balls_df, store(totals_df), "ball").select(
        "set_id", "doc_id", "root", link_count
    )
