"""Zone-level analytics: pickup demand, origin-destination flows and peak hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.analytics.star import Star
from meterhouse.functions.exact import exact_sum, cast_decimals_to_double
from meterhouse.functions.frames import explode_variants
from meterhouse.functions.labels import period_label
from meterhouse.operators import random_walk
from meterhouse.operators.statistics import (
    moments,
    percentiles,
    pooled_mean,
    pooled_std,
)
from meterhouse.operators.totals import metric, metrics
from meterhouse.session import materialize

PERCENTILES = (50, 90, 99)
# HyperLogLog sketches with 2 ** 14 registers have a relative standard error of 0.8%.
HLL_PRECISION_BITS = 14


def top_demand_zones(star: Star, top: int = 5) -> DataFrame:
    """Return the top pickup zones by trip count, merging zones with the same name and borough."""
    sort_order = [
        F.desc("total_trips"),
        F.asc_nulls_last("zone_name"),
        F.asc_nulls_last("borough"),
    ]
    return (
        star.aggregate(
            F.col("pulocationid").alias("location_id"), **moments("total_amount")
        )
        .join(star.zones(), "location_id")
        .groupBy("zone_name", "borough")
        .agg(
            *metrics("total_trips"),
            pooled_mean().alias("avg_revenue_per_trip"),
            pooled_std().alias("std_revenue_per_trip"),
        )
        .orderBy(*sort_order)
        .limit(top)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("demand_rank"), "*"
        )
    )


def borough_flows(star: Star) -> DataFrame:
    """Aggregate trips and revenue by borough pair. Zones not in the lookup get a null borough."""
    sum_exprs = {
        "revenue": exact_sum("total_amount"),
        "distance": exact_sum("trip_distance"),
    }
    routes_df = star.aggregate("pulocationid", "dolocationid", saved=True, **sum_exprs)
    zones_df = star.zones()
    for join_key, borough_column in (
        ("pulocationid", "pickup_borough"),
        ("dolocationid", "dropoff_borough"),
    ):
        boroughs_df = zones_df.select("location_id", "borough").toDF(
            join_key, borough_column
        )
        routes_df = routes_df.join(boroughs_df, join_key, "left")
    borough_pickups = F.sum("total_trips").over(Window.partitionBy("pickup_borough"))
    return cast_decimals_to_double(
        routes_df.groupBy("pickup_borough", "dropoff_borough")
        .agg(
            *metrics("total_trips", "total_revenue"),
            metric("avg_distance_miles").alias("avg_distance"),
        )
        .withColumn("share_of_pickups", F.col("total_trips") / borough_pickups)
    )


def zone_peak_hours(star: Star, top: int = 3) -> DataFrame:
    """Return each pickup zone's peak hours of the week. Window partitions have at most 168 rows."""
    zone_window = Window.partitionBy("location_id")
    rank = F.row_number().over(
        zone_window.orderBy(F.desc("total_trips"), "day_of_week", "pickup_hour")
    )
    return (
        star.aggregate("pulocationid", "day_of_week", "pickup_hour", saved=True)
        .groupBy(
            F.col("pulocationid").alias("location_id"), "day_of_week", "pickup_hour"
        )
        .agg(*metrics("total_trips"))
        .select(
            "location_id",
            rank.alias("peak_rank"),
            "day_of_week",
            "pickup_hour",
            "total_trips",
            (F.col("total_trips") / F.sum("total_trips").over(zone_window)).alias(
                "share_of_zone"
            ),
        )
        .filter(F.col("peak_rank") <= top)
    )


def zone_flow_rank(star: Star) -> DataFrame:
    """Score zones using a random walk over the observed pickup-to-dropoff graph."""
    return random_walk.zone_flow_rank(
        star.aggregate("pulocationid", "dolocationid", saved=True)
    )


def zone_balance(star: Star) -> DataFrame:
    """Compute dropoffs minus pickups per fleet and zone, a proxy for taxis that leave empty."""
    trip_count = F.col("trips")
    endpoint_variants = [
        {"location_id": F.col("pulocationid"), "pickups": trip_count, "dropoffs": 0},
        {"location_id": F.col("dolocationid"), "pickups": 0, "dropoffs": trip_count},
    ]
    return (
        star.aggregate("pulocationid", "dolocationid", saved=True)
        .select("taxi_type", explode_variants(endpoint_variants))
        .groupBy("taxi_type", "location_id")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
        .withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))
        .withColumn(
            "imbalance", F.col("net_arrivals") / (F.col("dropoffs") + F.col("pickups"))
        )
    )


def zone_quantiles(star: Star) -> DataFrame:
    """Compute the :data:`PERCENTILES` of fare and duration per taxi type and pickup zone.

    Fares and durations have low cardinality, so counting each distinct value is several times
    faster than using quantile sketches and gives exact results.
    """
    group_keys = ["taxi_type", "location_id"]
    measures = ["fare", "duration"]
    trips_df = star.trips().select(
        "taxi_type", "pulocationid", "fare_amount", "duration_minutes"
    )
    value_counts_df = materialize(
        trips_df.toDF(*group_keys, *measures)
        .groupingSets(
            [[*group_keys, measure] for measure in measures], *group_keys, *measures
        )
        .agg(F.count("*").alias("trips"))
        .withColumns({"is_fare": F.isnotnull("fare"), "value": F.coalesce(*measures)})
    )

    def get_percentile(percent: int, is_fare: bool) -> Column:
        is_match = (F.col("percent") == percent) & (F.col("is_fare") == is_fare)
        return F.max(F.when(is_match, F.col("lower")))

    return (
        percentiles(value_counts_df, [*group_keys, "is_fare"], "value", PERCENTILES)
        .groupBy(*group_keys)
        .agg(
            F.max("size").alias("trips"),
            *(get_percentile(p, is_fare=True).alias(f"fare_p{p}") for p in PERCENTILES),
            *(
                get_percentile(p, is_fare=False).cast("int").alias(f"duration_p{p}")
                for p in PERCENTILES
            ),
        )
    )


def fleet_coverage(star: Star) -> DataFrame:
    """Estimate the distinct routes and zone-hours served by each fleet, per month and per year.

    Yearly estimates merge the monthly HyperLogLog sketches to avoid a second scan.
    """
    hash_keys = {
        "distinct_routes": F.xxhash64("pulocationid", "dolocationid"),
        "served_zone_hours": F.xxhash64("pulocationid", "trip_date", "pickup_hour"),
    }
    sketches = {
        name: F.hll_sketch_agg(key, HLL_PRECISION_BITS)
        for name, key in hash_keys.items()
    }
    periods = F.array(
        period_label("trip_year", "month"), F.col("trip_year").cast("string")
    )
    # An unmerged sketch's estimate depends on insertion order. Union each sketch with itself so
    # that the estimate depends only on the set of values.
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union(name, name)) for name in sketches
    }
    return (
        star.aggregate("trip_year", F.month("trip_date").alias("month"), **sketches)
        .withColumn("period", F.explode(periods))
        .groupBy("taxi_type", "period")
        .agg(
            F.sum("trips").alias("trips"),
            *(F.hll_union_agg(name).alias(name) for name in sketches),
        )
        .withColumns(estimates)
    )
