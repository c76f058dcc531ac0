"""Tests for percentiles, pooled standard deviation, centroids, PageRank and sketches against brute force."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse import Inputs
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.operators.geometry import zone_centroids
from meterhouse.operators.random_walk import zone_flow_rank
from meterhouse.operators.statistics import medians, moments, percentiles, pooled_std
from meterhouse.queries import insights
from tests.builders import square_ring, write_inputs
from tests.checks import collect_by_key, run_reference_sql


def test_weighted_percentiles_and_medians_match_brute_force(spark):
    rng = random.Random(3)
    choices = [1e-9, 5.0, 5.0001, 5.0002, 5.03, 7.5, 1e12]
    rows = [
        (key, rng.choice(choices), rng.randint(1, 3))
        for key in [None, *range(150)]
        for _ in range(rng.randint(1, 9))
    ]
    counts_df = create_local_dataframe(
        spark, [*rows, (0, None, 50)], "key int, value double, trips long"
    )
    values_by_key = defaultdict(list)
    for key, value, trip_count in rows:
        values_by_key[key] += [value] * trip_count

    expected = {key: statistics.median(group) for key, group in values_by_key.items()}
    assert dict(medians(counts_df, ["key"], "value").collect()) == expected
    actual = percentiles(counts_df, ["key"], "value", [0, 25, 99, 100]).collect()
    assert len(actual) == 4 * len(values_by_key)
    for row in actual:
        assert row.lower == np.percentile(
            values_by_key[row.key], row.percent, method="inverted_cdf"
        )


@pytest.mark.parametrize(
    "values", [[12.3], [12.3] * 7, [0.01, 12.34, 12.35, 412380.7, 9.0]]
)
def test_pooled_std_matches_sample_std_of_all_values(spark, values):
    df = create_local_dataframe(spark, enumerate(values), "position int, value double")
    measures = [measure.alias(name) for name, measure in moments("value").items()]
    moments_df = df.groupBy(F.col("position") % 3).agg(
        F.count("*").alias("trips"), *measures
    )
    expected = (
        pytest.approx(statistics.stdev(values), rel=1e-12) if len(values) > 1 else None
    )
    assert moments_df.agg(pooled_std()).first()[0] == expected


def test_centroids_handle_holes_and_islands_regardless_of_ring_order_and_winding(
    spark, tmp_path
):
    lon, lat, unit = -73.9, 40.7, 1e-5
    outer = square_ring(lon, lat, 4 * unit)
    hole = square_ring(lon, lat, 2 * unit)[::-1]
    island = square_ring(lon + 10 * unit, lat, 2 * unit)
    ring_variants = [
        [outer, hole, island],
        [island, hole, outer],
        [ring[::-1] for ring in (outer, hole, island)],
        [ring[2:-1] + ring[:2] for ring in (outer, hole, island)],
    ]
    shapes = [(shape_id, 1, rings) for shape_id, rings in enumerate(ring_variants)]
    inputs = Inputs(spark, write_inputs(tmp_path, zone_shapes=shapes))
    centroids = zone_centroids(inputs.zone_shapes()).select("lon", "lat").collect()
    expected = pytest.approx((lon + 4.5 * unit, lat + 2 * unit), abs=1e-12)
    assert list(map(tuple, centroids)) == [expected] * 4


def compute_stationary_distribution(routes, damping):
    """Compute the stationary distribution of the trip graph by power iteration."""
    zones = sorted({zone for route in routes for zone in route})
    out_neighbors = {
        zone: [dst for src, dst in routes if src == zone] or zones for zone in zones
    }
    scores = dict.fromkeys(zones, 1 / len(zones))
    for _ in range(200):
        next_scores = dict.fromkeys(zones, (1 - damping) / len(zones))
        for zone, targets in out_neighbors.items():
            for target in targets:
                next_scores[target] += damping * scores[zone] / len(targets)
        scores = next_scores
    return scores


def test_zone_flow_rank_converges_to_stationary_distribution(spark):
    routes = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 1), (4, 1), (5, 5)]
    trips = [(*route, 2) for route in routes]
    trips_df = create_local_dataframe(
        spark, trips, "pulocationid long, dolocationid long, trips long"
    )
    zones = collect_by_key(
        zone_flow_rank(trips_df, damping=0.85, tolerance=1e-7), "location_id"
    )
    assert {zone: row["score"] for zone, row in zones.items()} == pytest.approx(
        compute_stationary_distribution(routes, 0.85)
    )
    assert (zones[3]["pickups"], zones[3]["dropoffs"]) == (0, 2)


def test_zone_flow_rank_query_matches_reference_on_cleaned_trips(
    spark, awkward_dir, empty_dir
):
    trips = run_reference_sql("clean_trips", awkward_dir)
    expected = compute_stationary_distribution(
        [(row["pulocationid"], row["dolocationid"]) for row in trips], 0.85
    )
    scores_df = insights.zone_flow_rank(spark, awkward_dir).select(
        "location_id", "score"
    )
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-9)
    assert insights.zone_flow_rank(spark, empty_dir).collect() == []


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, city_dir, tmp_path
):
    trip_counts = defaultdict(int)
    routes = defaultdict(set)
    zone_hours = defaultdict(set)
    for row in run_reference_sql("clean_trips", city_dir):
        for period in (f"{row['trip_date']:%Y}", f"{row['trip_date']:%Y-%m}"):
            key = (row["taxi_type"], period)
            trip_counts[key] += 1
            routes[key].add((row["pulocationid"], row["dolocationid"]))
            zone_hours[key].add(
                (row["pulocationid"], row["trip_date"], row["pickup_hour"])
            )
    estimates_df = insights.approx_distinct_routes(spark, city_dir)
    assert {row[:2]: row[2:] for row in estimates_df.collect()} == {
        key: (
            count,
            *(
                pytest.approx(len(s[key]), rel=0.05, abs=2)
                for s in (routes, zone_hours)
            ),
        )
        for key, count in trip_counts.items()
    }

    for name in ("yellow_trips.parquet", "green_trips.parquet"):
        trips_df = spark.read.parquet(f"{city_dir}/{name}")
        trips_df.union(trips_df).repartition(5).write.parquet(str(tmp_path / name))
    estimates_with_duplicates_df = insights.approx_distinct_routes(spark, str(tmp_path))
    assert sorted(estimates_with_duplicates_df.drop("trips").collect()) == sorted(
        estimates_df.drop("trips").collect()
    )
