"""Tests that samples and splits are uniform, deterministic and robust to duplicate rows."""

import math
from collections import Counter
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from meterhouse.operators import sampling
from meterhouse.queries import features
from tests.checks import assert_same_rows, run_reference_sql, collect_records

POPULATION_SIZE = 60_000

POPULATIONS = {
    "distinct rows": "id",
    "a third are copies of one row": "if(id % 3 = 0, 0, id)",
    "every row has a thousand copies": "id div 1000",
}


@pytest.fixture(params=POPULATIONS)
def rows(spark, request):
    values_df = spark.range(POPULATION_SIZE).selectExpr(
        f"{POPULATIONS[request.param]} AS value"
    )
    return values_df.withColumn("kind", F.col("value") % 4)


def test_split_preserves_rows_and_test_fraction_per_stratum(rows):
    split_rows = sampling.train_test_split(rows).collect()
    assert Counter(row[:2] for row in split_rows) == Counter(map(tuple, rows.collect()))
    test_counts = Counter(row.kind for row in split_rows if row.split == "test")
    for kind, size in Counter(row.kind for row in split_rows).items():
        assert abs(test_counts[kind] - size / 5) <= 2 * math.sqrt(size)


def test_sample_has_exact_size_and_preserves_population_proportions(rows):
    population = Counter(rows.collect())
    sample = Counter(sampling.sample_rows(rows, size=10_000).collect())
    assert sample.total() == 10_000
    assert sample <= population
    for kind in range(4):
        proportions = [
            sum(count for row, count in counts.items() if row.kind == kind)
            / counts.total()
            for counts in (sample, population)
        ]
        assert proportions[0] == pytest.approx(proportions[1], abs=0.016)


@pytest.mark.parametrize(
    ("draw", "amount"), [(sampling.train_test_split, 0.3), (sampling.sample_rows, 500)]
)
def test_result_is_independent_of_row_order_and_partitioning(rows, draw, amount):
    input_dfs = (
        rows.coalesce(1),
        rows.repartition(17).sortWithinPartitions(F.desc("value")),
    )
    first, second = (Counter(draw(df, amount).collect()) for df in input_dfs)
    assert first == second


def test_different_seeds_produce_different_samples(spark):
    df = spark.range(1_000).withColumn("kind", F.lit(0))
    first, second = (sampling.sample_rows(df, 50, seed).collect() for seed in (1, 2))
    assert len(set(first) & set(second)) < 15


def test_skewed_duplicates_are_spread_across_partitions_with_distinct_keys(spark):
    duplicates_df = spark.range(1_000).select(F.lit("stuck meter").alias("value"))
    keyed_df = sampling.with_random_key(duplicates_df, 1, "test", copies_per_piece=30)
    assignments = keyed_df.select("lot", F.spark_partition_id().alias("task")).collect()
    single_chunk_keys = {
        row.lot for row in sampling.with_random_key(duplicates_df, 1, "test").collect()
    }
    assert sorted(row.lot for row in assignments) == sorted(single_chunk_keys)
    assert len(assignments) == 1_000
    assert len({row.task for row in assignments}) > 1


def test_fare_split_rows_match_fare_features(spark, city_dir):
    split_rows = collect_records(features.fare_train_test_split(spark, city_dir))
    split_counts = Counter(row.pop("split") for row in split_rows)
    assert_same_rows(split_rows, run_reference_sql("fare_features", city_dir))
    assert abs(split_counts["test"] - len(split_rows) / 5) <= 2 * math.sqrt(
        len(split_rows)
    )


def test_fare_sample_is_drawn_before_filtering_long_trips(spark, awkward_dir):
    sample_df = features.fare_sample(spark, awkward_dir, size=100)
    flag_counts = Counter(
        (row.duration_minutes <= 120, row.in_model_frame) for row in sample_df.collect()
    )
    assert (flag_counts.total(), set(flag_counts)) == (
        100,
        {(True, True), (False, False)},
    )
    statistics = features.sampled_fare_statistics(spark, awkward_dir, size=100).first()
    assert statistics.sample_rows == flag_counts[True, True]


def test_small_population_is_sampled_in_full(spark, awkward_dir):
    amounts = [
        row["total_amount"] for row in run_reference_sql("fare_features", awkward_dir)
    ]
    expected = (len(amounts), mean(amounts), stdev(amounts), min(amounts), max(amounts))
    actual = features.sampled_fare_statistics(spark, awkward_dir).first()
    assert tuple(actual) == pytest.approx(expected)


def test_full_size_sample_preserves_month_and_fleet_proportions(spark, large_city_dir):
    population_df = features.fare_sample(spark, large_city_dir, size=10**9)
    sample_df = features.fare_sample(spark, large_city_dir)
    population_size = population_df.count()
    assert sample_df.count() == 100_000 < population_size
    for stratum in (F.month("trip_date"), "taxi_type"):
        stratum_counts = population_df.groupBy(stratum).count().collect()
        expected = {key: count / population_size for key, count in stratum_counts}
        actual = {
            key: count / 100_000
            for key, count in sample_df.groupBy(stratum).count().collect()
        }
        assert actual == pytest.approx(expected, abs=0.005)


@pytest.mark.parametrize("spare", [6, -6])
def test_sample_selects_rows_with_lowest_random_keys(spark, monkeypatch, spare):
    monkeypatch.setattr(sampling, "_SPARE_DEVIATIONS", spare)
    value_expr = "nullif(id div (id div 2000 + 1), 7) * if(id % 10 = 0, 0, 1) AS value"
    df = spark.range(16_000).selectExpr(value_expr, "id div 2000 AS kind")
    expected_df = (
        sampling.with_random_key(df, 1, "sample").orderBy("lot").limit(500).drop("lot")
    )
    assert Counter(sampling.sample_rows(df, 500, 1).collect()) == Counter(
        expected_df.collect()
    )


def test_small_sample_materializes_few_rows(spark, monkeypatch):
    original_materialize = sampling.materialize_as_table
    row_counts = []

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(sampling, "materialize_as_table", materialize_and_count)
    assert sampling.sample_rows(spark.range(POPULATION_SIZE), 100).count() == 100
    assert sum(row_counts) < POPULATION_SIZE / 50
