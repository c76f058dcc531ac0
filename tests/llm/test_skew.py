"""Tests for salted joins on skewed keys, using a plain join as the reference."""

import pytest
from pyspark.sql import functions as F

from meterhouse.functions.frames import create_local_dataframe
from meterhouse.llm import skew
from meterhouse.llm.skew import SkewedRows, join_lookup_table
from tests.llm.corpus import collect_multiset


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with rows split evenly between key 0, null keys and unique keys."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(num_rows).withColumn("key", key)


@pytest.mark.usefixtures("narrow_lanes")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("count", [0, 6, 900])
def test_salted_join_matches_plain_join(spark, count, how):
    lookup_rows = [(0, "hot"), (0, "again"), (4, "rare"), (5, "absent"), (None, "null")]
    skewed_df = make_skewed_df(spark, count)
    lookup_df = create_local_dataframe(spark, lookup_rows, "key int, name string")
    actual_df = join_lookup_table(skewed_df, lookup_df, "key", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_salting_limits_bucket_size_for_hot_and_null_keys(spark):
    salted_df = SkewedRows(make_skewed_df(spark, 18 * skew.LANE_ROWS), "key").dealt()
    bucket_counts = (
        salted_df.groupBy((F.col("key") > 0).alias("rare"), "lane").count().collect()
    )
    assert {row.lane for row in bucket_counts if row.rare} == {0}
    assert (
        max(row["count"] for row in bucket_counts if not row.rare)
        < 1.3 * skew.LANE_ROWS
    )
