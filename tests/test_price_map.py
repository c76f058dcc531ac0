"""Tests for the price map job. All zones and trips are synthetic."""

import time

from pyspark.sql import functions as F

from meterhouse.analytics.star import InputStarSchema
from meterhouse.models import pricing
from meterhouse.models.fare import FareModelStore
from meterhouse.plans.analysis import build_price_map


class PerMinutePriceModel:
    def price(self, df):
        return df.withColumn("predicted_price", 2 * F.col("duration_minutes"))


def test_zone_profile_is_computed_once_concurrently_with_training(
    spark, empty_dir, lake, monkeypatch
):
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    def train_until_profiled(*_):
        deadline = time.monotonic() + 60
        while row_count.value < 2:
            assert time.monotonic() < deadline
            time.sleep(0.05)
        return PerMinutePriceModel()

    zones_df = spark.range(1, 3).selectExpr(
        "id", "1D AS avg_distance", "id * 10D AS avg_duration"
    )
    monkeypatch.setattr(
        pricing,
        "zone_profile",
        lambda *_: zones_df.mapInArrow(count_rows, zones_df.schema),
    )
    monkeypatch.setattr(FareModelStore, "load_or_train", train_until_profiled)
    prices_df = build_price_map(
        InputStarSchema(spark, empty_dir),
        lake,
        day_types=["Weekday"],
        weathers=["Clear"],
    )
    actual = sorted(prices_df.select("id", "predicted_price", "mean_price").collect())
    assert actual == [(1, 20, 30), (2, 40, 30)]
    assert row_count.value == 2
