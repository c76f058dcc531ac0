"""Tests for the price quote stream. All trips and requests are synthetic."""

from pyspark.sql import functions as F

from meterhouse.analytics.star import InputStarSchema
from meterhouse.models import pricing
from meterhouse.models.fare import FareModelStore
from meterhouse.streaming.quotes import start_price_quote_stream
from meterhouse.streaming.sources import Pace
from tests.builders import trip, write_inputs, write_side_table


class PerMilePriceModel:
    def price(self, df):
        return df.withColumn("predicted_price", 3 * F.col("trip_distance"))


def test_trip_averages_are_computed_once_across_micro_batches(
    spark, tmp_path, lake, monkeypatch
):
    trips = [trip(trip_distance=1.0), trip(trip_distance=4.0)]
    input_dir = write_inputs(tmp_path / "in", yellow=trips, price_requests=None)
    for request_id in range(3):
        path = f"{input_dir}/price_requests.parquet/{request_id}.parquet"
        request = (request_id, "Yellow Cab", "Weekday", "Clear", 20, 1)
        write_side_table(path, "price_requests", [request])
    star = InputStarSchema(spark, input_dir)
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    averages_df = pricing.typical_trips(star)
    averages_df = averages_df.mapInArrow(count_rows, averages_df.schema)
    monkeypatch.setattr(pricing, "typical_trips", lambda *_: averages_df)
    monkeypatch.setattr(FareModelStore, "load", lambda _: PerMilePriceModel())
    quotes_df = start_price_quote_stream(
        star.inputs, lake, star, Pace(max_files_per_batch=1)
    ).finish()
    prices = sorted(quotes_df.select("request_id", "predicted_price").collect())
    assert prices == [(0, 7.5), (1, 7.5), (2, 7.5)]
    assert row_count.value == 1
