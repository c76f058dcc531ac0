"""Streaming jobs, each of which runs until all available files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics.star import InputStarSchema
from meterhouse.models.fare import FareModelStore
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import Lake
from meterhouse.streaming import quotes, trips


def stream_trip_landing(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest each trip exactly once. The second run processes only newly arrived files."""
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    trips.land_trips(inputs, lake).finish()
    return trips.land_trips(inputs, lake).finish()


def stream_clean_trips(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean incoming trips and quarantine invalid records."""
    return trips.clean_trips(Inputs(spark, input_dir), Lake(spark, lake_dir)).finish()


def stream_revenue_daily(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update daily revenue, correcting published days for late-arriving trips."""
    return trips.revenue_daily(Inputs(spark, input_dir), Lake(spark, lake_dir)).finish()


def stream_zone_hourly_demand(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update hourly pickups and revenue per zone for a live density map."""
    return trips.zone_hourly_demand(
        Inputs(spark, input_dir), Lake(spark, lake_dir)
    ).finish()


def stream_quality_monitor(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Track rejected trips by file and validation rule to help detect bad deliveries."""
    return trips.quality_monitor(
        Inputs(spark, input_dir), Lake(spark, lake_dir)
    ).finish()


def stream_price_quotes(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Price what-if requests with the saved fare model, training it first if needed."""
    star = InputStarSchema(spark, input_dir)
    lake = Lake(spark, lake_dir)
    FareModelStore(lake).load_or_train(star)
    return quotes.start_price_quote_stream(star.inputs, lake, star).finish()


def stream_delivery_drift(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Measure data drift between each incoming file and the same fleet's previous file."""
    return trips.start_delivery_drift_stream(
        Inputs(spark, input_dir), Lake(spark, lake_dir)
    ).finish()
