"""Queries for model features, samples and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics.star import InputStarSchema
from meterhouse.config import DEFAULT_SEED, DEFAULT_SELECTION, Selection
from meterhouse.models import features, pricing
from meterhouse.operators.sampling import DEFAULT_SAMPLE_SIZE, DEFAULT_TEST_SHARE


def daily_revenue_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily revenue with calendar and weather features."""
    return features.daily_revenue_features(InputStarSchema(spark, input_dir))


def daily_revenue_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics for revenue in the daily model's input data."""
    return features.daily_revenue_statistics(InputStarSchema(spark, input_dir))


def fare_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the price paid for each trip with distance, duration, weather and day type features."""
    return features.fare_features(InputStarSchema(spark, input_dir))


def fare_sample(
    spark: SparkSession,
    input_dir: str,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of trips for quick fare modelling."""
    return features.sample_fare_trips(InputStarSchema(spark, input_dir), size, seed)


def sampled_fare_statistics(
    spark: SparkSession,
    input_dir: str,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate summary statistics for the price paid from a sample of trips."""
    return features.sampled_fare_statistics(
        InputStarSchema(spark, input_dir), size, seed
    )


def fare_train_test_split(
    spark: SparkSession,
    input_dir: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the fare model's features into reproducible training and test sets."""
    return features.split_fare_features(
        InputStarSchema(spark, input_dir), test_share=test_share, seed=seed
    )


def zone_profile(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the typical trip per pickup zone and taxi type, with coordinates for the price map."""
    return pricing.zone_profile(InputStarSchema(spark, input_dir), selection)


def price_request_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert what-if price requests with free-form labels into fare model features."""
    star = InputStarSchema(spark, input_dir)
    return pricing.build_request_features(
        star.inputs.price_requests(), pricing.typical_trips(star)
    )
