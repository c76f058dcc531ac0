"""Predict daily revenue from calendar and weather features."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.analytics.star import Star
from meterhouse.config import DEFAULT_SEED
from meterhouse.functions.numeric import uniform_hash
from meterhouse.models.features import DAILY_FEATURES, daily_revenue_features
from meterhouse.models.training import (
    ModelComparison,
    RegressionProblem,
    compare,
    forest,
)
from meterhouse.session import materialize


def daily_revenue_problem() -> RegressionProblem:
    """Define the problem and its three candidate models. Spark's maximum tree depth is 30."""
    candidates = {
        "forest": forest(trees=200, depth=30),
        "boosting": GBTRegressor(maxIter=200, stepSize=0.05, maxDepth=4),
        "subsampled_boosting": GBTRegressor(
            maxIter=300,
            stepSize=0.05,
            maxDepth=4,
            subsamplingRate=0.8,
            featureSubsetStrategy="0.8",
        ),
    }
    return RegressionProblem(
        "daily_revenue", "total_revenue", DAILY_FEATURES, candidates
    )


def split_days(days: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``split`` column: 'test' for a random 20% of days (rounded up), otherwise 'train'.

    With only a few hundred rows, the ratio should be exact and an unpartitioned window is cheap.
    """
    quintile = F.ntile(5).over(
        Window.orderBy(uniform_hash(seed, "trip_date"), "trip_date")
    )
    return days.withColumn("split", F.when(quintile == 1, "test").otherwise("train"))


def compare_daily_revenue_models(
    star: Star, seed: int = DEFAULT_SEED
) -> ModelComparison:
    """Train and evaluate the candidate models on an 80/20 train/test split of the days."""
    days = split_days(daily_revenue_features(star), seed)
    return compare(daily_revenue_problem(), materialize(days), seed)
