"""Fare, trip duration and tipping statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.analytics.star import Star
from meterhouse.functions.exact import exact_sum, cast_decimals_to_double
from meterhouse.functions.frames import join_null_safe
from meterhouse.operators.statistics import medians, moments, pooled_mean, pooled_std
from meterhouse.operators.totals import metric, metrics


def trip_summary(star: Star) -> DataFrame:
    """Return the trip count, date range and min/median/max fare and duration per taxi type."""
    return summarise_trips(star.aggregate)


def summarise_trips(aggregate_fn: Callable[..., DataFrame]) -> DataFrame:
    """Compute :func:`trip_summary` using any callable compatible with ``Star.aggregate``."""
    aggregated_df = aggregate_fn(
        F.col("fare_amount").alias("fare"),
        F.col("duration_minutes").alias("duration"),
        first_date=F.min("trip_date"),
        last_date=F.max("trip_date"),
        saved=True,
    )
    measures = ["fare", "duration"]
    unpivoted_df = aggregated_df.unpivot(
        ["taxi_type", "trips"], measures, "measure", "value"
    )
    medians_df = (
        medians(unpivoted_df, ["taxi_type", "measure"], "value")
        .groupBy("taxi_type")
        .pivot("measure", measures)
        .max("median")
        .withColumnsRenamed({name: f"median_{name}" for name in measures})
    )
    ranges_df = aggregated_df.groupBy("taxi_type").agg(
        F.sum("trips").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(F.min(name).alias(f"min_{name}") for name in measures),
        *(F.max(name).alias(f"max_{name}") for name in measures),
    )
    stat_columns = [
        f"{stat}_{name}" for name in measures for stat in ("min", "median", "max")
    ]
    return ranges_df.join(medians_df, "taxi_type").select(
        "taxi_type", "row_count", "first_date", "last_date", *stat_columns
    )


def fare_statistics(star: Star) -> DataFrame:
    """Return one row with the mean, standard deviation and range of ``total_amount``."""
    aggregated_df = star.aggregate(
        **moments("total_amount"),
        lowest=F.min("total_amount"),
        highest=F.max("total_amount"),
    )
    return aggregated_df.agg(
        metric("total_trips").alias("trips"),
        pooled_mean().alias("mean_fare"),
        pooled_std().alias("std_fare"),
        F.min("lowest").alias("min_fare"),
        F.max("highest").alias("max_fare"),
    )


def tipping_by_payment_type(star: Star) -> DataFrame:
    """Aggregate tip frequency and amounts by taxi type and payment type."""
    group_keys = ["taxi_type", "payment_type"]
    aggregated_df = star.aggregate(
        "payment_type",
        F.nullifzero("tip_amount").alias("tip_given"),
        fare=exact_sum("fare_amount"),
        tip=exact_sum("tip_amount"),
        saved=True,
    )
    totals_df = aggregated_df.groupBy(*group_keys).agg(
        *metrics("total_trips"),
        F.sum(F.nvl2("tip_given", "trips", F.lit(0))).alias("tipped_trips"),
        *metrics("total_tip"),
        (metric("total_tip").cast("double") / metric("total_fare")).alias("tip_rate"),
    )
    medians_df = medians(aggregated_df, group_keys, "tip_given").withColumnRenamed(
        "median", "median_tip"
    )
    return cast_decimals_to_double(
        join_null_safe(totals_df, medians_df, group_keys, "left")
    )
