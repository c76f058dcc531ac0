"""Exact percentiles and summary statistics from pre-aggregated groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.frames import join_null_safe

_BUCKETS_PER_LOG_UNIT = 256


def percentiles(
    counts: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of a positive ``value_col`` per ``keys``, weighted by ``trips``.

    Returns the group's ``size`` and, for each ``percent``, the ``lower`` and ``upper`` value at
    that rank. They differ only if the percentile falls exactly between two trips.

    Spark's built-in percentile collects all distinct values of a group in one task. Here values are
    first counted in a small number of narrow logarithmic buckets, and only the buckets that contain
    a percentile are sorted. ``counts`` is read twice.
    """
    bucket = F.floor(F.log1p(value_col) * _BUCKETS_PER_LOG_UNIT)
    bucketed_values = counts.filter(F.isnotnull(value_col)).select(
        *keys, value_col, "trips", bucket.alias("band")
    )
    contains_percentile = F.expr(
        "percent * size BETWEEN 100 * (reached - trips) AND 100 * reached"
    )
    group_window = Window.partitionBy(*keys)
    percentile_buckets = (
        bucketed_values.groupBy(*keys, "band")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("size", F.sum("trips").over(group_window))
        .withColumn("reached", F.sum("trips").over(group_window.orderBy("band")))
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(contains_percentile)
        .select(*keys, "band", "percent", "size", F.expr("reached - trips AS below"))
    )
    bucket_window = Window.partitionBy(*keys, "band", "percent").orderBy(value_col)
    return (
        join_null_safe(bucketed_values, percentile_buckets, [*keys, "band"], "inner")
        .withColumn("reached", F.col("below") + F.sum("trips").over(bucket_window))
        .withColumn("trips", F.sum("trips").over(bucket_window.rangeBetween(0, 0)))
        .filter(contains_percentile)
        .groupBy(*keys, "size", "percent")
        .agg(F.min(value_col).alias("lower"), F.max(value_col).alias("upper"))
    )


def medians(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``median`` via :func:`percentiles`, averaging the middle two for an even count."""
    median_bounds = percentiles(counts, keys, value_col, [50])
    return median_bounds.select(
        *keys, ((F.col("lower") + F.col("upper")) / 2).alias("median")
    )


def moments(value_col: str) -> dict[str, Column]:
    """Return the per-group aggregates that :func:`pooled_mean` and :func:`pooled_std` need."""
    return {"mean": F.avg(value_col), "variance": F.var_pop(value_col)}


def pooled_mean() -> Column:
    """Return the trip-weighted mean across groups with ``trips`` and :func:`moments` columns."""
    return F.sum(F.col("trips") * F.col("mean")) / F.sum("trips")


def pooled_std() -> Column:
    """Return the sample standard deviation around :func:`pooled_mean`; null for a single trip.

    The groups are collected into one array, so their cardinality must be low, like fleets or zones.
    """
    group_sums_of_squares = F.zip_with(
        F.collect_list(F.struct("trips", "mean", "variance")),
        F.array_repeat(pooled_mean(), F.count("*").cast("int")),
        lambda group, grand_mean: group["trips"]
        * (group["variance"] + (group["mean"] - grand_mean) ** 2),
    )
    total_sum_of_squares = F.aggregate(
        group_sums_of_squares, F.lit(0.0), lambda acc, x: acc + x
    )
    return F.sqrt(F.try_divide(total_sum_of_squares, F.sum("trips") - 1))


def describe(df: DataFrame, value_col: str, count_name: str, suffix: str) -> DataFrame:
    """Summarise ``value_col`` in one row: count, ``mean_``, ``std_``, ``min_``, ``max_<suffix>``."""
    agg_functions = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    return df.agg(
        F.count(value_col).alias(count_name),
        *(
            function(value_col).alias(f"{name}_{suffix}")
            for name, function in agg_functions.items()
        ),
    )
