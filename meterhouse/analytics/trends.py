"""Demand trends and weather effects. All analyses operate at daily grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.analytics.marts import build_daily_weather_trips
from meterhouse.analytics.star import Star
from meterhouse.config import TAXI_TYPES
from meterhouse.functions.exact import cast_decimals_to_double
from meterhouse.functions.frames import explode_variants
from meterhouse.functions.numeric import is_finite
from meterhouse.operators.dimensions import day_type, with_calendar
from meterhouse.operators.totals import metric, metrics
from meterhouse.session import materialize

WEATHER_FACTORS = ("temp_mean_c", "precipitation")
DEMAND_MEASURES = ("total_trips", "total_revenue", "avg_duration_min")


def daily_revenue(star: Star) -> DataFrame:
    """Return daily ``total_revenue`` as a decimal, rounded as in the daily mart."""
    revenue = F.round(metric("total_revenue"), 2).alias("total_revenue")
    return star.totals("trip_date").groupBy("trip_date").agg(revenue)


def revenue_trend(star: Star) -> DataFrame:
    """Return daily revenue with a 7-day moving average, week-over-week ratio and running total.

    Window frames span calendar days, not rows, so a day without trips is treated as missing rather
    than zero. The windows need no partitioning because there is only one row per day.
    """
    date_window = Window.orderBy(F.unix_date("trip_date"))
    trailing_week_window = date_window.rangeBetween(-6, Window.currentRow)
    revenue = F.col("total_revenue").cast("double")
    previous_week_revenue = F.max(revenue).over(date_window.rangeBetween(-7, -7))
    return cast_decimals_to_double(
        daily_revenue(star).select(
            "*",
            F.count("*").over(trailing_week_window).cast("int").alias("days_in_week"),
            F.avg(revenue).over(trailing_week_window).alias("avg_revenue_7d"),
            F.try_divide(revenue, previous_week_revenue).alias("week_ratio"),
            F.sum("total_revenue").over(date_window).alias("revenue_to_date"),
        )
    )


def service_gaps(star: Star) -> DataFrame:
    """Find date ranges in which a fleet has no trips, suggesting an outage or a missing file.

    Each fleet is expected to have trips from the earliest to the latest trip date across all fleets.
    """
    active_days_df = materialize(
        star.aggregate("trip_date").select("taxi_type", "trip_date")
    )
    sentinel_rows = [
        {"taxi_type": taxi_type, "trip_date": boundary_date}
        for taxi_type in TAXI_TYPES
        for boundary_date in (
            F.date_sub(F.min("trip_date"), 1),
            F.date_add(F.max("trip_date"), 1),
        )
    ]
    previous_trip_date = F.lag("trip_date").over(
        Window.partitionBy("taxi_type").orderBy("trip_date")
    )
    return (
        active_days_df.union(active_days_df.select(explode_variants(sentinel_rows)))
        .select(
            "taxi_type",
            F.date_add(previous_trip_date, 1).alias("first_day"),
            F.date_sub("trip_date", 1).alias("last_day"),
        )
        .withColumn("days", F.date_diff("last_day", "first_day") + 1)
        .filter("days > 0")
    )


def weather_demand_effect(star: Star) -> DataFrame:
    """Compare demand in each weather category with clear days of the same day type."""
    day_count = F.count_distinct("trip_date")
    clear_day_baseline = F.max(
        F.when(F.col("weather_category") == "Clear", F.col("avg_daily_trips"))
    )
    return cast_decimals_to_double(
        with_calendar(star.totals("trip_date"), star.holidays())
        .join(star.weather_by_trip_date(), "trip_date")
        .groupBy(day_type(), "weather_category")
        .agg(
            day_count.alias("days"),
            (metric("total_trips") / day_count).alias("avg_daily_trips"),
            (metric("total_revenue") / day_count).alias("avg_daily_revenue"),
            *metrics("avg_duration_min"),
        )
        .withColumn(
            "trips_vs_clear",
            F.col("avg_daily_trips")
            / clear_day_baseline.over(Window.partitionBy("day_type")),
        )
    )


def weather_correlations(star: Star) -> DataFrame:
    """Compute Pearson correlations between weather and daily demand for days with trips."""
    correlation_variants = [
        _build_correlation_columns(factor, measure)
        for factor in WEATHER_FACTORS
        for measure in DEMAND_MEASURES
    ]
    return (
        build_daily_weather_trips(star)
        .filter("total_trips > 0")
        .select(explode_variants(correlation_variants))
    )


def _build_correlation_columns(factor: str, measure: str) -> dict[str, object]:
    both_finite = is_finite(factor) & is_finite(measure)
    x, y = (F.when(both_finite, F.col(name)) for name in (factor, measure))
    # ``corr`` fails on a constant column in ANSI mode.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return {
        "factor": factor,
        "measure": measure,
        "days": F.count(x),
        "correlation": F.when(both_vary, pearson),
    }
