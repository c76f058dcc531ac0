"""The five analytical marts. Sums and means are computed exactly, then rounded half up to cents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.analytics.star import Star
from meterhouse.functions import calendar
from meterhouse.functions.exact import (
    exact_sum,
    round_decimals_to_double,
    cast_decimals_to_double,
)
from meterhouse.functions.frames import (
    explode_variants,
    create_local_dataframe,
    union_all,
)
from meterhouse.operators.dimensions import DAY_TYPES, day_type, with_calendar
from meterhouse.operators.totals import metric, metrics

DAILY_COLUMNS = (
    "trip_date",
    "year",
    "month",
    "day_name",
    "is_weekend",
    "is_holiday",
    "total_trips",
    "total_revenue",
    "avg_revenue_per_trip",
    "total_fare",
    "total_tip",
    "avg_tip",
    "yellow_trips",
    "yellow_revenue",
    "green_trips",
    "green_revenue",
)

_VOLUME_COLUMNS = ("total_trips", "total_revenue", "avg_revenue_per_trip")
_TRIP_AVERAGE_COLUMNS = ("avg_distance_miles", "avg_duration_min")
_FLEET_TRIP_COLUMNS = ("yellow_trips", "green_trips")
_FLEET_REVENUE_COLUMNS = ("yellow_revenue", "green_revenue")


def aggregate_daily_totals(totals_df: DataFrame) -> DataFrame:
    """Aggregate totals by trip date into the daily mart's additive measures, without rounding."""
    metric_names = ("total_trips", "total_revenue", "total_fare", "total_tip")
    return totals_df.groupBy("trip_date").agg(
        *metrics(*metric_names, *_FLEET_TRIP_COLUMNS, *_FLEET_REVENUE_COLUMNS)
    )


def present_days(sums: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add averages and calendar attributes to :func:`aggregate_daily_totals` output, then round."""
    avg_exprs = {
        "avg_revenue_per_trip": F.col("total_revenue") / F.col("total_trips"),
        "avg_tip": F.col("total_tip") / F.col("total_trips"),
    }
    extra_columns = [name for name in sums.columns if name not in DAILY_COLUMNS]
    return round_decimals_to_double(
        with_calendar(sums.withColumns(avg_exprs), holidays)
    ).select(*DAILY_COLUMNS, *extra_columns)


def agg_revenue_daily(star: Star) -> DataFrame:
    """Aggregate daily trips, revenue, fares and tips, plus trips and revenue per taxi type."""
    return present_days(
        aggregate_daily_totals(star.totals("trip_date")), star.holidays()
    ).orderBy("trip_date")


def agg_revenue_by_zone(star: Star) -> DataFrame:
    """Aggregate volume, revenue and trip averages by pickup zone, for zones in the lookup only."""
    metric_names = (
        *_VOLUME_COLUMNS,
        "total_fare",
        "total_tip",
        *_TRIP_AVERAGE_COLUMNS,
        *_FLEET_TRIP_COLUMNS,
        *_FLEET_REVENUE_COLUMNS,
    )
    zone_metrics_df = (
        star.zone_totals().groupBy("location_id").agg(*metrics(*metric_names))
    )
    enriched_df = star.zones().join(zone_metrics_df, "location_id")
    return round_decimals_to_double(enriched_df).orderBy(
        F.desc("total_revenue"), "location_id"
    )


def agg_heatmap_hour_day(star: Star) -> DataFrame:
    """Aggregate volume, revenue and trip averages for each hour of the week that has trips."""
    weekday = F.col("day_of_week")
    hourly_df = (
        star.totals("day_of_week", "pickup_hour")
        .groupBy("day_of_week", "pickup_hour")
        .agg(
            calendar.day_name(weekday).alias("day_name"),
            calendar.is_weekend(weekday).alias("is_weekend"),
            *metrics(*_VOLUME_COLUMNS, *_TRIP_AVERAGE_COLUMNS, *_FLEET_TRIP_COLUMNS),
        )
    )
    return round_decimals_to_double(hourly_df).orderBy("day_of_week", "pickup_hour")


def build_daily_weather_trips(star: Star) -> DataFrame:
    """Return the rows of :func:`agg_weather_vs_trips` without sorting them."""
    weather_df = star.weather().select(
        "date",
        "weather_category",
        "is_rainy",
        "is_snowy",
        "temp_mean_c",
        "precipitation",
        "weathercode",
    )
    daily_df = (
        star.totals("trip_date")
        .groupBy(F.col("trip_date").alias("date"))
        .agg(
            *metrics(
                *_VOLUME_COLUMNS,
                *_TRIP_AVERAGE_COLUMNS,
                "avg_passengers",
                "avg_tip",
                *_FLEET_TRIP_COLUMNS,
            )
        )
    )
    return round_decimals_to_double(weather_df.join(daily_df, "date", "left")).fillna(
        0, ["total_trips", *_FLEET_TRIP_COLUMNS]
    )


def agg_weather_vs_trips(star: Star) -> DataFrame:
    """Left join daily weather to trip metrics. Days without weather data are dropped."""
    return build_daily_weather_trips(star).orderBy("date")


def agg_holiday_comparison(star: Star) -> DataFrame:
    """Aggregate trip metrics for holidays, weekends and weekdays, in that order."""
    day_count = F.count_distinct("trip_date")
    comparison_df = (
        with_calendar(star.totals("trip_date"), star.holidays())
        .groupBy(day_type())
        .agg(
            day_count.alias("total_days"),
            *metrics("total_trips"),
            F.round(metric("total_trips") / day_count).alias("avg_trips_per_day"),
            *metrics("total_revenue", "avg_revenue_per_trip"),
            (metric("total_revenue") / day_count).alias("avg_daily_revenue"),
            *metrics("avg_fare", "avg_tip", *_TRIP_AVERAGE_COLUMNS, "avg_passengers"),
            *metrics(*_FLEET_TRIP_COLUMNS, *_FLEET_REVENUE_COLUMNS),
        )
    )
    return round_decimals_to_double(comparison_df).orderBy(day_type_order())


def day_type_order() -> Column:
    return F.array_position(F.lit(list(DAY_TYPES)), F.col("day_type"))


MARTS = (
    agg_revenue_daily,
    agg_revenue_by_zone,
    agg_heatmap_hour_day,
    agg_weather_vs_trips,
    agg_holiday_comparison,
)


def revenue_rollup(star: Star) -> DataFrame:
    """Aggregate trips, revenue and tips by taxi type, month and borough, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 = taxi type, 2 = month, 1 = borough.
    """
    cube_df = (
        star.aggregate(
            F.col("pulocationid").alias("location_id"),
            F.month("trip_date").alias("month"),
            revenue=exact_sum("total_amount"),
            tip=exact_sum("tip_amount"),
        )
        .join(star.zones(), "location_id", "left")
        .cube("taxi_type", "month", "borough")
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            *metrics("total_trips", "total_revenue", "total_tip"),
        )
    )
    return cast_decimals_to_double(
        cube_df.select("rollup_level", *cube_df.drop("rollup_level").columns)
    )


def reconcile_marts(
    marts: Mapping[str, DataFrame], fact_totals_df: DataFrame
) -> DataFrame:
    """Reconcile each mart's trips and revenue with the fact table to detect rows lost in joins."""
    mart_measures_df = union_all(
        mart_df.select(
            F.lit(name).alias("mart"),
            F.col("total_trips").alias("mart_trips"),
            F.col("total_revenue").cast("decimal(22, 2)").alias("mart_revenue"),
        )
        for name, mart_df in marts.items()
    )
    fact_measures_df = fact_totals_df.select(
        explode_variants({"mart": name} for name in marts),
        F.col("trips").alias("fact_trips"),
        F.col("revenue").alias("fact_revenue"),
    )
    mart_names_df = create_local_dataframe(
        fact_totals_df.sparkSession, zip(marts), "mart string"
    )
    combined_df = mart_names_df.unionByName(mart_measures_df, True).unionByName(
        fact_measures_df, True
    )
    sum_exprs = {
        name: F.zeroifnull(F.round(F.sum(name), 2)) for name in combined_df.columns[1:]
    }
    return round_decimals_to_double(
        combined_df.groupBy("mart").agg(
            sum_exprs["mart_trips"].alias("mart_trips"),
            sum_exprs["fact_trips"].alias("fact_trips"),
            (sum_exprs["fact_trips"] - sum_exprs["mart_trips"]).alias("missing_trips"),
            sum_exprs["mart_revenue"].alias("mart_revenue"),
            sum_exprs["fact_revenue"].alias("fact_revenue"),
            (sum_exprs["fact_revenue"] - sum_exprs["mart_revenue"]).alias(
                "missing_revenue"
            ),
        )
    )
