"""Datasets for the dashboard's overview, region and time pages.

Every report takes the dashboard's filter as a :class:`~meterhouse.config.Selection`. Reports with a
``selection`` column compute results for the full selection and for each of its taxi types in a
single scan, so the dashboard can switch between them without a new query.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.analytics.marts import aggregate_daily_totals
from meterhouse.analytics.star import Star
from meterhouse.config import DEFAULT_SELECTION, FLEETS, Selection
from meterhouse.functions.exact import round_decimals_to_double, cast_decimals_to_double
from meterhouse.functions.frames import explode_variants
from meterhouse.functions.labels import format_compact_count, lookup, period_label
from meterhouse.operators.dimensions import dim_taxi_type, flag_holidays
from meterhouse.operators.totals import metric, metrics

# Dashboard display labels (in Indonesian) for weekdays, starting on Monday, and for day types.
WEEKDAY_LABELS = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")
HOLIDAY_LABELS = {True: "Hari Libur Nasional", False: "Hari Kerja Biasa"}
# Column headers for the dashboard's fleet table.
FLEET_CAPTIONS = {
    "type_label": "Tipe",
    "description": "Deskripsi",
    "coverage_area": "Cakupan Wilayah",
}


def selection_filter(selection: Selection) -> Column:
    """Build the selection's filter predicate. Both columns are fact table partition columns."""
    year_filter = F.col("trip_year").isin(*selection.years)
    return year_filter & F.col("taxi_type").isin(*selection.taxi_types)


def kpi_overview(star: Star, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Compute the overview KPIs.

    Tips always include both taxi types, and revenue is 0 if any selected type has no trips.
    """
    daily_df = _get_rounded_daily_totals(star, selection).drop("trip_date")
    kpi_variants = [
        {
            "selection": subset.name,
            "total_trips": F.zeroifnull(_sum_fleet_columns(subset, "trips")),
            "total_revenue": F.zeroifnull(_sum_fleet_columns(subset, "revenue")).cast(
                "double"
            ),
            "total_tips": F.col("total_tip").cast("double"),
        }
        for subset in selection.breakdown
    ]
    revenue_per_trip = F.zeroifnull(F.try_divide("total_revenue", "total_trips"))
    return (
        daily_df.agg(*(F.sum(name).alias(name) for name in daily_df.columns))
        .select(explode_variants(kpi_variants))
        .withColumn("avg_revenue_per_trip", revenue_per_trip)
    )


def market_share(star: Star, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Return each selected taxi type's trips, revenue and share of the selection's revenue."""
    daily_df = _get_rounded_daily_totals(star, selection).drop("trip_date")
    total_revenue = _sum_fleet_columns(selection, "revenue", F.zeroifnull)
    fleet_variants = [
        {
            "taxi_label": fleet.label,
            "trips": F.col(f"{fleet.taxi_type}_trips"),
            "revenue": F.col(f"{fleet.taxi_type}_revenue"),
            "revenue_share": F.try_divide(f"{fleet.taxi_type}_revenue", total_revenue),
        }
        for fleet in selection.fleets
    ]
    totals_df = cast_decimals_to_double(
        daily_df.agg(*(F.sum(name).alias(name) for name in daily_df.columns))
    )
    return totals_df.filter("total_trips > 0").select(explode_variants(fleet_variants))


def monthly_revenue(star: Star, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Aggregate revenue by month.

    ``revenue`` includes only days on which every selected taxi type has trips, so a missing file
    is not mistaken for a low-revenue day. ``revenue_all_days`` includes every day.
    """
    revenue_variants = [
        {
            "selection": subset.name,
            "revenue": _sum_fleet_columns(subset, "revenue"),
            "revenue_all_days": _sum_fleet_columns(subset, "revenue", F.zeroifnull),
        }
        for subset in selection.breakdown
    ]
    daily_df = _get_rounded_daily_totals(star, selection).select(
        "trip_date", explode_variants(revenue_variants)
    )
    return cast_decimals_to_double(
        _with_period(daily_df)
        .groupBy("selection", "period", "year", "month")
        .agg(*(F.sum(name).alias(name) for name in ("revenue", "revenue_all_days")))
        .orderBy("selection", "period")
    )


def monthly_trips(star: Star, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Count trips per month, in total and per taxi type, with a compact chart label."""
    return (
        _with_period(_explode_by_selection(_get_daily_totals(star), selection))
        .groupBy("selection", "period", "year", "month")
        .agg(*metrics("total_trips", "yellow_trips", "green_trips"))
        .withColumn("trips_label", format_compact_count("total_trips"))
        .orderBy("selection", "period")
    )


def fleet_metadata(star: Star, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Return every fleet, selected or not, with its trip count for the selected years."""
    trip_counts_df = (
        star.totals("trip_year")
        .filter(F.col("trip_year").isin(*selection.years))
        .groupBy("taxi_type")
        .agg(*metrics("total_trips"))
    )
    fleets_df = dim_taxi_type(star.spark).withColumn("type_label", F.upper("taxi_type"))
    return fleets_df.join(trip_counts_df, "taxi_type", "left").fillna(
        {"total_trips": 0}
    )


def revenue_by_borough(
    star: Star, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Rank pickup boroughs by revenue."""
    return cast_decimals_to_double(
        _explode_by_selection(star.zone_totals("trip_year"), selection)
        .join(star.zones(), "location_id")
        .groupBy("selection", "borough")
        .agg(*metrics("total_revenue"))
        .withColumn("revenue_rank", _revenue_rank("borough"))
        .orderBy("selection", "revenue_rank")
    )


def top_zones_by_revenue(
    star: Star, selection: Selection = DEFAULT_SELECTION, top: int = 10
) -> DataFrame:
    """Return the top pickup zones by revenue, merging zones with the same name and borough."""
    return cast_decimals_to_double(
        _explode_by_selection(star.zone_totals("trip_year"), selection)
        .join(star.zones(), "location_id")
        .groupBy("selection", "zone_name", "borough")
        .agg(*metrics("total_revenue", "total_trips"))
        .withColumn("revenue_rank", _revenue_rank("zone_name", "borough"))
        .filter(F.col("revenue_rank") <= top)
        .select(
            "selection",
            "revenue_rank",
            "zone_name",
            "borough",
            "total_revenue",
            "total_trips",
        )
        .orderBy("selection", "revenue_rank")
    )


def pickup_density_map(
    star: Star, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return one row per zone shape with the zone's pickup count, coordinates, name and borough."""
    return (
        _explode_by_selection(star.zone_totals("trip_year"), selection)
        .groupBy("selection", "location_id")
        .agg(*metrics("total_trips"))
        .join(star.zone_coordinates(), "location_id")
        .join(star.zones(), "location_id", "left")
        .select(
            "selection",
            "shape_id",
            "location_id",
            "total_trips",
            "lat",
            "lon",
            "zone_name",
            "borough",
        )
    )


def revenue_per_taxi_type(
    star: Star, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the average revenue and distance per trip for each selected taxi type."""
    label = lookup(
        F.col("taxi_type"), {fleet.taxi_type: fleet.label for fleet in FLEETS}
    )
    return round_decimals_to_double(
        star.totals("trip_year")
        .filter(selection_filter(selection))
        .groupBy("taxi_type")
        .agg(
            label.alias("taxi_label"),
            *metrics("avg_revenue_per_trip"),
            metric("avg_distance_miles").alias("avg_distance"),
        )
    )


def hour_weekday_matrix(
    star: Star, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Pivot trip counts into weekday rows (Monday first) and hour columns. Empty cells are null."""
    weekday_variants = [
        {"day_order": order, "day_label": label}
        for order, label in enumerate(WEEKDAY_LABELS, start=1)
    ]
    matches_weekday = F.col("day_order") % 7 == F.col("day_of_week")
    # Explode each row across all seven weekdays so that weekdays without trips still get a row.
    return (
        _explode_by_selection(
            star.totals("trip_year", "day_of_week", "pickup_hour"), selection
        )
        .select(
            "*",
            explode_variants(weekday_variants),
            F.format_string("h%02d", "pickup_hour").alias("hour"),
        )
        .groupBy("selection", "day_order", "day_label")
        .pivot("hour", [f"h{hour:02d}" for hour in range(24)])
        .agg(F.sum(F.when(matches_weekday, F.col("trips"))))
        .orderBy("selection", "day_order")
    )


def trips_by_temperature(
    star: Star, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count trips by daily mean temperature and weather category."""
    return (
        _explode_by_selection(_get_daily_totals(star), selection)
        .join(star.weather_by_trip_date(), "trip_date")
        .groupBy("selection", "temp_mean_c", "weather_category")
        .agg(*metrics("total_trips"))
    )


def holiday_volume(star: Star, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Count trips on public holidays versus all other days."""
    label = lookup(F.col("is_holiday"), HOLIDAY_LABELS)
    return (
        flag_holidays(
            _explode_by_selection(_get_daily_totals(star), selection), star.holidays()
        )
        .groupBy("selection", "is_holiday")
        .agg(label.alias("day_label"), *metrics("total_trips"))
    )


REPORTS = (
    kpi_overview,
    market_share,
    monthly_revenue,
    monthly_trips,
    fleet_metadata,
    revenue_by_borough,
    top_zones_by_revenue,
    pickup_density_map,
    revenue_per_taxi_type,
    hour_weekday_matrix,
    trips_by_temperature,
    holiday_volume,
)


def _get_daily_totals(star: Star) -> DataFrame:
    return star.totals("trip_date").withColumn("trip_year", F.year("trip_date"))


def _get_rounded_daily_totals(star: Star, selection: Selection) -> DataFrame:
    """Return daily totals rounded as in the daily mart, so the overview matches it to the cent."""
    daily_df = aggregate_daily_totals(
        _get_daily_totals(star).filter(F.col("trip_year").isin(*selection.years))
    )
    amount_columns = ["total_tip", *(f"{fleet.taxi_type}_revenue" for fleet in FLEETS)]
    count_columns = ["total_trips", *(f"{fleet.taxi_type}_trips" for fleet in FLEETS)]
    return daily_df.select(
        "trip_date",
        *count_columns,
        *(F.round(name, 2).alias(name) for name in amount_columns),
    )


def _sum_fleet_columns(
    selection: Selection, measure: str, column_fn: Callable[[str], Column] = F.col
) -> Column:
    """Sum the ``measure`` columns of the selected taxi types."""
    return reduce(
        operator.add,
        (column_fn(f"{taxi_type}_{measure}") for taxi_type in selection.taxi_types),
    )


def _explode_by_selection(totals_df: DataFrame, selection: Selection) -> DataFrame:
    """Filter to the selection and emit each row once per matching subset in its breakdown."""
    subset_exprs = [
        F.when(F.col("taxi_type").isin(*subset.taxi_types), subset.name)
        for subset in selection.breakdown
    ]
    subset_names = F.array_compact(F.array(*subset_exprs))
    return totals_df.filter(selection_filter(selection)).withColumn(
        "selection", F.explode(subset_names)
    )


def _with_period(daily_df: DataFrame) -> DataFrame:
    with_year_month_df = daily_df.withColumns(
        {"year": F.year("trip_date"), "month": F.month("trip_date")}
    )
    return with_year_month_df.withColumn("period", period_label("year", "month"))


def _revenue_rank(*tiebreak_columns: str) -> Column:
    sort_order = [F.desc("total_revenue"), *map(F.asc_nulls_last, tiebreak_columns)]
    return F.row_number().over(Window.partitionBy("selection").orderBy(*sort_order))
