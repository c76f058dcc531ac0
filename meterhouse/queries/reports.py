"""Dashboard reports, filtered by taxi type and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics import reports
from meterhouse.analytics.star import InputStarSchema
from meterhouse.config import DEFAULT_SELECTION, Selection
from meterhouse.plans import marts as jobs
from meterhouse.plans.ingestion import store_zone_coordinates
from meterhouse.queries.warehouse import build_warehouse
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import Lake


def build_reports(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Build the warehouse and zone coordinates, then write all twelve reports."""
    lake = Lake(spark, lake_dir)
    build_warehouse(spark, input_dir, lake.root)
    store_zone_coordinates(Inputs(spark, input_dir), lake)
    return jobs.build_reports(lake, selection)


def kpi_overview(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the top-level KPIs: trips, revenue, tips and revenue per trip."""
    return reports.kpi_overview(InputStarSchema(spark, input_dir), selection)


def market_share(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the trip count, revenue and revenue share for each taxi type."""
    return reports.market_share(InputStarSchema(spark, input_dir), selection)


def monthly_revenue(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return monthly revenue for the growth chart."""
    return reports.monthly_revenue(InputStarSchema(spark, input_dir), selection)


def monthly_trips(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return monthly trip counts with a short chart label."""
    return reports.monthly_trips(InputStarSchema(spark, input_dir), selection)


def revenue_by_borough(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Rank pickup boroughs by revenue."""
    return reports.revenue_by_borough(InputStarSchema(spark, input_dir), selection)


def top_zones_by_revenue(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the top ten pickup zones by revenue."""
    return reports.top_zones_by_revenue(InputStarSchema(spark, input_dir), selection)


def pickup_density_map(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return pickup counts per zone, with coordinates and names, for the density map."""
    return reports.pickup_density_map(InputStarSchema(spark, input_dir), selection)


def revenue_per_taxi_type(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the mean revenue and mean distance per trip for each taxi type."""
    return reports.revenue_per_taxi_type(InputStarSchema(spark, input_dir), selection)


def hour_weekday_matrix(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the weekday-by-hour matrix of trip counts for the heat map."""
    return reports.hour_weekday_matrix(InputStarSchema(spark, input_dir), selection)


def trips_by_temperature(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return trip counts by daily mean temperature and weather category."""
    return reports.trips_by_temperature(InputStarSchema(spark, input_dir), selection)


def holiday_volume(
    spark: SparkSession, input_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compare trip volume on public holidays with all other days."""
    return reports.holiday_volume(InputStarSchema(spark, input_dir), selection)
