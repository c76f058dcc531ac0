"""Analyses of fares, trends and zone-to-zone flows that supplement the dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics import fares, trends, zones
from meterhouse.analytics.star import InputStarSchema
from meterhouse.operators import overlap, voids


def fare_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics for the price paid across all trips."""
    return fares.fare_statistics(InputStarSchema(spark, input_dir))


def tipping_by_payment_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate tips by taxi type and payment type."""
    return fares.tipping_by_payment_type(InputStarSchema(spark, input_dir))


def revenue_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily revenue with a 7-day moving average, week-on-week ratio and running total."""
    return trends.revenue_trend(InputStarSchema(spark, input_dir))


def service_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ranges of consecutive days with no trips for each taxi type."""
    return trends.service_gaps(InputStarSchema(spark, input_dir))


def weather_demand_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the effect of rain and snow on demand and trip duration across comparable days."""
    return trends.weather_demand_effect(InputStarSchema(spark, input_dir))


def weather_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate temperature and precipitation with daily trip count, revenue and duration."""
    return trends.weather_correlations(InputStarSchema(spark, input_dir))


def top_demand_zones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five busiest pickup zones with summary statistics for revenue per trip."""
    return zones.top_demand_zones(InputStarSchema(spark, input_dir))


def borough_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate trips and revenue by pickup and dropoff borough."""
    return zones.borough_flows(InputStarSchema(spark, input_dir))


def zone_peak_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the three busiest hours of the week for each pickup zone."""
    return zones.zone_peak_hours(InputStarSchema(spark, input_dir))


def zone_flow_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score zones with a PageRank-style random walk over the observed trips."""
    return zones.zone_flow_rank(InputStarSchema(spark, input_dir))


def zone_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the imbalance between dropoffs and pickups by zone and taxi type."""
    return zones.zone_balance(InputStarSchema(spark, input_dir))


def approx_zone_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate median and upper percentiles of fare and duration per pickup zone and taxi type."""
    return zones.zone_quantiles(InputStarSchema(spark, input_dir))


def approx_distinct_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct route and zone-hour counts for each taxi type, by month and year."""
    return zones.fleet_coverage(InputStarSchema(spark, input_dir))


def trips_under_way(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count concurrent trips per fleet and hour."""
    return overlap.count_concurrent_trips(InputStarSchema(spark, input_dir).trips())


def void_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily revenue net of voided trips."""
    star = InputStarSchema(spark, input_dir)
    return voids.reconcile_voids(star.inputs.trips(), star.trips())
