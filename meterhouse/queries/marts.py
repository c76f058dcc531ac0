"""Mart queries. Each mart is written to the lake and registered as a view with the same name."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics import marts
from meterhouse.analytics.star import InputStarSchema
from meterhouse.plans import marts as jobs
from meterhouse.queries.warehouse import LAST_QUARTER, build_warehouse
from meterhouse.sources.lake import Lake
from meterhouse.sources.running import change_type_since


def build_marts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, then publish and smoke-test the five marts."""
    lake = Lake(spark, lake_dir)
    build_warehouse(spark, input_dir, lake.root)
    return jobs.build_marts(lake)


def agg_revenue_daily(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate trips, revenue, fares and tips by day, overall and per taxi type."""
    return _publish(marts.agg_revenue_daily, spark, input_dir, lake_dir)


def agg_revenue_by_zone(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate trips, revenue, distance and duration by pickup zone, overall and per taxi type."""
    return _publish(marts.agg_revenue_by_zone, spark, input_dir, lake_dir)


def agg_heatmap_hour_day(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate trips, revenue, distance and duration by day of week and hour."""
    return _publish(marts.agg_heatmap_hour_day, spark, input_dir, lake_dir)


def agg_weather_vs_trips(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join daily weather to trip metrics, keeping days without trips."""
    return _publish(marts.agg_weather_vs_trips, spark, input_dir, lake_dir)


def agg_holiday_comparison(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare volume, revenue and trip metrics for holidays, weekends and weekdays, in that order."""
    mart_df = _publish(marts.agg_holiday_comparison, spark, input_dir, lake_dir)
    return mart_df.orderBy(marts.day_type_order())


def revenue_rollup(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate trips and revenue by taxi type, month and borough, with all subtotals."""
    return _publish(marts.revenue_rollup, spark, input_dir, lake_dir)


def refresh_daily_mart(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    backfill_until: date = LAST_QUARTER,
) -> DataFrame:
    """Backfill the daily mart, merge the remaining files incrementally, and report the changes.

    A final refresh verifies that no file was missed or double-counted.
    """
    star = InputStarSchema(spark, input_dir)
    lake = Lake(spark, lake_dir)
    refresh = partial(jobs.refresh_daily_mart, star.trips(), star.holidays(), lake)
    backfill_load_no = refresh(before=backfill_until)
    refresh()
    refresh()
    mart_df = lake.mart(jobs.DAILY_MART).read()
    return mart_df.select(
        *marts.DAILY_COLUMNS, change_type_since(backfill_load_no).alias("change_type")
    )


def mart_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the trips and revenue excluded from each mart due to missing zone or weather rows."""
    star = InputStarSchema(spark, input_dir)
    star.summarise()
    return marts.reconcile_marts(
        {mart.__name__: mart(star) for mart in marts.MARTS}, star.totals()
    )


def _publish(
    mart: jobs.Mart, spark: SparkSession, input_dir: str, lake_dir: str | None
) -> DataFrame:
    return jobs.publish_mart(
        mart, InputStarSchema(spark, input_dir), Lake(spark, lake_dir)
    )
