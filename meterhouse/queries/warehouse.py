"""Build the star schema in full or per table, validate it and update it incrementally."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics import reports
from meterhouse.analytics.star import InputStarSchema
from meterhouse.operators import dimensions, fact
from meterhouse.operators.totals import metric
from meterhouse.plans import cleaning, end_to_end, revisions, warehouse
from meterhouse.plans.fact import append_to_fact, draft_fact
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import FACT, Lake
from meterhouse.sources.zones import read_zones_or_fallback

LAST_QUARTER = date(2025, 10, 1)


def run_end_to_end(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land, clean and build the warehouse in one restartable run, and count what is stored."""
    return end_to_end.run_end_to_end(Inputs(spark, input_dir), Lake(spark, lake_dir))


def run_increment(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    backfill_until: date = LAST_QUARTER,
) -> DataFrame:
    """Incrementally load new files into the warehouse and its marts, and return row counts.

    If the warehouse does not exist, first backfill it from older files.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    if not lake.table(FACT).exists():
        end_to_end.run_end_to_end(inputs, lake, before=backfill_until)
    return end_to_end.run_increment(inputs, lake)


def build_warehouse(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the inputs, build the fact table and four dimensions, and validate their joins."""
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    cleaning.run_cleaning(inputs, lake)
    return warehouse.build_warehouse(lake, inputs.zone_lookup_path)


def warehouse_columns(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and list every column with its data type and null count."""
    lake = Lake(spark, lake_dir)
    build_warehouse(spark, input_dir, lake.root)
    return warehouse.describe_warehouse(lake)


def fact_trips(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write all cleaned trips to the fact table with a dense surrogate key."""
    lake = Lake(spark, lake_dir)
    cleaning.store_clean_trips(Inputs(spark, input_dir), lake)
    draft_fact(lake).replace()
    return lake.table(FACT).register().select(*fact.FACT_COLUMNS)


def append_fact_month(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    backfill_until: date = LAST_QUARTER,
) -> DataFrame:
    """Backfill the fact table, append the remaining files, then rerun to confirm idempotency."""
    lake = Lake(spark, lake_dir)
    cleaning.store_clean_trips(Inputs(spark, input_dir), lake)
    for cutoff in (backfill_until, None, None):
        append_to_fact(lake, cutoff)
    trip_columns = (
        "taxi_type",
        "trip_date",
        "pickup_hour",
        "pulocationid",
        "dolocationid",
        "total_amount",
    )
    return lake.table(FACT).read().select("trip_id", "load_no", *trip_columns)


def dim_location(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the location dimension from the Parquet or CSV zone lookup."""
    return _store(
        Lake(spark, lake_dir), "dim_location", InputStarSchema(spark, input_dir).zones()
    )


def dim_location_fallback(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the fallback location dimension for a missing lookup, and count pickups per zone."""
    lake = Lake(spark, lake_dir)
    fallback_df = read_zones_or_fallback(spark, lake.path("absent", "zone_lookup.csv"))
    pickups_df = (
        InputStarSchema(spark, input_dir)
        .zone_totals()
        .groupBy("location_id")
        .agg(metric("total_trips").alias("pickup_trips"))
    )
    zones_df = _store(lake, "dim_location", fallback_df)
    return zones_df.join(pickups_df, "location_id", "left").fillna({"pickup_trips": 0})


def dim_weather(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the weather dimension, with one category per day."""
    return _store(
        Lake(spark, lake_dir),
        "dim_weather",
        InputStarSchema(spark, input_dir).weather(),
    )


def dim_time(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the time dimension for dates that have trips, with weekend and holiday flags."""
    star = InputStarSchema(spark, input_dir)
    calendar_df = dimensions.dim_time(star.aggregate("trip_date"), star.holidays())
    return _store(Lake(spark, lake_dir), "dim_time", calendar_df)


def fleet_metadata(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    captions: bool = False,
) -> DataFrame:
    """Write the taxi type dimension and return it with the trip count for each type.

    If ``captions`` is true, rename the columns to their dashboard display names.
    """
    _store(Lake(spark, lake_dir), "dim_taxi_type", dimensions.dim_taxi_type(spark))
    fleets_df = reports.fleet_metadata(InputStarSchema(spark, input_dir))
    return (
        fleets_df.withColumnsRenamed(reports.FLEET_CAPTIONS) if captions else fleets_df
    )


def update_holiday_flags(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the feed's revised holiday lists to the time dimension, building it if missing."""
    lake = Lake(spark, lake_dir)
    if not lake.table("dim_time").exists():
        dim_time(spark, input_dir, lake.root)
    return revisions.update_holiday_flags(Inputs(spark, input_dir), lake)


def join_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count matched and unmatched trips for each dimension join."""
    star = InputStarSchema(spark, input_dir)
    key_counts_df = star.aggregate("trip_date", "pulocationid", saved=True)
    dimension_tables = {
        "dim_location": star.zones(),
        "dim_time": dimensions.dim_time(key_counts_df, star.holidays()),
        "dim_weather": star.weather(),
        "dim_taxi_type": dimensions.dim_taxi_type(spark),
    }
    return fact.validate_joins(key_counts_df, dimension_tables)


def _store(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    lake.table(name).draft(rows).replace()
    return lake.table(name).register()
