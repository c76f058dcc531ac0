"""Ingestion queries for trip files, weather, holidays and zone coordinates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.frames import create_local_dataframe
from meterhouse.plans import ingestion, revisions, verification
from meterhouse.plans.accounting import row_counts
from meterhouse.sources import feeds, schemas
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import STAGED_DATASETS, Lake

MIDYEAR = date(2025, 7, 1)


def run_ingestion(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest all datasets, then rerun to verify that ingestion is complete and idempotent."""
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    first_run_counts = ingestion.run_ingestion(inputs, lake)
    rerun_counts = ingestion.run_ingestion(inputs, lake)
    stored_counts = row_counts({name: lake.raw(name) for name in STAGED_DATASETS})
    return create_local_dataframe(
        spark,
        [
            (name, first_run_counts[name], rerun_counts[name], stored_counts[name])
            for name in STAGED_DATASETS
        ],
        "dataset string, first_run_rows bigint, second_run_rows bigint, stored_rows bigint",
    )


def ingest_trip_files(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    backfill_until: date = MIDYEAR,
) -> DataFrame:
    """Backfill older trip files, ingest the rest incrementally, and list the ingested files."""
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    ingestion.land_trips(inputs, lake, before=backfill_until)
    ingestion.land_trips(inputs, lake)
    return verification.describe_landed_files(lake).select(
        "file_name",
        "taxi_type",
        "landed_in_run",
        "row_count",
        "first_pickup",
        "last_pickup",
    )


def verify_landing(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the trip files and report which months are present, missing or unexpected."""
    lake = Lake(spark, lake_dir)
    ingestion.land_trips(Inputs(spark, input_dir), lake)
    return verification.verify_landing(lake)


def ingest_weather(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest weather feed responses, keeping the first record for each day."""
    lake = Lake(spark, lake_dir)
    ingestion.land_weather(
        feeds.parse_weather_days(Inputs(spark, input_dir).weather_responses()), lake
    )
    return lake.raw("weather").read().select(*schemas.WEATHER, "response_id")


def ingest_holidays(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest holiday feed responses, keeping the first list for each year."""
    lake = Lake(spark, lake_dir)
    holiday_lists = feeds.parse_holiday_lists(
        Inputs(spark, input_dir).holiday_responses()
    )
    ingestion.land_holiday_lists(holiday_lists, lake)
    return lake.raw("holidays").read()


def upsert_weather(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the weather table, upsert the latest feed records, and report the action per day."""
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    ingestion.land_weather(inputs.weather(), lake)
    return revisions.upsert_weather(inputs, lake).select(
        *schemas.WEATHER, "action", "response_id"
    )


def feed_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report why feed requests failed and which years still have no valid response."""
    inputs = Inputs(spark, input_dir)
    return feeds.feed_health(inputs.weather_responses(), inputs.holiday_responses())


def zone_centroids(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the centroid of each zone polygon and write the coordinates to CSV."""
    centroids = ingestion.store_zone_coordinates(
        Inputs(spark, input_dir), Lake(spark, lake_dir)
    )
    return centroids.select("shape_id", "location_id", "lat", "lon")
