"""Warehouse maintenance: apply revisions, load new files and roll back faulty files."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.frames import union_all
from meterhouse.plans import end_to_end, marts, revisions
from meterhouse.plans.ingestion import store_zone_coordinates
from meterhouse.plans.withdrawal import withdraw_files
from meterhouse.queries.warehouse import LAST_QUARTER
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import FACT, Lake
from meterhouse.sources.ledger import TripFile

FAULTY_FILES = (
    ("yellow", date(2025, 3, 1)),
    ("yellow", date(2025, 12, 1)),
    ("green", date(2025, 12, 1)),
)

# Key columns of each dataset included in the refresh output.
_ROW_KEYS = {
    "agg_revenue_daily": ["trip_date"],
    "agg_weather_vs_trips": ["date"],
    "agg_revenue_by_zone": ["location_id"],
    "agg_heatmap_hour_day": ["day_of_week", "pickup_hour"],
    "agg_holiday_comparison": ["day_type"],
    "holiday_volume": ["selection", "is_holiday"],
}
_OUTPUT_COLUMNS = ("is_holiday", "weather_category", "total_trips", "total_revenue")


def refresh_marts_and_reports(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    backfill_until: date = LAST_QUARTER,
) -> DataFrame:
    """Apply weather and holiday revisions, load new files and return the refreshed mart rows.

    If the warehouse does not exist, first backfill it from older files and build marts and reports.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    if not lake.table(FACT).exists():
        end_to_end.run_end_to_end(inputs, lake, before=backfill_until)
    store_zone_coordinates(inputs, lake)
    marts.build_marts(lake)
    marts.build_reports(lake)
    revisions.upsert_weather(inputs, lake)
    revisions.update_holiday_flags(inputs, lake)
    end_to_end.run_increment(inputs, lake)
    return union_all(_to_keyed_rows(name, spark.table(name)) for name in _ROW_KEYS)


def withdraw_trip_files(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    files: Iterable[TripFile] = FAULTY_FILES,
) -> DataFrame:
    """Roll back faulty monthly files and return the remaining daily fact and mart totals.

    If the warehouse does not exist, first build it from all files.
    """
    lake = Lake(spark, lake_dir)
    if not lake.table(FACT).exists():
        end_to_end.run_end_to_end(Inputs(spark, input_dir), lake)
    marts.build_marts(lake)

    def count_trips_by_day(name: str) -> DataFrame:
        return (
            lake.table(FACT).read().groupBy("trip_date").agg(F.count("*").alias(name))
        )

    comparison_df = count_trips_by_day("trips_before")
    withdraw_files(lake, files)
    calendar_df = (
        lake.table("dim_time")
        .read()
        .selectExpr("date AS trip_date", "true AS in_calendar")
    )
    daily_df = (
        lake.mart(marts.DAILY_MART)
        .read()
        .select("trip_date", "total_trips", "total_revenue")
    )
    for after_df in (count_trips_by_day("fact_rows"), calendar_df, daily_df):
        comparison_df = comparison_df.join(after_df, "trip_date", "left")
    return comparison_df.fillna({"fact_rows": 0, "in_calendar": False})


def _to_keyed_rows(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(
        F.lit(name).alias("dataset"),
        F.concat_ws("/", *(F.col(key).cast("string") for key in _ROW_KEYS[name])).alias(
            "row_key"
        ),
        *(
            column if column in rows.columns else F.lit(None).alias(column)
            for column in _OUTPUT_COLUMNS
        ),
    )
