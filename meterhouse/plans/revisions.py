"""Apply late-arriving feed corrections to stored datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.dimensions import apply_holiday_lists, dim_weather
from meterhouse.operators.weather import merge_revisions
from meterhouse.plans.cleaning import store_clean_weather
from meterhouse.plans.marts import register_views
from meterhouse.sources import feeds
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import Lake, LandedData


def upsert_weather(inputs: Inputs, lake: Lake) -> DataFrame:
    """Upsert the latest record for each day into the raw weather dataset and return the result.

    If the warehouse exists, its weather dimension, marts and reports are also refreshed.
    """
    raw_weather = lake.raw("weather")
    revisions = feeds.parse_weather_days(inputs.weather_responses(), latest=True)
    merged_df = raw_weather.replace(merge_revisions(raw_weather.read(), revisions))
    if lake.table("dim_weather").exists():
        lake.table("dim_weather").replace(
            dim_weather(store_clean_weather(LandedData(lake), lake))
        )
        register_views(lake)
    return merged_df


def update_holiday_flags(inputs: Inputs, lake: Lake) -> DataFrame:
    """Update ``dim_time`` from each year's latest holiday list and return the old and new flags.

    The lists are saved so they also apply to dates added later. Marts and reports are refreshed.
    """
    table = lake.table("dim_time")
    previous_df = table.read()
    holiday_lists = feeds.parse_holiday_lists(inputs.holiday_responses(), latest=True)
    updated_df = table.replace(
        apply_holiday_lists(previous_df, lake.amended_holidays().replace(holiday_lists))
    )
    register_views(lake)
    return previous_df.select("date", F.col("is_holiday").alias("was_holiday")).join(
        updated_df.select("date", "is_holiday"), "date"
    )
