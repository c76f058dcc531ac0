"""Cleaning jobs and data quality reports on rejected, corrected and retained rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics.fares import trip_summary
from meterhouse.analytics.star import InputStarSchema
from meterhouse.operators import quality
from meterhouse.operators.cleaning import CLEAN_COLUMNS
from meterhouse.plans import cleaning
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import Lake


def run_cleaning(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean trips, weather and holidays, and report row counts for each dataset."""
    return cleaning.run_cleaning(Inputs(spark, input_dir), Lake(spark, lake_dir))


def clean_trips(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the trips that pass the ten validation rules, with corrections applied."""
    lake = Lake(spark, lake_dir)
    cleaning.store_clean_trips(Inputs(spark, input_dir), lake)
    return lake.cleaned_trips().select(*CLEAN_COLUMNS)


def clean_weather(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write daily weather with missing values filled and rainy and snowy days flagged."""
    return cleaning.store_clean_weather(Inputs(spark, input_dir), Lake(spark, lake_dir))


def clean_holidays(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write holidays as a typed dataset for the time dimension."""
    return cleaning.store_clean_holidays(
        Inputs(spark, input_dir), Lake(spark, lake_dir)
    )


def rejected_trips(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine each rejected trip with the first validation rule it failed."""
    return cleaning.store_rejected_trips(
        Inputs(spark, input_dir), Lake(spark, lake_dir)
    )


def clean_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the trips rejected by each rule, in rule order, per taxi type."""
    return quality.build_cleaning_funnel(
        quality.counts_by_rule(Inputs(spark, input_dir).trips())
    )


def clean_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the negative tips and missing passenger counts corrected during cleaning."""
    return quality.count_corrections(
        quality.counts_by_rule(Inputs(spark, input_dir).trips())
    )


def clean_postconditions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the eight quality checks before and after cleaning. Raise if cleaned trips fail any."""
    return quality.validate_cleaning(Inputs(spark, input_dir).trips())


def clean_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the cleaned trips: count, date range, and range and median of fare and duration."""
    return trip_summary(InputStarSchema(spark, input_dir))


def repeated_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate trips that remain after cleaning and the revenue they overstate."""
    return quality.repeated_trips(InputStarSchema(spark, input_dir).trips())


def late_trip_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the trips in each monthly file that fall outside the file's month."""
    return quality.count_by_arrival_delay(Inputs(spark, input_dir).trips())
