"""The calendar, weather and taxi type dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.config import FLEETS
from meterhouse.functions import calendar
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.operators.weather import CLOUD_CODES

# In order of precedence: a holiday that falls on a Saturday counts as a holiday.
DAY_TYPES = ("Holiday", "Weekend", "Weekday")


def flag_holidays(
    df: DataFrame, holidays: DataFrame, date_col: str = "trip_date"
) -> DataFrame:
    """Add ``is_holiday``. Holiday dates are deduplicated to avoid join fan-out."""
    dates_df = holidays.select(
        F.col("holiday_date").cast("date").alias(date_col)
    ).distinct()
    flagged_df = df.join(
        dates_df.withColumn("is_holiday", F.lit(True)), date_col, "left"
    )
    return flagged_df.fillna({"is_holiday": False})


def with_calendar(
    df: DataFrame, holidays: DataFrame, date_col: str = "trip_date"
) -> DataFrame:
    """Add the calendar dimension attributes for the date in ``date_col``."""
    weekday = calendar.day_of_week(date_col)
    attributes = {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.day(date_col),
        "day_of_week": weekday,
        "day_name": calendar.day_name(weekday),
        "is_weekend": calendar.is_weekend(weekday),
    }
    return flag_holidays(df.withColumns(attributes), holidays, date_col)


def day_type() -> Column:
    """Classify each row as one of :data:`DAY_TYPES`, using the flags from :func:`with_calendar`."""
    holiday, weekend, weekday = DAY_TYPES
    category = F.when(F.col("is_holiday"), holiday).when(F.col("is_weekend"), weekend)
    return category.otherwise(weekday).alias("day_type")


def dim_time(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per distinct trip date. ``hour`` is reserved for a finer grain and always null."""
    dates_df = trips.select(F.col("trip_date").alias("date")).distinct()
    return with_calendar(dates_df, holidays, "date").withColumn(
        "hour", F.lit(None).cast("int")
    )


def apply_holiday_lists(
    calendar_df: DataFrame, holiday_lists_df: DataFrame
) -> DataFrame:
    """Overwrite ``is_holiday`` for years that have a holiday list; other years are unchanged."""
    holidays_by_year_df = holiday_lists_df.select(
        F.col("holiday_year").alias("year"),
        F.col("holidays.holiday_date").cast("array<date>").alias("listed"),
    )
    is_holiday = F.coalesce(F.array_contains("listed", F.col("date")), "is_holiday")
    return (
        calendar_df.join(holidays_by_year_df, "year", "left")
        .withColumn("is_holiday", is_holiday)
        .select(*calendar_df.columns)
    )


def dim_weather(clean_weather_df: DataFrame) -> DataFrame:
    """Return the earliest weather reading for each day, with its weather category."""
    reading = F.struct(
        "temp_mean_c",
        F.col("precipitation_mm").alias("precipitation"),
        "weathercode",
        F.col("is_rainy").cast("boolean").alias("is_rainy"),
        F.col("is_snowy").cast("boolean").alias("is_snowy"),
    )
    category = (
        F.when(F.col("is_snowy"), "Snowy")
        .when(F.col("is_rainy"), "Rainy")
        .when(F.col("weathercode").isin(*CLOUD_CODES), "Cloudy")
        .otherwise("Clear")
    )
    return (
        clean_weather_df.groupBy(F.col("weather_date").cast("date").alias("date"))
        .agg(F.min_by(reading, "weather_date").alias("reading"))
        .select("date", "reading.*")
        .withColumn("weather_category", category)
    )


def dim_taxi_type(spark: SparkSession) -> DataFrame:
    """Build the taxi type dimension, with one row per fleet."""
    return create_local_dataframe(
        spark,
        [(fleet.taxi_type, fleet.label, fleet.coverage_area) for fleet in FLEETS],
        "taxi_type string, description string, coverage_area string",
    )
