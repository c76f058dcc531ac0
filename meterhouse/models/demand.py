"""Forecast each zone's daily pickups for one month.

Most zones have too few daily trips to model individually, but all follow the citywide pattern. A
Poisson regression therefore estimates how weekday, holidays and weather scale citywide demand, and
the forecast is allocated to zones by their historical share of trips.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.analytics.star import Star
from meterhouse.errors import NotEnoughDataError
from meterhouse.functions import calendar
from meterhouse.operators.dimensions import with_calendar
from meterhouse.session import materialize

# Number of most recent months that set the forecast's base demand level.
RECENT_MONTHS = 3


def zone_demand_forecast(star: Star, month: date) -> DataFrame:
    """Forecast every day of ``month`` for each zone that had pickups before it.

    Trips from ``month`` onwards are excluded from training. ``actual_trips`` and
    ``baseline_trips`` (the zone's historical daily mean) are included for evaluation.
    """
    month = month.replace(day=1)
    start = date(min(star.years, default=month.year), 1, 1)
    zone_days = star.aggregate(
        F.col("pulocationid").alias("location_id"), "trip_date", saved=True
    )
    history = zone_days.filter(F.col("trip_date") < month)
    total_trips = history.agg(F.sum("trips")).first()[0]
    if not total_trips:
        raise NotEnoughDataError(f"there are no trips before {month} to learn from")

    city_forecast = _city_forecast(star, history, start, month)
    actual = zone_days.groupBy("location_id", "trip_date").agg(
        F.sum("trips").alias("actual")
    )
    return (
        history.groupBy("location_id")
        .agg(F.sum("trips").alias("zone_trips"))
        .withColumn("trip_date", _days_through(month, month))
        .join(city_forecast, "trip_date")
        .join(
            actual.filter(F.col("trip_date") >= month),
            ["location_id", "trip_date"],
            "left",
        )
        .select(
            "location_id",
            "trip_date",
            F.zeroifnull("actual").alias("actual_trips"),
            (F.col("zone_trips") / (month - start).days).alias("baseline_trips"),
            (F.col("zone_trips") / total_trips * F.col("prediction")).alias(
                "predicted_trips"
            ),
        )
    )


def _city_forecast(
    star: Star, history: DataFrame, start: date, month: date
) -> DataFrame:
    """Forecast citywide trips for each day of ``month``, in a ``prediction`` column."""
    older_months = calendar.list_months_in_range(start, month)[:-RECENT_MONTHS]
    trip_month = calendar.month_start("trip_date")
    indicators = {
        **{flag: F.col(flag) for flag in ("is_holiday", "is_rainy", "is_snowy")},
        **{f"weekday_{day}": F.col("day_of_week") == day for day in range(1, 7)},
        **{
            f"level_{past_month:%Y%m}": trip_month == past_month
            for past_month in older_months
        },
    }
    dates = star.spark.range(1).select(_days_through(start, month).alias("trip_date"))
    days = (
        with_calendar(dates, star.holidays())
        .join(star.weather_by_trip_date(), "trip_date", "left")
        .join(
            history.groupBy("trip_date").agg(F.sum("trips").alias("label")),
            "trip_date",
            "left",
        )
        .select(
            "trip_date",
            "label",
            *(flag.cast("int").alias(name) for name, flag in indicators.items()),
        )
        .fillna(0)
    )
    assembler = VectorAssembler(inputCols=list(indicators), outputCol="features")
    days = materialize(assembler.transform(days).orderBy("trip_date"))
    # Light regularization keeps the fit defined when a flag is never set or a month has no trips.
    regression = GeneralizedLinearRegression(family="poisson", regParam=1e-4)
    model = regression.fit(days.filter(F.col("trip_date") < month))
    forecast = model.transform(days.filter(F.col("trip_date") >= month))
    return forecast.select("trip_date", "prediction")


def _days_through(first_day: date, last_month: date) -> Column:
    return F.explode(F.sequence(F.lit(first_day), F.last_day(F.lit(last_month))))
