"""Fare model inference: scenarios, zone price maps, quotes and prediction errors by zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.analytics.reports import selection_filter
from meterhouse.analytics.star import Star
from meterhouse.config import ALL_FLEETS, DEFAULT_SELECTION, TAXI_TYPES, Selection
from meterhouse.functions.exact import exact_sum, cast_decimals_to_double
from meterhouse.functions.frames import (
    broadcast_if_under_row_limit,
    explode_variants,
    create_local_dataframe,
)
from meterhouse.functions.labels import normalise_label
from meterhouse.models.fare import FareModel
from meterhouse.models.features import FARE_FEATURES, is_modelled
from meterhouse.operators.totals import metric
from meterhouse.session import materialize

DAY_CHOICES = ("Weekday", "Weekend", "Holiday")
WEATHER_CHOICES = ("Clear", "Rainy", "Snowy")
DEFAULT_TEMPERATURE = 18.0

# Each scenario prices the standard trip for a given (day type, weather, temperature).
STANDARD_TRIP = {"trip_distance": 5.0, "duration_minutes": 20.0}
SCENARIOS = {
    "weekday_clear": ("Weekday", "Clear", 25.0),
    "weekday_rain": ("Weekday", "Rainy", 20.0),
    "weekday_snow": ("Weekday", "Snowy", -2.0),
    "holiday": ("Holiday", "Clear", 25.0),
    "weekend": ("Weekend", "Clear", 25.0),
}

# Avoids division by zero in the price ratio when all zones have the same price.
_MIN_PRICE_SPAN = 1e-9


def build_scenario_trips(spark: SparkSession) -> DataFrame:
    """Build a feature row for the standard trip under each of the :data:`SCENARIOS`."""
    conditions = create_local_dataframe(
        spark,
        [(name, *condition) for name, condition in SCENARIOS.items()],
        "scenario string, day_type string, weather string, temp_mean_c double",
    )
    trip_cols = {name: F.lit(value) for name, value in STANDARD_TRIP.items()}
    return (
        _with_condition_flags(conditions)
        .withColumns(trip_cols)
        .select("scenario", *FARE_FEATURES)
    )


def typical_trips(star: Star, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Return the mean distance and duration of modelled trips by taxi type and pickup zone."""
    trip_totals = star.aggregate(
        "trip_year",
        F.col("pulocationid").alias("location_id"),
        is_modelled().alias("is_modelled"),
        distance=exact_sum("trip_distance"),
        minutes=F.sum("duration_minutes"),
    )
    return cast_decimals_to_double(
        trip_totals.filter(F.col("is_modelled") & selection_filter(selection))
        .groupBy("taxi_type", "location_id")
        .agg(
            metric("avg_distance_miles").alias("avg_distance"),
            metric("avg_duration_min").alias("avg_duration"),
        )
    )


def zone_profile(star: Star, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Return :func:`typical_trips` for zones with coordinates, one row per taxi type and shape."""
    return (
        typical_trips(star, selection)
        .join(star.zones(), "location_id")
        .join(star.zone_coordinates().dropna(subset=["lat", "lon"]), "location_id")
        .select(
            "taxi_type",
            "shape_id",
            "location_id",
            "zone_name",
            "borough",
            "avg_distance",
            "avg_duration",
            "lat",
            "lon",
        )
    )


def zone_price_map(
    profile: DataFrame,
    model: FareModel,
    day_types: Sequence[str] = DAY_CHOICES,
    weathers: Sequence[str] = WEATHER_CHOICES,
    temperature: float = DEFAULT_TEMPERATURE,
) -> DataFrame:
    """Predict a price for each :func:`zone_profile` row under every given day type and weather.

    ``price_ratio`` is the price min-max scaled per day type and weather, for the colour scale.
    """
    invalid_labels = (set(day_types) - set(DAY_CHOICES)) | (
        set(weathers) - set(WEATHER_CHOICES)
    )
    if invalid_labels or not day_types or not weathers:
        raise ValueError(
            f"choose day types from {DAY_CHOICES} and weather from {WEATHER_CHOICES}"
        )
    conditions = [
        {"day_type": day, "weather": weather}
        for day in day_types
        for weather in weathers
    ]
    trips = _with_condition_flags(
        profile.select(explode_variants(conditions), "*")
    ).withColumns(
        {
            "trip_distance": F.col("avg_distance"),
            "duration_minutes": F.col("avg_duration"),
            "temp_mean_c": F.lit(float(temperature)),
        }
    )
    price = F.col("predicted_price")
    window = Window.partitionBy("day_type", "weather")
    min_price = F.min(price).over(window)
    max_price = F.max(price).over(window)
    return model.price(trips).select(
        "day_type",
        "weather",
        *profile.drop("avg_distance", "avg_duration").columns,
        "avg_distance",
        "avg_duration",
        price,
        ((price - min_price) / (max_price - min_price + _MIN_PRICE_SPAN)).alias(
            "price_ratio"
        ),
        min_price.alias("min_price"),
        F.avg(price).over(window).alias("mean_price"),
        max_price.alias("max_price"),
    )


def build_request_features(requests: DataFrame, zone_averages: DataFrame) -> DataFrame:
    """Expand batch or streaming what-if requests into one feature row per requested taxi type.

    Requests with unrecognised labels are dropped. Distance and duration are looked up in
    ``zone_averages`` (from :func:`typical_trips`) and are null if there is no match.
    """
    zone_averages = materialize(zone_averages)
    taxi_choice = F.replace(normalise_label("taxi_choice"), F.lit(" cab"))
    requested_types = [
        F.when(taxi_choice.isin(taxi_type, ALL_FLEETS), taxi_type)
        for taxi_type in TAXI_TYPES
    ]
    valid_requests = (
        requests.filter(normalise_label("day_type").isin(*map(str.lower, DAY_CHOICES)))
        .filter(normalise_label("weather").isin(*map(str.lower, WEATHER_CHOICES)))
        .withColumn("taxi_type", F.explode(F.array(*requested_types)))
        .filter("taxi_type IS NOT NULL")
        .withColumnRenamed("locationid", "location_id")
        .fillna({"temp_mean_c": DEFAULT_TEMPERATURE})
    )
    return (
        _with_condition_flags(valid_requests)
        .join(
            broadcast_if_under_row_limit(zone_averages, zone_averages.count()),
            ["taxi_type", "location_id"],
            "left",
        )
        .withColumnsRenamed(
            {"avg_distance": "trip_distance", "avg_duration": "duration_minutes"}
        )
        .select("request_id", "taxi_type", "location_id", *FARE_FEATURES)
    )


def predict_prices(requests: DataFrame, model: FareModel) -> DataFrame:
    """Score rows from :func:`build_request_features`. Rows with no distance get a null price."""
    # The model rejects nulls, so fill them with placeholders for scoring and restore them after.
    predictions = model.price(
        requests.withColumn("has_trip", F.isnotnull("trip_distance")).fillna(
            STANDARD_TRIP
        )
    )
    masked_cols = {
        name: F.when(F.col("has_trip"), F.col(name))
        for name in (*STANDARD_TRIP, "predicted_price")
    }
    return predictions.withColumns(masked_cols).drop("has_trip")


def error_by_zone(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual prices by pickup zone."""
    return predictions.groupBy(F.col("pulocationid").alias("location_id")).agg(
        F.count("*").alias("trips"),
        F.avg("total_amount").alias("mean_actual"),
        F.avg("predicted_price").alias("mean_predicted"),
        F.avg(F.abs(F.col("predicted_price") - F.col("total_amount"))).alias("mae"),
    )


def _with_condition_flags(conditions: DataFrame) -> DataFrame:
    """Encode ``day_type`` and ``weather`` as the model's four indicator columns."""
    day_type = normalise_label("day_type")
    weather = normalise_label("weather")
    flags = {
        "is_rainy": weather == "rainy",
        "is_snowy": weather == "snowy",
        "is_holiday": day_type == "holiday",
        "is_weekend": day_type == "weekend",
    }
    return conditions.withColumns(
        {name: flag.cast("int") for name, flag in flags.items()}
    )
