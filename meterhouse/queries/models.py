"""Model training and prediction queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics.star import InputStarSchema, Star
from meterhouse.config import DEFAULT_SELECTION, Selection
from meterhouse.errors import NotEnoughDataError
from meterhouse.execution import run_together
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.models import demand, fare, pricing
from meterhouse.models.daily_revenue import compare_daily_revenue_models
from meterhouse.models.fare import FareModelStore
from meterhouse.models.features import DAILY_FEATURES, SharedFareSplit, fare_features
from meterhouse.plans import analysis
from meterhouse.queries.warehouse import build_warehouse
from meterhouse.sources.lake import Lake

DECEMBER = date(2025, 12, 1)


def run_predictive_analysis(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, then train, compare and select the daily revenue and fare models."""
    lake = Lake(spark, lake_dir)
    build_warehouse(spark, input_dir, lake.root)
    return analysis.run_predictive_analysis(lake)


def daily_revenue_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict daily revenue with three tree models and identify the best on the test set."""
    comparison = compare_daily_revenue_models(InputStarSchema(spark, input_dir))
    return comparison.predictions().drop(*DAILY_FEATURES)


def daily_revenue_importances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the calendar and weather feature importances of the best daily revenue model."""
    return compare_daily_revenue_models(InputStarSchema(spark, input_dir)).importances()


def fare_model(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict trip prices with three tree models and save the best model on the test set."""
    comparison = FareModelStore(Lake(spark, lake_dir)).train(
        InputStarSchema(spark, input_dir)
    )
    return comparison.predictions()


def fare_scenarios(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict the price of a standard trip under five weather and day type scenarios."""
    model = FareModelStore(Lake(spark, lake_dir)).load_or_train(
        InputStarSchema(spark, input_dir)
    )
    return model.price(pricing.build_scenario_trips(spark))


def zone_price_map(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
    day_types: Sequence[str] = pricing.DAY_CHOICES,
    weathers: Sequence[str] = pricing.WEATHER_CHOICES,
    temperature: float = pricing.DEFAULT_TEMPERATURE,
) -> DataFrame:
    """Predict each zone's typical trip price under the given conditions, scaled for the map."""
    star = InputStarSchema(spark, input_dir)
    lake = Lake(spark, lake_dir)
    return analysis.build_price_map(
        star, lake, selection, day_types, weathers, temperature
    )


def fare_error_by_zone(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score every trip with the saved fare model and return the prediction error by zone."""
    star = InputStarSchema(spark, input_dir)
    lake = Lake(spark, lake_dir)
    FareModelStore(lake).load_or_train(star)
    return pricing.error_by_zone(analysis.score_trips(star, lake))


def fare_boosting_rounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fare model's error after each boosting round, for tuning the number of trees."""
    return fare.boosting_curve(InputStarSchema(spark, input_dir))


def fare_model_per_selection(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    choices: Sequence[str] = ("all", "all", "yellow", "yellow", "green"),
) -> DataFrame:
    """Serve a series of taxi type selections from the price page, training only missing models.

    Requests for the same selection run sequentially. Selections without a saved model share one
    train/test split and then run concurrently.
    """
    star = InputStarSchema(spark, input_dir)
    lake = Lake(spark, lake_dir)
    requests = list(enumerate(map(Selection.of, choices), start=1))
    untrained = {
        choice for _, choice in requests if not FareModelStore(lake, choice).exists()
    }
    shared = SharedFareSplit(star, untrained) if untrained else None

    def serve_requests(selection: Selection) -> list[tuple]:
        call_numbers = [call_no for call_no, choice in requests if choice == selection]
        return [
            (n, *_serve_selection(star, FareModelStore(lake, selection), shared))
            for n in call_numbers
        ]

    results = run_together(
        spark, {choice: partial(serve_requests, choice) for _, choice in requests}
    )
    return create_local_dataframe(
        spark,
        sorted(row for rows in results.values() for row in rows),
        "call_no int, selection string, trained boolean, frame_rows bigint, best_model string, "
        "test_r2 double, probe_price double",
    )


def zone_demand_forecast(
    spark: SparkSession, input_dir: str, month: date = DECEMBER
) -> DataFrame:
    """Forecast daily pickups per zone for ``month`` from trip history, calendar and weather."""
    return demand.zone_demand_forecast(InputStarSchema(spark, input_dir), month)


def _serve_selection(
    star: Star, model_store: FareModelStore, shared: SharedFareSplit | None
) -> tuple:
    """Return whether the selection needed training, its model metrics and a clear-weekday price."""
    selection_name = model_store.selection.name
    needs_training = not model_store.exists()
    try:
        model = model_store.load_or_train(star, shared)
    except NotEnoughDataError:
        return (
            selection_name,
            needs_training,
            fare_features(star, model_store.selection).count(),
            None,
            None,
            None,
        )
    probe_df = pricing.build_scenario_trips(star.spark).filter(
        "scenario = 'weekday_clear'"
    )
    price = model.price(probe_df).first().predicted_price
    return (
        selection_name,
        needs_training,
        model.frame_rows,
        model.name,
        model.test_r2,
        price,
    )
