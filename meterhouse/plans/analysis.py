"""The modelling jobs: the predictive analysis, and the price map and scored trips."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from meterhouse.analytics.fares import fare_statistics
from meterhouse.analytics.star import Star, StoredStar
from meterhouse.analytics.zones import top_demand_zones
from meterhouse.config import DEFAULT_SELECTION, Selection
from meterhouse.execution import format_preview, run_together
from meterhouse.models import pricing
from meterhouse.models.daily_revenue import compare_daily_revenue_models
from meterhouse.models.fare import FareModelStore
from meterhouse.models.features import (
    daily_revenue_statistics,
    fare_features,
    sampled_fare_statistics,
)
from meterhouse.session import materialize
from meterhouse.sources.lake import Lake

log = logging.getLogger(__name__)


def run_predictive_analysis(
    lake: Lake, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Train, compare and select the daily revenue and fare models; returns their test scores.

    Every finding is logged and stored in the lake's analysis area, and the best fare model is kept
    under ``selection``. The warehouse is only read.
    """
    star = StoredStar(lake)

    def report(name: str, finding: DataFrame) -> DataFrame:
        stored = lake.finding(name).replace(finding)
        log.info("%s:\n%s", name, format_preview(stored))
        return stored

    def describe(analysis: Callable[[Star], DataFrame]) -> DataFrame:
        return report(analysis.__name__, analysis(star))

    def model_daily_revenue() -> DataFrame:
        comparison = compare_daily_revenue_models(star)
        importances = report("daily_revenue_importances", comparison.importances())
        report("daily_revenue_top_features", importances.filter("is_top3"))
        return comparison.scoreboard()

    def model_fares() -> DataFrame:
        store = FareModelStore(lake, selection)
        comparison = store.train(star)
        report(
            "fare_scenarios",
            store.load().price(pricing.build_scenario_trips(lake.spark)),
        )
        return comparison.scoreboard()

    descriptions = (
        daily_revenue_statistics,
        fare_statistics,
        sampled_fare_statistics,
        top_demand_zones,
    )
    steps = {
        analysis.__name__: partial(describe, analysis) for analysis in descriptions
    }
    done = run_together(
        lake.spark, {"daily": model_daily_revenue, "fare": model_fares, **steps}
    )
    return report("model_scores", done["daily"].unionByName(done["fare"]))


def build_price_map(
    star: Star,
    lake: Lake,
    selection: Selection = DEFAULT_SELECTION,
    day_types: Sequence[str] = pricing.DAY_CHOICES,
    weathers: Sequence[str] = pricing.WEATHER_CHOICES,
    temperature: float = pricing.DEFAULT_TEMPERATURE,
) -> DataFrame:
    """Price each zone's typical trip with the selection's fare model, training it if it has none.

    The zones are looked up first, so that absent coordinates fail before any training starts.
    Their typical trips are then computed beside the training, and only once.
    """
    steps = {
        "profile": partial(materialize, pricing.zone_profile(star, selection)),
        "model": partial(FareModelStore(lake, selection).load_or_train, star),
    }
    profile, model = run_together(lake.spark, steps).values()
    return pricing.zone_price_map(profile, model, day_types, weathers, temperature)


def score_trips(
    star: Star, lake: Lake, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Price every modelled trip with the stored fare model, store the result and read it back."""
    model = FareModelStore(lake, selection).load()
    priced = model.price(fare_features(star, selection, keep=["pulocationid"]))
    return lake.finding("scored_trips").replace(priced)
