"""Tests for model pipelines (small ensembles) and model accuracy (full-size ensembles)."""

import os
import time
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from meterhouse import Lake, Selection
from meterhouse.analytics.star import InputStarSchema
from meterhouse.cli import main
from meterhouse.errors import MissingInputError, NotEnoughDataError
from meterhouse.models import daily_revenue, fare, features
from meterhouse.models.fare import FareModelStore
from meterhouse.models.features import (
    DAILY_FEATURES,
    FARE_FEATURES,
    split_fare_features,
)
from meterhouse.models.training import compare, forest
from meterhouse.models.trees import TreeEnsemble
from meterhouse.plans.analysis import run_predictive_analysis
from meterhouse.queries import models, streams
from tests import awkward
from tests.builders import at, trip, write_inputs, write_side_table
from tests.checks import assert_same_rows, run_reference_sql, collect_records

CANDIDATE_MODELS = ["forest", "boosting", "subsampled_boosting"]


@pytest.fixture
def small_ensembles(monkeypatch):
    """Use small ensembles for tests that check pipeline behavior rather than accuracy."""

    def make_small_problem_factory(problem):
        return lambda: replace(
            problem,
            candidates={
                "forest": RandomForestRegressor(numTrees=3, maxDepth=2),
                "boosting": GBTRegressor(maxIter=4, maxDepth=3),
                "subsampled_boosting": GBTRegressor(
                    maxIter=2, maxDepth=2, subsamplingRate=0.8
                ),
            },
        )

    monkeypatch.setattr(
        fare, "fare_problem", make_small_problem_factory(fare.fare_problem())
    )
    daily_factory = make_small_problem_factory(daily_revenue.daily_revenue_problem())
    monkeypatch.setattr(daily_revenue, "daily_revenue_problem", daily_factory)


def rmse(errors):
    return np.sqrt((errors**2).mean())


def select_best_model(predictions, target):
    test_pdf = predictions[predictions.split == "test"]
    return min(
        CANDIDATE_MODELS,
        key=lambda name: rmse(test_pdf[f"pred_{name}"] - test_pdf[target]),
    )


@pytest.mark.usefixtures("small_ensembles")
class TestPlumbing:
    def test_training_examples_match_train_split_exactly(self, spark, city_dir):
        features_df = split_fare_features(InputStarSchema(spark, city_dir))
        actual = fare.fare_problem().examples(features_df).train.collect()
        expected = (
            features_df.where("split = 'train'")
            .select(*FARE_FEATURES, "total_amount")
            .collect()
        )
        assert sorted((*row.features.toArray(), row.label) for row in actual) == sorted(
            expected
        )

    def test_backdated_request_file_is_processed_exactly_once(
        self, spark, tmp_path, lake
    ):
        input_dir = write_inputs(
            tmp_path / "in", **{**awkward.EDGE_CASE_TABLES, "price_requests": None}
        )
        for request_id, days_old in enumerate([0, 31]):
            path = f"{input_dir}/price_requests.parquet/{request_id}.parquet"
            request = (request_id, "Yellow Cab", "Weekday", "Clear", 20, 1)
            write_side_table(path, "price_requests", [request])
            os.utime(path, (time.time() - days_old * 86_400,) * 2)
            quotes = streams.stream_price_quotes(spark, input_dir, lake.root)
        assert sorted(row.request_id for row in quotes.collect()) == [0, 1]

    def test_metrics_are_correct_and_predictions_are_independent_of_partitioning(
        self, spark, city_dir
    ):
        features_df = split_fare_features(InputStarSchema(spark, city_dir))
        first, second = (
            compare(fare.fare_problem(), features_df.repartition(n)) for n in (1, 7)
        )
        assert_same_rows(
            collect_records(first.predictions()), collect_records(second.predictions())
        )
        test_pdf = first.predictions().where("split = 'test'").toPandas()
        for name, score in first.scores.items():
            errors = test_pdf[f"pred_{name}"] - test_pdf.total_amount
            r2 = 1 - rmse(errors) ** 2 / test_pdf.total_amount.var(ddof=0)
            assert (score.r2, score.mae) == pytest.approx((r2, errors.abs().mean()))

    def test_best_fare_model_is_saved(self, spark, awkward_dir, lake):
        predictions_df = models.fare_model(spark, awkward_dir, lake.root)
        expected = run_reference_sql("fare_features", awkward_dir)
        assert_same_rows(collect_records(predictions_df.select(*expected[0])), expected)
        saved_model = FareModelStore(lake).load()
        pdf = saved_model.price(
            predictions_df.withColumnRenamed(f"pred_{saved_model.name}", "before")
        ).toPandas()
        assert list(pdf.predicted_price) == list(pdf.before)
        pdf = predictions_df.toPandas()
        assert (
            set(pdf.best_model)
            == {saved_model.name}
            == {select_best_model(pdf, "total_amount")}
        )

    def test_final_boosting_round_matches_full_model_errors(self, spark, city_dir):
        curve = models.fare_boosting_rounds(spark, city_dir).toPandas()
        predictions = models.fare_model(spark, city_dir).toPandas()
        errors = dict(
            list(
                (predictions.pred_boosting - predictions.total_amount).groupby(
                    predictions.split
                )
            )
        )
        expected = [
            4,
            rmse(errors["train"]),
            rmse(errors["test"]),
            errors["test"].abs().mean(),
        ]
        assert list(curve.iloc[-1, :4]) == pytest.approx(expected)
        assert curve.train_rmse.is_monotonic_decreasing
        assert list(curve.index[curve.is_best]) == [curve.test_rmse.idxmin()]

    def test_model_is_trained_once_per_selection_across_restarts(
        self, spark, city_dir, lake
    ):
        calls = models.fare_model_per_selection(spark, city_dir, lake.root).collect()
        assert [call.trained for call in calls] == [True, False, True, False, True]
        assert (calls[0][3:], calls[2][3:]) == (calls[1][3:], calls[3][3:])
        assert calls[0].frame_rows == calls[2].frame_rows + calls[4].frame_rows
        rerun_df = models.fare_model_per_selection(
            spark, city_dir, lake.root, ["Green Cab"]
        )
        assert rerun_df.collect() == [(1, "green", False, *calls[4][3:])]
        assert not FareModelStore(lake, Selection.of("green", [2024, 2025])).exists()

    def test_selection_without_trips_has_no_model(self, spark, empty_dir):
        calls = models.fare_model_per_selection(spark, empty_dir, choices=["green"])
        assert calls.collect() == [(1, "green", True, 0, None, None, None)]

    def test_daily_revenue_model_holds_out_20_percent_of_days(self, spark, city_dir):
        predictions = models.daily_revenue_model(spark, city_dir).toPandas()
        assert len(predictions) == len(
            run_reference_sql("daily_revenue_features", city_dir)
        )
        assert (predictions.split == "test").sum() == np.ceil(len(predictions) / 5)
        assert set(predictions.best_model) == {
            select_best_model(predictions, "total_revenue")
        }

    def test_infinite_feature_values_yield_finite_predictions(self, spark, tmp_path):
        days = [f"2025-03-{day:02d}" for day in range(1, 11)]
        weather = [(at(day), -np.inf, None, None, np.inf, None) for day in days]
        input_dir = write_inputs(
            tmp_path, yellow=map(trip, days), weather_daily=weather
        )
        predictions_df = models.daily_revenue_model(spark, input_dir)
        assert (
            predictions_df.select("pred_forest", "best_model").collect()
            == [(12.0, "forest")] * 10
        )

    def test_feature_importances_are_ranked_percentages(self, spark, city_dir):
        importances = models.daily_revenue_importances(spark, city_dir).toPandas()
        assert sorted(importances.feature) == sorted(DAILY_FEATURES)
        assert importances.importance_pct.sum() == pytest.approx(100)
        assert importances.importance_pct.is_monotonic_decreasing
        assert list(importances.importance_rank[importances.is_top3]) == [1, 2, 3]


@pytest.mark.parametrize(
    "query", [models.daily_revenue_model, models.fare_boosting_rounds]
)
def test_training_raises_on_empty_input(spark, empty_dir, query):
    with pytest.raises(NotEnoughDataError):
        query(spark, empty_dir)


def test_small_dataset_is_binned_without_dropping_rows(spark):
    feature_exprs = (
        f"double(id % {cardinality}) AS {name}"
        for cardinality, name in enumerate(FARE_FEATURES, 2)
    )
    split_expr = "if(id < 60000, 'train', 'test') AS split"
    df = spark.range(75_000).selectExpr(
        *feature_exprs, "double(id % 97) AS total_amount", split_expr
    )
    binned = fare.fare_problem().examples(df).pools
    assert binned.size == np.lcm.reduce(range(2, 9))
    assert sum(int(block.copies.sum()) for block in binned.blocks.collect()) == 60_000


def test_small_selections_share_one_split_and_use_binned_training(
    spark, tmp_path, lake, monkeypatch
):
    trips = [
        trip("2025-03-03", trip_distance=1.0 + n, total_amount=9.0 + n)
        for n in range(90)
    ]
    weather = [(at("2025-03-03"), 5.0, None, None, 0.0, None)]
    input_dir = write_inputs(
        tmp_path / "in", yellow=trips, green=trips[:30], weather_daily=weather
    )
    problem = replace(
        fare.fare_problem(), candidates={"forest": forest(trees=2, depth=2)}
    )
    split_spy = Mock(wraps=features.train_test_split)
    monkeypatch.setattr(features, "train_test_split", split_spy)
    monkeypatch.setattr(fare, "fare_problem", lambda: problem)
    first_run, second_run = (
        models.fare_model_per_selection(
            spark, input_dir, lake.root, ["all", "green"]
        ).collect()
        for _ in range(2)
    )
    assert [call[1:4] for call in first_run] == [
        ("all", True, 120),
        ("green", True, 30),
    ]
    assert [call[2:] for call in second_run] == [
        (False, *call[3:]) for call in first_run
    ]
    green_model = PipelineModel.load(
        FareModelStore(lake, Selection.of("green")).load().path
    )
    assert (split_spy.call_count, type(green_model.stages[-1])) == (1, TreeEnsemble)


def test_shared_split_matches_per_selection_splits(spark, awkward_dir):
    star = InputStarSchema(spark, awkward_dir)
    selections = [
        Selection.of("yellow"),
        Selection.of("green"),
        Selection.of("all", [2024]),
    ]
    shared_split = features.SharedFareSplit(star, selections)
    for selection in selections:
        expected = collect_records(split_fare_features(star, selection))
        assert_same_rows(collect_records(shared_split.rows(selection)), expected)
        assert shared_split.sizes(selection) == Counter(
            row["split"] for row in expected
        )


def test_missing_warehouse_or_model_raises(lake):
    with pytest.raises(MissingInputError, match="build the warehouse"):
        run_predictive_analysis(lake)
    with pytest.raises(MissingInputError, match="train the fare model"):
        FareModelStore(lake).load()


def test_demand_forecast_beats_zone_mean_baseline(spark, city_dir):
    forecast = models.zone_demand_forecast(spark, city_dir).toPandas()
    trips = pd.DataFrame(run_reference_sql("clean_trips", city_dir))
    train_zone_ids = trips[trips.trip_date < models.DECEMBER].pulocationid
    assert len(forecast) == 31 * train_zone_ids.nunique()
    assert forecast.actual_trips.sum() == trips.pulocationid.isin(
        train_zone_ids
    ).sum() - len(train_zone_ids)
    assert forecast.baseline_trips.sum() == pytest.approx(
        31 * len(train_zone_ids) / 334
    )
    baseline_error = rmse(forecast.baseline_trips - forecast.actual_trips)
    assert rmse(forecast.predicted_trips - forecast.actual_trips) < baseline_error


def test_demand_forecast_beats_baseline_by_10_percent_on_large_dataset(
    spark, large_city_dir
):
    forecast = models.zone_demand_forecast(spark, large_city_dir).toPandas()
    baseline_error = rmse(forecast.baseline_trips - forecast.actual_trips)
    assert (
        rmse(forecast.predicted_trips - forecast.actual_trips) <= 0.9 * baseline_error
    )


def test_demand_forecast_has_no_leakage_from_forecast_month(spark, tmp_path):
    train_trips = [trip(f"2025-11-{day:02d}") for day in range(1, 20)]
    holdout_trips = [trip("2025-12-03"), trip("2025-12-04", pulocationid=9)] * 50
    without_holdout_df, with_holdout_df = (
        models.zone_demand_forecast(spark, write_inputs(tmp_path / name, yellow=trips))
        for name, trips in {
            "quiet": train_trips,
            "busy": train_trips + holdout_trips,
        }.items()
    )
    assert_same_rows(
        collect_records(without_holdout_df.drop("actual_trips")),
        collect_records(with_holdout_df.drop("actual_trips")),
    )
    assert all(0 <= row.predicted_trips < 2 for row in with_holdout_df.collect())


@pytest.mark.slow
class TestAccuracy:
    """Accuracy tests for full-size models, trained once by the predictive analysis job."""

    @pytest.fixture(scope="class")
    @staticmethod
    def trained(spark, city_dir):
        lake = Lake(spark)
        models.run_predictive_analysis(spark, city_dir, lake.root)
        return lake

    @pytest.fixture(scope="class")
    @staticmethod
    def trips(city_dir):
        return pd.DataFrame(run_reference_sql("fare_features", city_dir))

    def test_best_models_meet_accuracy_thresholds_on_test_set(self, trained, trips):
        scores = trained.finding("model_scores").read().toPandas()
        best_r2 = scores[scores.is_best].set_index("target").r2
        assert dict(best_r2) == dict(scores.groupby("target").r2.max())
        assert best_r2["fare"] >= 0.7
        assert best_r2["daily_revenue"] >= 0.3
        fare_scores = scores[scores.target == "fare"]
        assert list(fare_scores.train_rows + fare_scores.test_rows) == [len(trips)] * 3
        baseline_mae = (trips.total_amount - trips.total_amount.mean()).abs().mean()
        assert fare_scores.mae.max() <= 0.4 * baseline_mae

    def test_analysis_results_are_saved(self, trained, city_dir, trips):
        for name in ("daily_revenue_statistics", "fare_statistics", "top_demand_zones"):
            assert_same_rows(
                collect_records(trained.finding(name).read()),
                run_reference_sql(name, city_dir),
            )
        assert trained.finding("daily_revenue_top_features").read().count() == 3
        assert trained.finding(
            "sampled_fare_statistics"
        ).read().first().sample_rows == len(trips)

    def test_day_of_week_features_are_important_for_daily_revenue(self, trained):
        importances = trained.finding("daily_revenue_importances").read()
        importance_pct = dict(importances.select("feature", "importance_pct").collect())
        assert (
            importance_pct["day_of_week_sin"]
            + importance_pct["day_of_week_cos"]
            + importance_pct["is_weekend"]
            >= 15
        )

    def test_scenario_fares_are_close_to_mean_of_similar_trips(
        self, spark, trained, city_dir, trips
    ):
        scenarios = models.fare_scenarios(spark, city_dir, trained.root)
        is_similar = trips.trip_distance.between(
            4.5, 5.5
        ) & trips.duration_minutes.between(18, 22)
        expected_fare = pytest.approx(trips[is_similar].total_amount.mean(), rel=0.2)
        assert list(map(tuple, scenarios.collect())) == [
            ("weekday_clear", 5, 20, 25, 0, 0, 0, 0, expected_fare),
            ("weekday_rain", 5, 20, 20, 1, 0, 0, 0, expected_fare),
            ("weekday_snow", 5, 20, -2, 0, 1, 0, 0, expected_fare),
            ("holiday", 5, 20, 25, 0, 0, 1, 0, expected_fare),
            ("weekend", 5, 20, 25, 0, 0, 0, 1, expected_fare),
        ]

    def test_price_correlates_with_distance_in_every_price_map(
        self, spark, trained, city_dir
    ):
        prices = models.zone_price_map(spark, city_dir, trained.root).toPandas()
        assert len(prices) == 9 * len(run_reference_sql("zone_profile", city_dir))
        for _, price_map in prices.groupby(["day_type", "weather"]):
            price = price_map.predicted_price
            assert price.corr(price_map.avg_distance) >= 0.85
            summary = price_map[["min_price", "mean_price", "max_price"]]
            assert np.allclose(summary, [price.min(), price.mean(), price.max()])
            assert np.allclose(
                price_map.price_ratio, (price - price.min()) / np.ptp(price)
            )

    def test_prices_command_requires_zone_coordinates(self, trained, city_dir, caplog):
        command = [
            "prices",
            "--lake",
            trained.root,
            "--day-types",
            "Holiday",
            "--weather",
            "Snowy",
        ]
        assert main(command) == 1
        assert "compute the zone coordinates first" in caplog.text
        assert main(["coordinates", "--input", city_dir, "--lake", trained.root]) == 0
        assert main(command) == 0
        counts_df = (
            trained.report("zone_price_map")
            .read()
            .groupBy("day_type", "weather")
            .count()
        )
        assert counts_df.collect() == [
            ("Holiday", "Snowy", len(run_reference_sql("zone_profile", city_dir)))
        ]

    def test_mean_predicted_fare_is_within_tolerance_in_high_volume_zones(
        self, spark, trained, city_dir, trips
    ):
        zone_errors = models.fare_error_by_zone(
            spark, city_dir, trained.root
        ).toPandas()
        assert (
            zone_errors.trips.sum()
            == trained.finding("scored_trips").read().count()
            == len(trips)
        )
        high_volume_zones = zone_errors[zone_errors.trips >= 100]
        assert np.allclose(
            high_volume_zones.mean_predicted, high_volume_zones.mean_actual, rtol=0.25
        )

    def test_every_request_gets_one_quote(self, spark, trained, city_dir):
        streams.stream_price_quotes(spark, city_dir, trained.root)
        quotes = streams.stream_price_quotes(spark, city_dir, trained.root)
        expected = run_reference_sql("price_request_features", city_dir)
        assert_same_rows(collect_records(quotes.drop("predicted_price")), expected)
        quotes = quotes.toPandas()
        assert quotes.predicted_price.isna().equals(quotes.trip_distance.isna())
        assert quotes.predicted_price.corr(quotes.trip_distance) >= 0.85
