"""Training, model selection and persistence for the fare prediction model."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml import Model, PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.analytics.star import Star
from meterhouse.config import DEFAULT_SEED, DEFAULT_SELECTION, Selection
from meterhouse.execution import run_together
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.models.features import (
    FARE_FEATURES,
    SharedFareSplit,
    split_fare_features,
)
from meterhouse.models.training import (
    ModelComparison,
    TrainTestData,
    RegressionProblem,
    compare,
    forest,
)
from meterhouse.sources.dataset import Manifest, VersionedFolder, require_existing
from meterhouse.sources.lake import Lake


def fare_problem() -> RegressionProblem:
    """Define the regression problem for ``total_amount`` with its three candidate estimators."""
    candidates = {
        "forest": forest(trees=50, depth=10),
        "boosting": GBTRegressor(maxIter=100, stepSize=0.1, maxDepth=5),
        "subsampled_boosting": GBTRegressor(
            maxIter=150, stepSize=0.1, maxDepth=5, subsamplingRate=0.8
        ),
    }
    return RegressionProblem("fare", "total_amount", FARE_FEATURES, candidates)


@dataclass(frozen=True)
class FareModel:
    """A saved fare model with its path, candidate name and evaluation metadata."""

    path: str
    name: str
    test_r2: float | None
    frame_rows: int

    @cached_property
    def _pipeline(self) -> PipelineModel:
        return PipelineModel.load(self.path)

    def price(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to a batch or streaming DataFrame with the seven features."""
        prediction = F.col(f"pred_{self.name}").alias("predicted_price")
        return self._pipeline.transform(rows).select(*rows.columns, prediction)


class FareModelStore(VersionedFolder):
    """Versioned storage for the best fare model for a selection of taxi types and years."""

    def __init__(self, lake: Lake, selection: Selection = DEFAULT_SELECTION) -> None:
        years = "-".join(map(str, sorted(selection.years)))
        super().__init__(
            lake.spark, lake.path("models", f"fare-{selection.name}-{years}")
        )
        self.selection = selection

    def train(
        self,
        star: Star,
        seed: int = DEFAULT_SEED,
        shared: SharedFareSplit | None = None,
    ) -> ModelComparison:
        """Compare the candidates on the selected trips and save the best model.

        Pass ``shared`` to reuse one train/test split across selections trained concurrently.
        """
        problem = fare_problem()
        selection = self.selection
        if shared:
            comparison = compare(
                problem, shared.rows(selection), seed, shared.sizes(selection)
            )
        else:
            comparison = compare(
                problem, split_fare_features(star, selection, seed=seed), seed
            )
        best_name = comparison.best
        version = self.manifest().version
        commit = self.next_commit()
        comparison.problem.pipeline(comparison.models[best_name]).save(
            self.folder / commit
        )
        metadata = {
            "name": best_name,
            "test_r2": comparison.scores[best_name].r2,
            "frame_rows": comparison.train_rows + comparison.test_rows,
        }
        self.publish(Manifest(version + 1, [commit], notes=metadata))
        return comparison

    def load(self) -> FareModel:
        require_existing(self, advice="train the fare model first")
        manifest = self.manifest()
        return FareModel(self.folder / manifest.folders[0], **manifest.notes)

    def load_or_train(
        self, star: Star, shared: SharedFareSplit | None = None
    ) -> FareModel:
        """Load the saved model, training it first if none exists for this selection."""
        if not self.exists():
            self.train(star, shared=shared)
        return self.load()


def boosting_curve(star: Star, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the train and test errors of the ``boosting`` candidate after each iteration."""
    problem = fare_problem()
    data = problem.examples(split_fare_features(star, seed=seed), seed)
    model = problem.fit("boosting", data, seed)
    train_mse, test_mse, test_mae = _compute_staged_errors(model, data)
    train_rmse = [math.sqrt(mse) for mse in train_mse]
    test_rmse = [math.sqrt(mse) for mse in test_mse]
    best_round = test_rmse.index(min(test_rmse)) + 1
    curve = enumerate(zip(train_rmse, test_rmse, test_mae, strict=True), start=1)
    return create_local_dataframe(
        star.spark,
        [(round_no, *errors, round_no == best_round) for round_no, errors in curve],
        "round_no int, train_rmse double, test_rmse double, test_mae double, is_best boolean",
    )


def _compute_staged_errors(model: Model, data: TrainTestData) -> list[list[float]]:
    """Return the train MSE, test MSE and test MAE after each boosting iteration."""
    if data.pools:
        test_errors = model.errors_by_round(data.test, ["squared", "absolute"])
        return [model.training_errors_by_round(data.pools), *test_errors]
    evaluations = {
        "train_mse": partial(model.evaluateEachIteration, data.train, "squared"),
        "test_mse": partial(model.evaluateEachIteration, data.test, "squared"),
        "test_mae": partial(model.evaluateEachIteration, data.test, "absolute"),
    }
    return list(run_together(data.test.sparkSession, evaluations).values())
