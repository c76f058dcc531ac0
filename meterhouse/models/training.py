"""Train several tree ensembles on the same data and select the best on a held-out test set."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.config import DEFAULT_SEED
from meterhouse.errors import NotEnoughDataError
from meterhouse.execution import run_together
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.models import ensembles
from meterhouse.models.pooling import BinnedDataset
from meterhouse.models.trees import TreeEnsemble
from meterhouse.operators.sampling import with_random_key
from meterhouse.session import materialize

log = logging.getLogger(__name__)

_MAX_BINS = 128
_MIN_ROWS_PER_TASK = 32_000
_MAX_ROWS_PER_TASK = 2_000_000
# Binned training is faster at any size: Spark ML runs a job per tree level even on tiny inputs.
_MIN_POOLED_ROWS = 1
# With more features, few rows share the same combination of bins.
_MAX_POOLED_FEATURES = 8


def forest(trees: int, depth: int) -> RandomForestRegressor:
    """Create a random forest regressor that considers all features at every split.

    Caching node IDs makes passes over the data cheap. The low memory limit trades extra passes
    for smaller histograms, so several forests can train concurrently in a small heap.
    """
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        maxMemoryInMB=16,
    )


@dataclass(frozen=True)
class RegressionProblem:
    """A regression target, its features, and the candidate estimators in order of preference.

    Input data must contain the features, the target and a ``split`` column ('train' or 'test').
    """

    name: str
    target: str
    features: Sequence[str]
    candidates: Mapping[str, Estimator]

    @property
    def inputs(self) -> list[str]:
        """Names of the preprocessed feature columns that :meth:`pipeline` adds for the trees."""
        return [f"{name}_input" for name in self.features]

    def pipeline(self, *models: Model) -> PipelineModel:
        """Build a pipeline that assembles the feature vector and applies ``models``.

        Trees reject infinite values, so infinities are replaced with +/-1e300 first.
        """
        input_cols = self.inputs
        exprs = (
            f"if(abs({n}) = double('inf'), sign({n}) * 1e300, {n})"
            for n in self.features
        )
        columns = ", ".join(
            f"{sql} AS {name}" for sql, name in zip(exprs, input_cols, strict=True)
        )
        replace_infinities = SQLTransformer(
            statement=f"SELECT *, {columns} FROM __THIS__"
        )
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return PipelineModel([replace_infinities, assembler, *models])

    def examples(
        self,
        rows: DataFrame,
        seed: int = DEFAULT_SEED,
        split_counts: Mapping[str, int] | None = None,
    ) -> TrainTestData:
        """Prepare the training and test sets. Raise ``NotEnoughDataError`` if either is empty.

        Pass ``split_counts``, the row count of each non-empty split, to avoid recounting.
        """
        split_counts = (
            dict(rows.groupBy("split").count().collect())
            if split_counts is None
            else split_counts
        )
        for split in ("train", "test"):
            if split not in split_counts:
                raise NotEnoughDataError(
                    f"the {self.name} model has no rows to {split} on"
                )
        if self._is_worth_pooling(split_counts["train"]):
            return self._pooled_examples(rows, split_counts)
        columns = [*self.features, self.target]
        # Sampling is seeded per task, so partitioning and row order must depend only on the data.
        train_df = (
            with_random_key(
                rows.filter("split = 'train'").select(*columns), seed, "layout"
            )
            .repartition(_task_count(split_counts["train"]), "lot")
            .sortWithinPartitions("lot", *columns)
        )
        train_df, test_df = (
            self.pipeline()
            .transform(df)
            .select("features", F.col(self.target).alias("label"))
            for df in (train_df, rows.filter("split = 'test'"))
        )
        return TrainTestData(
            materialize(train_df), test_df, split_counts["train"], split_counts["test"]
        )

    def fit(
        self, candidate: str, data: TrainTestData, seed: int = DEFAULT_SEED
    ) -> Model:
        """Train one candidate, using ``pred_<candidate>`` as its prediction column."""
        estimator = self.candidates[candidate].setParams(
            predictionCol=f"pred_{candidate}", maxBins=_MAX_BINS, seed=seed
        )
        if data.pools:
            return ensembles.fit(estimator, data.pools)
        return estimator.fit(data.train)

    def _is_worth_pooling(self, train_rows: int) -> bool:
        return (
            train_rows >= _MIN_POOLED_ROWS
            and len(self.features) <= _MAX_POOLED_FEATURES
            and all(map(ensembles.can_fit, self.candidates.values()))
        )

    def _pooled_examples(
        self, rows: DataFrame, split_counts: Mapping[str, int]
    ) -> TrainTestData:
        assembled_df = self.pipeline().transform(rows)
        label = F.col(self.target).alias("label")
        train_df, test_df = (
            assembled_df.filter(F.col("split") == split).select(
                "features", label, *self.inputs
            )
            for split in ("train", "test")
        )
        binned_train = BinnedDataset.of(
            train_df, self.inputs, split_counts["train"], _MAX_BINS
        )
        return TrainTestData(
            train_df, test_df, split_counts["train"], split_counts["test"], binned_train
        )


@dataclass(frozen=True)
class TrainTestData:
    """Training and test sets with ``features`` and ``label`` columns, and their row counts.

    If the candidates support it, ``pools`` holds the binned training set for faster training.
    """

    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int
    pools: BinnedDataset | None = None

    def pool_test_rows(self) -> BinnedDataset:
        """Bin the test set using the bin edges of the training set."""
        return BinnedDataset.cut_at(
            self.pools.edges, self.test, self.pools.features, self.test_rows
        )


@dataclass(frozen=True)
class RegressionMetrics:
    """Test set metrics. ``r2`` is None if the target has zero variance."""

    mse: float
    mae: float
    r2: float | None


@dataclass(frozen=True)
class ModelComparison:
    """The trained candidate models of a problem, with their predictions and test metrics."""

    problem: RegressionProblem
    models: Mapping[str, Model]
    predicted: DataFrame
    scores: Mapping[str, RegressionMetrics]
    train_rows: int
    test_rows: int

    @property
    def best(self) -> str:
        """Name of the candidate with the lowest MSE (equivalently, the highest R squared)."""
        return min(self.scores, key=lambda name: self.scores[name].mse)

    def predictions(self) -> DataFrame:
        """Return the input rows with every candidate's prediction and a ``best_model`` column."""
        return self.predicted.withColumn("best_model", F.lit(self.best))

    def scoreboard(self) -> DataFrame:
        """Return one row per candidate with row counts, test metrics and an ``is_best`` flag."""
        row_counts = (self.train_rows + self.test_rows, self.train_rows, self.test_rows)
        return create_local_dataframe(
            self.predicted.sparkSession,
            [
                (
                    self.problem.name,
                    name,
                    *row_counts,
                    score.r2,
                    score.mae,
                    name == self.best,
                )
                for name, score in self.scores.items()
            ],
            "target string, model string, frame_rows bigint, train_rows bigint, test_rows bigint, "
            "r2 double, mae double, is_best boolean",
        )

    def importances(self) -> DataFrame:
        """Return the best model's feature importances as percentages, in descending order."""
        weights = self.models[self.best].featureImportances.toArray().tolist()
        pairs = zip(self.problem.features, weights, strict=True)
        ranked = enumerate(sorted(pairs, key=lambda pair: (-pair[1], pair[0])), start=1)
        return create_local_dataframe(
            self.predicted.sparkSession,
            [
                (name, self.best, 100 * weight, rank, rank <= 3)
                for rank, (name, weight) in ranked
            ],
            "feature string, model string, importance_pct double, importance_rank int, "
            "is_top3 boolean",
        )


def compare(
    problem: RegressionProblem,
    rows: DataFrame,
    seed: int = DEFAULT_SEED,
    split_counts: Mapping[str, int] | None = None,
) -> ModelComparison:
    """Train all candidates concurrently and evaluate them. ``rows`` should be materialized."""
    data = problem.examples(rows, seed, split_counts)
    fit_steps = {
        name: partial(problem.fit, name, data, seed) for name in problem.candidates
    }
    train_models = partial(run_together, rows.sparkSession, fit_steps)
    if data.pools:
        with data.pools.cached():
            split_steps = {"train": train_models, "test": data.pool_test_rows}
            models, binned_test = run_together(rows.sparkSession, split_steps).values()
    else:
        models, binned_test = train_models(), None
    predicted = problem.pipeline(*models.values()).transform(rows)
    predicted = predicted.select(*rows.columns, *(f"pred_{name}" for name in models))
    if binned_test:
        scores = _evaluate_binned(rows.sparkSession, models, binned_test)
    else:
        scores = _evaluate_candidates(problem, predicted.filter("split = 'test'"))
    for name, score in scores.items():
        log.info(
            "%s model %s: test R2 %s, MAE %.2f", problem.name, name, score.r2, score.mae
        )
    return ModelComparison(
        problem, models, predicted, scores, data.train_rows, data.test_rows
    )


def _task_count(rows: int) -> int:
    """Choose the task count. Each tree level is a job, so task count and size both grow with ``rows``."""
    return math.ceil(
        max(math.sqrt(rows / _MIN_ROWS_PER_TASK), rows / _MAX_ROWS_PER_TASK)
    )


def _evaluate_candidates(
    problem: RegressionProblem, predicted: DataFrame
) -> dict[str, RegressionMetrics]:
    def build_metrics_struct(candidate: str) -> Column:
        error = F.col(f"pred_{candidate}") - F.col(problem.target)
        mse = F.avg(error * error)
        r2 = 1 - F.try_divide(mse, F.var_pop(problem.target))
        return F.struct(mse, F.avg(F.abs(error)), r2).alias(candidate)

    scores = predicted.agg(*map(build_metrics_struct, problem.candidates)).first()
    return {
        candidate: RegressionMetrics(*scores[candidate])
        for candidate in problem.candidates
    }


def _evaluate_binned(
    spark: SparkSession, models: Mapping[str, TreeEnsemble], pools: BinnedDataset
) -> dict[str, RegressionMetrics]:
    """Evaluate the models on the full test set, predicting once per distinct bin combination."""
    steps = {name: partial(model.errors, pools) for name, model in models.items()}
    errors = run_together(spark, steps)
    variance = pools.variance()
    return {
        name: RegressionMetrics(mse, mae, 1 - mse / variance if variance else None)
        for name, (mse, mae) in errors.items()
    }
