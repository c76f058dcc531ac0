"""Tests for training tree ensembles on binned data. All trips are synthetic."""

import time
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor

from meterhouse.models import ensembles, fare, training, trees
from meterhouse.models.fare import fare_problem
from meterhouse.models.pooling import BinnedDataset
from meterhouse.models.training import RegressionProblem, compare, forest
from meterhouse.models.trees import ThresholdGrid, Tree, TreeEnsemble


@pytest.fixture
def problem(spark):
    candidates = {
        "forest": forest(trees=2, depth=3),
        "boosting": GBTRegressor(maxIter=3, maxDepth=3),
        "subsampled_boosting": GBTRegressor(maxIter=2, maxDepth=2, subsamplingRate=0.8),
    }
    return RegressionProblem(
        "fare", "price", ["miles", "degrees", "constant"], candidates
    )


@pytest.fixture(autouse=True)
def always_pooled(monkeypatch):
    monkeypatch.setattr(training, "_MIN_POOLED_ROWS", 1)
    monkeypatch.setattr(ensembles, "_TREES_AT_ONCE", 2)
    monkeypatch.setattr("meterhouse.models.pooling._MIN_ROWS_PER_TASK", 500)
    monkeypatch.setattr("meterhouse.models.pooling._ROWS_PER_BLOCK", 500)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    miles = rng.integers(1, 20, 2000) / 2
    degrees = rng.integers(-3, 4, 2000) * 1.0
    price = 3 * miles + 2 * abs(degrees) + rng.normal(size=2000).round(1)
    split = np.where(np.arange(2000) % 5, "train", "test")
    columns = {
        "miles": miles,
        "degrees": degrees,
        "constant": 1,
        "price": price,
        "split": split,
    }
    return spark.createDataFrame(pd.DataFrame(columns)).coalesce(1).cache()


def test_can_fit_accepts_fare_candidates_and_rejects_unsupported_params(spark):
    assert all(map(ensembles.can_fit, fare_problem().candidates.values()))
    assert not ensembles.can_fit(GBTRegressor(lossType="absolute"))
    assert not ensembles.can_fit(GBTRegressor(featureSubsetStrategy="0.8"))


def test_binning_preserves_totals_and_bin_count_as_input_grows(spark):
    for num_rows in (1000, 4000):
        df = spark.range(num_rows).selectExpr(
            "id / 7 AS miles", "double(id % 11) AS label"
        )
        blocks = BinnedDataset.of(df, ["miles"], num_rows, bins=16).blocks.collect()
        counts, sums = np.hstack([block.draw(1, False, 0, 0) for block in blocks])
        assert counts == pytest.approx([num_rows / 16] * 16, rel=0.05)
        assert (counts.sum(), sums.sum()) == (
            num_rows,
            sum(n % 11 for n in range(num_rows)),
        )


@pytest.mark.parametrize(
    ("rate", "replacing", "variance"), [(0.8, False, 160), (1, True, 1000)]
)
@pytest.mark.parametrize("label", ["id", "id % 2"])
def test_rows_within_a_bin_are_sampled_independently(
    spark, label, rate, replacing, variance
):
    df = spark.range(1000).selectExpr("1D AS miles", f"{label} AS label")
    [block] = BinnedDataset.of(df, ["miles"], 1000, bins=16).blocks.collect()
    counts, sums = np.hstack(
        [block.draw(rate, replacing, 42, tree_index) for tree_index in range(2000)]
    )
    assert counts.mean() == pytest.approx(1000 * rate, rel=0.005)
    assert counts.var() == pytest.approx(variance, rel=0.1)
    assert (sums / counts).std() > 0.005


@pytest.mark.parametrize("boosted", [True, False])
def test_binned_training_matches_spark_ml_without_sampling(problem, rows, boosted):
    estimator = (
        GBTRegressor(maxIter=5, maxDepth=3)
        if boosted
        else forest(3, 4).setBootstrap(False)
    )
    problem = replace(problem, candidates={"only": estimator})
    examples = problem.examples(rows)
    binned_model = problem.fit("only", examples)
    spark_model = estimator.fit(examples.train)
    assert isinstance(binned_model, TreeEnsemble)
    actual, expected = (
        [row.pred_only for row in model.transform(examples.test).collect()]
        for model in (binned_model, spark_model)
    )
    assert actual == pytest.approx(expected)
    assert binned_model.featureImportances.toArray() == pytest.approx(
        spark_model.featureImportances.toArray()
    )


def test_trains_on_single_row(spark, problem):
    data = [(1.0, 0.0, 1, 7.0, "train"), (2.0, 0.0, 1, 9.0, "test")]
    df = spark.createDataFrame(data, [*problem.features, "price", "split"]).coalesce(1)
    scores = compare(problem, df).scores
    assert scores["boosting"] == training.RegressionMetrics(mse=4, mae=2, r2=None)
    assert all(np.isfinite(score.mse) for score in scores.values())


def test_per_iteration_errors_match_spark_ml(problem, rows):
    examples = problem.examples(rows)
    binned_model = problem.fit("boosting", examples)
    spark_model = problem.candidates["boosting"].fit(examples.train)
    for loss in ("squared", "absolute"):
        expected = list(spark_model.evaluateEachIteration(examples.test, loss))
        assert binned_model.evaluateEachIteration(examples.test, loss) == pytest.approx(
            expected
        )


def test_predictions_are_unchanged_by_repartitioning_and_model_reload(
    problem, rows, tmp_path
):
    first, second = (compare(problem, rows.repartition(n)) for n in (1, 5))
    problem.pipeline(*second.models.values()).save(str(tmp_path / "model"))
    rescored_df = PipelineModel.load(str(tmp_path / "model")).transform(rows)
    columns = ["miles", "degrees", *(f"pred_{name}" for name in problem.candidates)]
    expected, actual = (
        sorted(df.select(columns).collect()) for df in (first.predicted, rescored_df)
    )
    assert np.allclose(actual, expected, rtol=1e-12)


@pytest.mark.parametrize("rate", [1, 0.8])
def test_boosting_scans_data_once_per_tree_batch(
    spark, problem, rows, monkeypatch, rate
):
    binned = problem.examples(rows).pools
    read_count = spark.sparkContext.accumulator(0)

    class ReadCountingBlock(type(binned.blocks.first())):
        def __setstate__(self, state):
            read_count.add(1)
            vars(self).update(state)

    def count_reads(block):
        read_count.add(1)
        return ReadCountingBlock(**vars(block))

    estimator = GBTRegressor(maxIter=4, maxDepth=2, subsamplingRate=rate, seed=1)
    batched_model = ensembles.fit(
        estimator, replace(binned, blocks=binned.blocks.map(count_reads))
    )
    assert read_count.value == 2 * binned.blocks.count()
    monkeypatch.setattr(ensembles, "_TREES_AT_ONCE", 1)
    unbatched_importances = ensembles.fit(
        estimator, binned
    ).featureImportances.toArray()
    assert batched_model.featureImportances.toArray() == pytest.approx(
        unbatched_importances, rel=1e-9
    )


def make_random_tree(rng, depth, num_features, thresholds):
    level_sizes = [2**level for level in range(depth)]
    levels = [
        (rng.integers(num_features, size=n), rng.choice(thresholds, n))
        for n in level_sizes
    ]
    return Tree(levels, rng.normal(size=2**depth))


@pytest.mark.parametrize("depth", [0, 3, 7])
def test_feature_bundling_preserves_per_feature_histograms(monkeypatch, depth):
    monkeypatch.setattr(ensembles, "_freeze_loaded_modules", lambda: None)
    rng = np.random.default_rng(depth)
    bins_per_feature = [2, 16, 2, 3, 2, 2]
    bins = np.array(
        [rng.integers(num_bins, size=500) for num_bins in bins_per_feature], np.uint8
    )
    totals = rng.integers(5, size=500), rng.normal(size=500)
    tree = make_random_tree(rng, depth, len(bins_per_feature), np.arange(3))
    [(_, actual)] = ensembles._build_histograms(
        [ensembles.Sample(bins, {0: totals})], {0: tree}, bins_per_feature
    )
    expected = np.zeros_like(actual)
    leaves = tree.leaves(bins.astype(float))
    for feature_bins, offset in zip(
        bins, np.cumsum(bins_per_feature) - bins_per_feature, strict=True
    ):
        for histogram, weights in zip(expected, totals, strict=True):
            np.add.at(histogram, (leaves, offset + feature_bins), weights)
    assert np.allclose(actual, expected)


@pytest.mark.parametrize("outlier", [None, 1e18])
def test_histogram_subtraction_builds_same_tree_with_less_aggregation(
    monkeypatch, outlier
):
    rng = np.random.default_rng(3)
    bins_per_feature = [32, 16, 2, 2]
    depth = 7
    bins = np.array(
        [rng.integers(num_bins, size=4000) for num_bins in bins_per_feature], np.uint8
    )
    totals = np.ones(4000), 9.0 + bins[0] + 5 * bins[2] + rng.normal(size=4000)
    totals[1][0] = outlier or totals[1][0]
    bundles = ensembles._bundle_features(bins, bins_per_feature, 64)
    build_histogram = ensembles._histogram
    expected = Tree([], np.zeros(1))
    for level in range(depth):
        full_histogram = build_histogram(
            bundles, totals, expected.leaves(bins), 2**level
        )
        features, split_bins, values, *_ = ensembles._find_best_splits(
            full_histogram, bins_per_feature
        )
        expected = Tree([*expected.levels, (features, split_bins)], values)
    monkeypatch.setattr(ensembles, "_histogram", Mock(wraps=build_histogram))
    (tree, _), leaves = ensembles._grow_single_tree(
        bins, bundles, totals, depth, bins_per_feature
    )
    unaffected_rows = (
        (leaves ^ leaves[0]) >> (depth - 1) > 0 if outlier else slice(None)
    )
    assert tree.values[leaves][unaffected_rows] == pytest.approx(
        expected.predict(bins)[unaffected_rows], rel=1e-9
    )
    rows_aggregated = sum(
        len(call.args[2]) for call in ensembles._histogram.call_args_list
    )
    assert rows_aggregated < 0.7 * 4000 * depth


def test_grid_cell_predictions_match_per_row_predictions(spark, monkeypatch):
    rng = np.random.default_rng(2)
    thresholds = np.array([-1.5, 0, 2, np.inf])
    random_trees = [make_random_tree(rng, depth, 2, thresholds) for depth in (1, 5, 8)]
    inputs = rng.integers(-8, 9, (3, 25_000)) / 2
    assert ThresholdGrid(random_trees, 3).cells(inputs)[0].shape == (3, 16)
    df = spark.createDataFrame(pd.DataFrame(inputs.T, columns=list("abc"))).coalesce(1)
    model = TreeEnsemble.of(random_trees, np.ones(3), "abc", "price")
    actual = [row.price for row in model.transform(df).collect()]
    assert actual == list(sum(tree.predict(inputs) for tree in random_trees))
    assert model.transform(df.where("a > 99")).collect() == []
    monkeypatch.setattr(trees, "_ROWS_AT_ONCE", 7_000)
    batches = list(trees._concat_batches(np.hsplit(inputs, 5)))
    assert [batch.shape[1] for batch in batches] == [10_000, 10_000, 5_000]
    assert np.array_equal(np.hstack(batches), inputs)


def test_staged_training_errors_are_computed_from_binned_data(problem, rows):
    examples = problem.examples(rows)
    actual = fare._compute_staged_errors(
        problem.fit("boosting", examples), replace(examples, train=None)
    )
    spark_model = problem.candidates["boosting"].fit(examples.train)
    expected = fare._compute_staged_errors(spark_model, replace(examples, pools=None))
    assert actual == [pytest.approx(list(errors), rel=1e-9) for errors in expected]


def with_read_counter(binned):
    read_count = binned.blocks.context.accumulator(0)

    def count_reads(block):
        read_count.add(1)
        return block

    return replace(binned, blocks=binned.blocks.map(count_reads)), read_count


def test_all_candidates_share_one_scan_of_binned_data(problem, rows, monkeypatch):
    examples = problem.examples(rows)
    binned, read_count = with_read_counter(examples.pools)
    monkeypatch.setattr(
        RegressionProblem, "examples", lambda *_: replace(examples, pools=binned)
    )
    compare(problem, rows)
    assert read_count.value == examples.pools.blocks.count()
    assert not binned.blocks.is_cached


def test_samples_for_next_tree_batch_are_prefetched(problem, rows, monkeypatch):
    source = problem.examples(rows).pools
    (binned, read_count), expected_reads = (
        with_read_counter(source),
        2 * source.blocks.count(),
    )
    original_grow = ensembles._grow_gathered

    def grow_after_prefetch(*args):
        deadline = time.monotonic() + 60
        while read_count.value < expected_reads:
            assert time.monotonic() < deadline
            time.sleep(0.05)
        return original_grow(*args)

    monkeypatch.setattr(ensembles, "_grow_gathered", grow_after_prefetch)
    ensembles.fit(
        GBTRegressor(maxIter=4, maxDepth=2, subsamplingRate=0.8, seed=1), binned
    )
    assert read_count.value == expected_reads


def test_distributed_training_matches_local_training_metrics(
    problem, rows, monkeypatch
):
    local_result = compare(problem, rows)
    monkeypatch.setattr(ensembles, "_MAX_GATHERED_POOLS", 0)
    monkeypatch.setattr("meterhouse.models.pooling._POOLS_PER_TASK", 50)
    test_pdf = compare(problem, rows).predicted.where("split = 'test'").toPandas()
    for name, score in local_result.scores.items():
        errors = test_pdf[f"pred_{name}"] - test_pdf.price
        r2 = 1 - (errors**2).mean() / test_pdf.price.var(ddof=0)
        assert (score.r2, score.mae) == pytest.approx(
            (r2, errors.abs().mean()), rel=1e-9
        )
