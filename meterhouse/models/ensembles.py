"""Random forests and gradient-boosted trees on binned data, configured by a Spark ML estimator.

A pool is a group of rows with the same bin for every feature. Spark ML could train on pools as
weighted rows, but would then sample whole pools. Here each tree samples individual rows within
their partitions, one scan serves a batch of trees, and only per-pool aggregates are passed on. If
these fit in one task, that task trains the whole batch, since launching a job takes longer than
computing a tree level. Otherwise, each level is a distributed aggregation by node and bin, with
the task count scaled to the number of pools. In both cases, the remaining cores sample the next
batch concurrently.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import zip_longest

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import SparkSession

from meterhouse.execution import run_together
from meterhouse.models.pooling import BinnedBlock, BinnedDataset
from meterhouse.models.trees import Tree, TreeEnsemble, descend_one_level

# A tree that splits on bin indices, and its gain (squared error reduction) per feature.
FittedTree = tuple[Tree, np.ndarray]
# Each pool's combined bin index for a group of features, and the bin count of each feature.
FeatureBundle = tuple[np.ndarray, list[int]]

_TREES_AT_ONCE = 10
# Each pool takes about 200 bytes in the training task, including aggregates for a batch of trees.
_MAX_GATHERED_POOLS = 2_000_000
# Gains within this relative tolerance are tied, so summation order does not decide the split.
_TIE_TOLERANCE = 1e-9
# Histogram subtraction loses too much precision above this ratio of subtracted sum to remainder.
_MAX_SUBTRACTED_RATIO = 1e4
_REQUIRED_SETTINGS = {
    "featureSubsetStrategy": "all",
    "lossType": "squared",
    "minInfoGain": 0,
    "minInstancesPerNode": 1,
    "minWeightFractionPerNode": 0,
    "validationIndicatorCol": None,
    "weightCol": None,
}


@dataclass(frozen=True)
class Sample:
    """Bin indices, running predictions and per-tree sample aggregates for a set of pools.

    ``draws`` maps each tree index to the sampled row count and label sum of each pool.
    """

    bins: np.ndarray
    draws: dict[int, tuple[np.ndarray, np.ndarray]]
    predicted: np.ndarray | float = 0.0

    def after(self, trees: Sequence[Tree]) -> Sample:
        """Return a copy with the predictions of ``trees`` added to ``predicted``."""
        predictions = sum((tree.predict(self.bins) for tree in trees), self.predicted)
        return replace(self, predicted=predictions)

    def left_for(self, number: int, trees: Sequence[Tree]) -> Sample:
        """Return the sample for tree ``number``, with residual sums after applying ``trees``."""
        counts, sums = self.draws[number]
        return Sample(
            self.bins, {number: (counts, sums - counts * self.after(trees).predicted)}
        )


def can_fit(estimator: Estimator) -> bool:
    """Return whether :func:`fit` supports the estimator and its parameters."""
    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    return (
        isinstance(estimator, (GBTRegressor, RandomForestRegressor))
        and settings["maxDepth"] > 0
        and all(
            settings.get(name, value) == value
            for name, value in _REQUIRED_SETTINGS.items()
        )
    )


def fit(
    estimator: GBTRegressor | RandomForestRegressor, pools: BinnedDataset
) -> TreeEnsemble:
    """Train the ensemble configured by ``estimator`` on all rows of ``pools``."""
    fitted = (
        _fit_gradient_boosting
        if isinstance(estimator, GBTRegressor)
        else _fit_random_forest
    )(estimator, pools)
    edges = np.full((len(pools.edges), max(pools.widths)), np.inf)
    for padded_edges, feature_edges in zip(edges, pools.edges, strict=True):
        padded_edges[: len(feature_edges)] = feature_edges
    trees = (
        Tree(
            [(features, edges[features, bins]) for features, bins in tree.levels],
            tree.values,
        )
        for tree, _ in fitted
    )
    gains = sum(gains for _, gains in fitted)
    return TreeEnsemble.of(trees, gains, pools.features, estimator.getPredictionCol())


def _fit_random_forest(
    forest: RandomForestRegressor, pools: BinnedDataset
) -> list[FittedTree]:
    num_trees = forest.getNumTrees()
    depth = forest.getMaxDepth()
    sampling_params = (
        forest.getSubsamplingRate(),
        forest.getBootstrap(),
        forest.getSeed(),
    )

    def grow_batch(
        samples: RDD[Sample], numbers: range, _: Sequence[Tree]
    ) -> list[FittedTree]:
        grow_fn = _grow_gathered if _can_collect(pools) else _grow_trees
        return grow_fn(samples, numbers, depth, pools.widths)

    fitted = _sample_and_grow_trees(
        pools, num_trees, sampling_params, grow_batch, boosted=False
    )
    return [
        (_scale_tree(tree, 1 / num_trees), gains / (gains.sum() or 1))
        for tree, gains in fitted
    ]


def _fit_gradient_boosting(
    boosting: GBTRegressor, pools: BinnedDataset
) -> list[FittedTree]:
    sampling_params = (boosting.getSubsamplingRate(), False, boosting.getSeed())
    depth = boosting.getMaxDepth()
    step = partial(_to_boosting_step, rate=boosting.getStepSize())

    def grow_batch(
        samples: RDD[Sample], numbers: range, unseen: Sequence[Tree]
    ) -> list[FittedTree]:
        if _can_collect(pools):
            return _grow_gathered(samples, numbers, depth, pools.widths, step, unseen)
        fitted = []
        for tree_idx in numbers:
            pending_trees = [*unseen, *(tree for tree, _ in fitted)]
            residuals = samples.map(
                partial(Sample.left_for, number=tree_idx, trees=pending_trees)
            )
            with _cached(residuals):
                fitted.append(
                    step(
                        tree_idx,
                        *_grow_trees(residuals, [tree_idx], depth, pools.widths),
                    )
                )
        return fitted

    return _sample_and_grow_trees(
        pools, boosting.getMaxIter(), sampling_params, grow_batch, boosted=True
    )


def _to_boosting_step(number: int, grown: FittedTree, rate: float) -> FittedTree:
    """Scale a tree as Spark ML does: the first fits the labels, the rest the negative gradient."""
    (tree, gains), (gradient_scale, step_size) = grown, (2, rate) if number else (1, 1)
    return _scale_tree(tree, gradient_scale * step_size), gains * gradient_scale**2


def _can_collect(pools: BinnedDataset) -> bool:
    return pools.size <= _MAX_GATHERED_POOLS


def _sample_and_grow_trees(
    pools: BinnedDataset,
    size: int,
    draw: tuple[float, bool, int],
    grow: Callable[[RDD[Sample], range, Sequence[Tree]], list[FittedTree]],
    boosted: bool,
) -> list[FittedTree]:
    """Grow ``size`` trees in batches, sampling the next batch while the current one trains.

    When ``boosted``, the samples' predictions therefore lag one batch behind, so the trees of that
    batch are also passed to ``grow``.
    """
    batches, fitted, num_applied = _batch_tree_indices(size), [], 0
    with ExitStack() as stack:

        def materialize_samples(numbers: range, trees: Sequence[Tree]) -> RDD[Sample]:
            sample_fn = partial(
                _sample_partition, numbers=numbers, draw=draw, trees=trees
            )
            samples = stack.enter_context(
                _cached(pools.blocks.mapPartitions(sample_fn))
            )
            # Count in the JVM, since RDD.count would send every sample to a second Python worker.
            samples._jrdd.count()
            return samples

        samples = materialize_samples(batches[0], [])
        for batch, next_batch in zip_longest(batches, batches[1:]):
            trees = [tree for tree, _ in fitted] if boosted else []
            steps = {
                "grow": partial(
                    grow, samples.coalesce(pools.tasks), batch, trees[num_applied:]
                )
            }
            if next_batch:
                steps["draw"] = partial(materialize_samples, next_batch, trees)
            results = run_together(SparkSession.active(), steps)
            samples.unpersist()
            fitted += results["grow"]
            samples, num_applied = results.get("draw"), len(trees)
    return fitted


def _grow_trees(
    samples: RDD[Sample], numbers: Sequence[int], depth: int, widths: Sequence[int]
) -> list[FittedTree]:
    """Grow trees level by level. Only a single tree's small histogram is reduced on the driver."""
    trees = dict.fromkeys(numbers, Tree((), np.zeros(1)))
    gains = {tree_idx: np.zeros(len(widths)) for tree_idx in numbers}
    find_splits = partial(_find_best_splits, widths=widths)
    for _ in range(depth):
        histograms = samples.mapPartitions(
            partial(_build_histograms, trees=dict(trees), widths=widths)
        )
        if len(numbers) == 1:
            tree_idx, histogram = histograms.reduce(lambda a, b: (a[0], a[1] + b[1]))
            splits = [(tree_idx, find_splits(histogram))]
        else:
            splits = (
                histograms.reduceByKey(np.add, len(numbers))
                .mapValues(find_splits)
                .collect()
            )
        for tree_idx, (features, bins, values, _, gain) in splits:
            trees[tree_idx] = Tree((*trees[tree_idx].levels, (features, bins)), values)
            gains[tree_idx] += np.bincount(features, gain, len(widths))
    return [(trees[tree_idx], gains[tree_idx]) for tree_idx in numbers]


def _grow_gathered(
    samples: RDD[Sample],
    numbers: Sequence[int],
    depth: int,
    widths: Sequence[int],
    step: Callable[[int, FittedTree], FittedTree] | None = None,
    unseen: Sequence[Tree] = (),
) -> list[FittedTree]:
    """Grow trees in a single task. With a boosting ``step``, each fits the current residuals."""

    def grow_in_partition(partition: Iterable[Sample]) -> Iterator[FittedTree]:
        _freeze_loaded_modules()
        partition = [sample.after(unseen) for sample in partition]
        bins = np.hstack([sample.bins for sample in partition])
        predictions = np.hstack(
            [np.broadcast_to(s.predicted, s.bins.shape[1]) for s in partition]
        )
        bundles = _bundle_features(bins, widths, 2 ** (depth - 1))
        for tree_idx in numbers:
            tree_totals = zip(
                *(sample.draws[tree_idx] for sample in partition), strict=True
            )
            counts, sums = (
                np.concatenate(totals, dtype=float) for totals in tree_totals
            )
            fitted_tree, leaves = _grow_single_tree(
                bins, bundles, (counts, sums - counts * predictions), depth, widths
            )
            if step:
                fitted_tree = step(tree_idx, fitted_tree)
                predictions += fitted_tree[0].values.take(leaves)
            yield fitted_tree

    return samples.coalesce(1).mapPartitions(grow_in_partition).collect()


def _grow_single_tree(
    bins: np.ndarray,
    bundles: Sequence[FeatureBundle],
    totals: Sequence[np.ndarray],
    depth: int,
    widths: Sequence[int],
) -> tuple[FittedTree, np.ndarray]:
    """Fit a tree to the per-pool ``totals`` and return it with each pool's leaf index."""
    levels = []
    gains = np.zeros(len(widths))
    nodes = np.zeros(bins.shape[1], np.uint8)
    histogram = _histogram(bundles, totals, nodes, 1)
    for level in range(1, depth + 1):
        features, split_bins, values, row_counts, gain = _find_best_splits(
            histogram, widths
        )
        levels.append((features, split_bins))
        gains += np.bincount(features, gain, len(widths))
        nodes = descend_one_level(nodes, features, split_bins.astype(bins.dtype), bins)
        if level < depth:
            histogram = _build_child_histograms(
                histogram,
                _select_siblings_to_aggregate(row_counts, values),
                bundles,
                totals,
                nodes,
            )
    return (Tree(levels, values), gains), nodes


def _select_siblings_to_aggregate(rows: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return a mask selecting one node of each sibling pair to aggregate directly.

    Prefer the node with fewer rows, unless subtracting its sum would lose too much precision.
    """
    sums = abs(rows * means)
    siblings = np.arange(len(rows)) ^ 1
    cost = np.where(sums / _MAX_SUBTRACTED_RATIO > sums[siblings], np.inf, rows)
    use_right = cost[1::2] < cost[::2]
    return np.stack([~use_right, use_right], axis=1).ravel()


def _build_child_histograms(
    parents: np.ndarray,
    aggregate_mask: np.ndarray,
    bundles: Sequence[FeatureBundle],
    totals: Sequence[np.ndarray],
    nodes: np.ndarray,
) -> np.ndarray:
    """Aggregate nodes in ``aggregate_mask`` and derive their siblings by histogram subtraction."""
    pool_indices = np.flatnonzero(aggregate_mask.take(nodes))
    aggregated = _histogram(
        [(codes.take(pool_indices), shape) for codes, shape in bundles],
        [total.take(pool_indices) for total in totals],
        nodes.take(pool_indices) >> 1,
        parents.shape[1],
    )
    siblings = parents - aggregated
    siblings[1, siblings[0] == 0] = 0
    children = siblings.repeat(2, axis=1)
    children[:, aggregate_mask] = aggregated
    return children


def _sample_partition(
    blocks: Iterable[BinnedBlock],
    numbers: Sequence[int],
    draw: tuple[float, bool, int],
    trees: Sequence[Tree],
) -> Iterator[Sample]:
    """Yield one sample covering all pools in a partition, reading one block at a time."""
    _freeze_loaded_modules()
    rate, with_replacement, _ = draw
    # Without bootstrapping or subsampling, all trees reuse the first tree's aggregates.
    trees_to_sample = numbers if with_replacement or rate < 1 else numbers[:1]
    bins = []
    block_totals = {tree_idx: [] for tree_idx in trees_to_sample}
    tree_totals = {}
    for block in blocks:
        bins.append(block.bins)
        for tree_idx in trees_to_sample:
            block_totals[tree_idx].append(block.draw(*draw, tree_idx))
    if bins:
        for tree_idx in trees_to_sample:
            counts, sums = np.hstack(block_totals.pop(tree_idx))
            tree_totals[tree_idx] = (
                counts.astype(np.min_scalar_type(int(counts.max()))),
                sums,
            )
        shared_totals = dict.fromkeys(numbers, tree_totals[numbers[0]])
        yield Sample(np.hstack(bins), shared_totals | tree_totals).after(trees)


def _build_histograms(
    samples: Iterable[Sample], trees: dict[int, Tree], widths: Sequence[int]
) -> Iterable[tuple[int, np.ndarray]]:
    """Return each tree's row counts and sums by leaf and bin, concatenated across features."""
    _freeze_loaded_modules()
    histograms = {
        i: np.zeros((2, len(tree.values), sum(widths))) for i, tree in trees.items()
    }
    for sample in samples:
        bundles = _bundle_features(
            sample.bins, widths, max(len(tree.values) for tree in trees.values())
        )
        for tree_idx, (counts, sums) in sample.draws.items():
            tree, totals = trees[tree_idx], (counts.astype(float), sums)
            leaves = tree.leaves(sample.bins)
            histograms[tree_idx] += _histogram(
                bundles, totals, leaves, len(tree.values)
            )
    return histograms.items()


def _histogram(
    bundles: Sequence[FeatureBundle],
    totals: Sequence[np.ndarray],
    nodes: np.ndarray,
    size: int,
) -> np.ndarray:
    """Sum the per-pool ``totals`` by bin for each of ``size`` nodes."""
    feature_histograms = []
    for codes, shape in bundles:
        flat_indices = codes.astype(np.intp)
        if size > 1:
            flat_indices += np.multiply(nodes, math.prod(shape), dtype=np.intp)
        joint = np.stack(
            [np.bincount(flat_indices, t, size * math.prod(shape)) for t in totals]
        )
        feature_histograms += _marginal_histograms(joint.reshape(2, size, -1), shape)
    return np.concatenate(feature_histograms, axis=2)


def _bundle_features(
    bins: np.ndarray, widths: Sequence[int], nodes: int
) -> list[FeatureBundle]:
    """Encode adjacent features as a combined bin index.

    Bins per bundle are capped at the pools per node or the largest feature's bin count, if greater.
    """
    bundles = []
    max_bins = max(*widths, bins.shape[1] // nodes)
    for feature_bins, width in zip(bins, widths, strict=True):
        if bundles and math.prod(bundles[-1][1]) * width <= max_bins:
            codes, shape = bundles.pop()
            bundles.append(
                (
                    codes.astype(np.min_scalar_type(max_bins)) * width + feature_bins,
                    [*shape, width],
                )
            )
        else:
            bundles.append((feature_bins, [width]))
    return bundles


def _marginal_histograms(
    joint: np.ndarray, shape: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield each feature's marginal histogram from a bundle's joint histogram."""
    for width in shape:
        cells = joint.reshape(*joint.shape[:2], width, -1)
        yield np.einsum("tnbr->tnb", cells)
        joint = np.einsum("tnbr->tnr", cells)


@cache
def _freeze_loaded_modules() -> None:
    """Exclude loaded modules from post-task GC, which otherwise takes longer than a tree level."""
    gc.collect()
    gc.freeze()


def _find_best_splits(
    histogram: np.ndarray, widths: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return each leaf's best split: feature, split bin, child means, child row counts and gain.

    Bins up to and including the split bin go left. If no split has positive gain, all bins of the
    first feature go left.
    """
    cumulative = [
        hist.cumsum(axis=2) for hist in _split_histogram_by_feature(histogram, widths)
    ]
    left = np.concatenate(cumulative, axis=2)
    right = np.concatenate([hist[:, :, -1:] - hist for hist in cumulative], axis=2)
    means = np.stack(
        [child[1] / np.maximum(child[0], 1) for child in (left, right)], axis=2
    )
    weights = left[0] * right[0] / np.maximum(left[0] + right[0], 1)
    gains = np.where(weights > 0, weights * (means[..., 0] - means[..., 1]) ** 2, 0)
    best_gains = gains.max(axis=1)
    best_splits = np.where(
        best_gains > 0,
        (gains.T >= best_gains * (1 - _TIE_TOLERANCE)).argmax(axis=0),
        widths[0] - 1,
    )
    features = np.repeat(np.arange(len(widths)), widths)[best_splits]
    split_bins = np.concatenate([np.arange(width) for width in widths])[best_splits]
    indices = np.arange(len(best_splits)), best_splits
    row_counts = np.stack([child[0][indices] for child in (left, right)], axis=1)
    return features, split_bins, means[indices].ravel(), row_counts.ravel(), best_gains


def _split_histogram_by_feature(
    histogram: np.ndarray, widths: Sequence[int]
) -> list[np.ndarray]:
    return np.split(histogram, np.cumsum(widths)[:-1], axis=2)


def _scale_tree(tree: Tree, factor: float) -> Tree:
    return replace(tree, values=tree.values * factor)


def _batch_tree_indices(trees: int) -> list[range]:
    return [
        range(trees)[start:][:_TREES_AT_ONCE]
        for start in range(0, trees, _TREES_AT_ONCE)
    ]


@contextmanager
def _cached(rows: RDD) -> Iterator[RDD]:
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        rows.unpersist()
