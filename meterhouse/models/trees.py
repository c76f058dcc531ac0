"""Array-backed regression trees and a persistable Spark ML model that sums their predictions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.models.pooling import BinnedBlock, BinnedDataset
from meterhouse.session import ship_package

_LOSSES = {"squared": np.square, "absolute": np.abs}
# Up to this depth, vectorized byte comparisons at every node are faster than per-row traversal.
_COMPARED_LEVELS = 5
_ROWS_AT_ONCE = 500_000


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as split features and thresholds per level, plus leaf ``values``.

    Node ``i`` has left child ``2i`` and right child ``2i + 1``. Values above the threshold go right.
    """

    levels: Sequence[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf index of each sample. ``inputs`` has shape (features, samples)."""
        top_depth = _COMPARED_LEVELS if inputs.itemsize == 1 else 0
        nodes = _traverse_top_levels(self.levels[:top_depth], inputs)
        for features, thresholds in self.levels[top_depth:]:
            nodes = descend_one_level(nodes, features, thresholds, inputs)
        return nodes

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self.values.take(self.leaves(inputs))


class ThresholdGrid:
    """A grid that divides the feature space at every split threshold of the given trees.

    ``trees`` holds those trees rewritten to take cell coordinates as input. All samples in a cell
    reach the same leaves, so each cell needs only one prediction.
    """

    def __init__(self, trees: Sequence[Tree], num_features: int) -> None:
        levels = [level for tree in trees for level in tree.levels]
        split_features, thresholds = map(np.concatenate, zip(*levels, strict=True))
        self._cuts = [
            np.unique(thresholds[split_features == feature])
            for feature in range(num_features)
        ]
        self.trees = [
            Tree([self._ranked(*level) for level in t.levels], t.values) for t in trees
        ]

    def cells(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct cells of the samples in ``inputs``, and each sample's index into them."""
        shape = [len(cuts) + 1 for cuts in self._cuts]
        ranks = [
            cuts.searchsorted(values)
            for cuts, values in zip(self._cuts, inputs, strict=True)
        ]
        cells, cell_indices = np.unique(
            np.ravel_multi_index(ranks, shape), return_inverse=True
        )
        dtype = np.min_scalar_type(max(shape))
        return np.array(np.unravel_index(cells, shape), dtype, order="C"), cell_indices

    def _ranked(
        self, features: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        ranks = np.stack([cuts.searchsorted(thresholds) for cuts in self._cuts])
        return features, ranks[features, np.arange(len(features))]


class TreeEnsemble(
    Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """An additive tree ensemble whose API mirrors Spark ML's tree ensemble models."""

    trees = Param(Params._dummy(), "trees", "the levels and leaf values of every tree")
    importances = Param(
        Params._dummy(), "importances", "each feature's share of the gain"
    )

    @classmethod
    def of(
        cls,
        trees: Iterable[Tree],
        gains: np.ndarray,
        input_cols: Sequence[str],
        prediction_col: str,
    ) -> TreeEnsemble:
        serialized = [
            (
                [[array.tolist() for array in level] for level in tree.levels],
                tree.values.tolist(),
            )
            for tree in trees
        ]
        importances = (gains / (gains.sum() or 1)).tolist()
        return cls()._set(
            trees=serialized,
            importances=importances,
            inputCols=list(input_cols),
            predictionCol=prediction_col,
        )

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.getOrDefault("importances"))

    def evaluateEachIteration(self, dataset: DataFrame, loss: str) -> list[float]:
        """Compute the mean 'squared' or 'absolute' error against ``label`` after each tree, in one scan."""
        return self.errors_by_round(dataset, [loss])[0]

    def errors_by_round(
        self, dataset: DataFrame, losses: Sequence[str]
    ) -> list[list[float]]:
        """Compute :meth:`evaluateEachIteration` for several ``losses`` in a single scan."""
        grid = ThresholdGrid(self._trees(), len(self.getInputCols()))
        loss_fns = [_LOSSES[loss] for loss in losses]

        def sum_errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            errors = np.zeros((len(grid.trees), len(loss_fns)))
            flat_indices = np.arange(errors.size)
            row_counts = np.zeros(errors.size)
            for matrix in _concat_batches(
                _to_matrix(batch.columns) for batch in batches
            ):
                (cells, cell_indices), residuals = grid.cells(matrix[:-1]), matrix[-1]
                row_counts += len(residuals)
                for tree_index, tree in enumerate(grid.trees):
                    residuals -= tree.predict(cells).take(cell_indices)
                    errors[tree_index] += [
                        loss_fn(residuals).sum() for loss_fn in loss_fns
                    ]
            yield pa.record_batch(
                {"point": flat_indices, "error": errors.ravel(), "rows": row_counts}
            )

        ship_package(dataset.sparkSession)
        mean_errors_df = (
            dataset.select(*self.getInputCols(), "label")
            .mapInArrow(sum_errors, "point long, error double, rows double")
            .groupBy("point")
            .agg(F.sum("error") / F.sum("rows"))
        )
        errors = [error for _, error in sorted(mean_errors_df.collect())]
        return [errors[loss_index :: len(losses)] for loss_index in range(len(losses))]

    def training_errors_by_round(self, pools: BinnedDataset) -> list[float]:
        """Compute the MSE after each tree over all rows of the binned training set ``pools``.

        For rows with the same bins, the total squared error is the within-group sum of squares
        plus the row count times the squared residual of the group mean.
        """
        grid = ThresholdGrid(self._trees(), len(self.getInputCols()))
        edges = pools.edges

        def sum_errors(block: BinnedBlock) -> np.ndarray:
            counts, means, within_group_sse = block.moments()
            (cells, cell_indices), residuals, errors = (
                grid.cells(_bin_upper_edges(block, edges)),
                means,
                [],
            )
            for tree in grid.trees:
                residuals = residuals - tree.predict(cells).take(cell_indices)
                errors.append(within_group_sse + (counts * residuals**2).sum())
            return np.array([counts.sum(), *errors])

        totals = pools.blocks.map(sum_errors).reduce(np.add)
        return (totals[1:] / totals[0]).tolist()

    def errors(self, pools: BinnedDataset) -> list[float]:
        """Compute the MSE and MAE over all rows of ``pools``, predicting once per bin combination.

        ``pools`` must use the same bin edges as the training set.
        """
        grid = ThresholdGrid(self._trees(), len(self.getInputCols()))
        edges = pools.edges

        def sum_errors(block: BinnedBlock) -> np.ndarray:
            cells, cell_indices = grid.cells(_bin_upper_edges(block, edges))
            predictions = sum(tree.predict(cells) for tree in grid.trees).take(
                cell_indices
            )
            residuals = block.labels - predictions.repeat(
                np.diff(block.starts, append=len(block.labels))
            )
            return np.array(
                [
                    (block.copies * loss).sum()
                    for loss in (1.0, residuals**2, abs(residuals))
                ]
            )

        totals = pools.blocks.map(sum_errors).reduce(np.add)
        return (totals[1:] / totals[0]).tolist()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        grid = ThresholdGrid(self._trees(), len(self.getInputCols()))

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for inputs in _concat_batches(
                _to_matrix(batch.flatten()) for batch in batches
            ):
                cells, cell_indices = grid.cells(inputs)
                yield pa.array(
                    sum(tree.predict(cells) for tree in grid.trees).take(cell_indices)
                )

        ship_package(dataset.sparkSession)
        prediction = F.arrow_udf(predict_batches, "double")(
            F.struct(*self.getInputCols())
        )
        return dataset.withColumn(self.getPredictionCol(), prediction)

    def _trees(self) -> list[Tree]:
        return [
            Tree([tuple(map(np.array, level)) for level in levels], np.array(values))
            for levels, values in self.getOrDefault("trees")
        ]


def descend_one_level(
    nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return the child node index of each sample in ``inputs``. May modify ``nodes`` in place."""
    if len(features) == 1:
        goes_right = inputs[features[0]] > thresholds[0]
    elif nodes.itemsize == inputs.itemsize == 1 and len(features) < 2**_COMPARED_LEVELS:
        goes_right = np.zeros(len(nodes), bool)
        for node, (feature, threshold) in enumerate(
            zip(features, thresholds, strict=True)
        ):
            goes_right |= (nodes == node) & (inputs[feature] > threshold)
    else:
        nodes = nodes.astype(np.intp, copy=False)
        flat_indices = (features * len(nodes)).take(nodes)
        flat_indices += np.arange(len(nodes))
        goes_right = inputs.take(flat_indices) > thresholds.take(nodes)
    nodes += nodes
    nodes += goes_right.view(np.uint8)
    return nodes


def _bin_upper_edges(block: BinnedBlock, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Map the block's bin indices to their upper edges, for use as representative feature values."""
    per_feature = zip(edges, block.bins, strict=True)
    return np.array(
        [np.append(inner_edges, np.inf).take(bins) for inner_edges, bins in per_feature]
    )


def _traverse_top_levels(
    levels: Sequence[tuple[np.ndarray, np.ndarray]], inputs: np.ndarray
) -> np.ndarray:
    """Return each sample's node index below ``levels``, evaluating every split bottom-up."""
    node_indices = list(np.arange(2 ** len(levels), dtype=np.uint8))
    for features, thresholds in reversed(levels):
        splits = zip(
            features,
            thresholds.tolist(),
            node_indices[::2],
            node_indices[1::2],
            strict=True,
        )
        node_indices = [
            left + (inputs[feature] > threshold).view(np.uint8) * (right - left)
            for feature, threshold, left, right in splits
        ]
    return np.full(inputs.shape[1], node_indices[0], np.intp)


def _concat_batches(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate batches into chunks large enough for many samples to share a grid cell."""
    buffer, num_samples = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        num_samples += matrix.shape[1]
        if num_samples >= _ROWS_AT_ONCE:
            yield np.hstack(buffer)
            buffer, num_samples = [], 0
    if num_samples:
        yield np.hstack(buffer)


def _to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    matrix = np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )
    if np.isnan(matrix).any():
        raise ValueError("a tree's inputs must not be null or NaN")
    return matrix
