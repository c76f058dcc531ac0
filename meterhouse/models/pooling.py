"""Feature binning and row grouping for histogram-based tree training.

Trees discretize each feature into bins and split only at bin edges. A *pool* is a group of rows
with the same bin for every feature. Under squared error, a tree needs only the sampled row count
and label sum of each pool. It therefore scans the rows once to sample them individually, then
builds each level from the pools, whose count is bounded by the number of bin combinations.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.session import materialize, ship_package

_BUCKETS_PER_LOG_UNIT = 1_000
_ROWS_PER_BLOCK = 1_000_000
_AGGREGATION_BATCH_ROWS = 500_000
_MIN_ROWS_PER_TASK = 500_000
_MAX_ROWS_PER_TASK = 16_000_000
_POOLS_PER_TASK = 300_000
_PACKED_ROWS_SCHEMA = (
    "block int, pool array<long>, label array<double>, copies array<long>"
)


@dataclass(frozen=True)
class BinnedBlock:
    """A block of pools and their labels. ``bins`` has shape (features, pools).

    ``labels`` holds each pool's distinct labels and ``copies`` their row counts. ``starts[i]`` is
    the offset of pool ``i`` in both arrays.
    """

    number: int
    bins: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    copies: np.ndarray

    def draw(
        self, rate: float, with_replacement: bool, seed: int, tree_idx: int
    ) -> np.ndarray:
        """Sample rows independently and return each pool's sampled row count and label sum."""
        rng = np.random.default_rng([seed % 2**64, tree_idx, self.number])
        weights = self.copies
        if with_replacement:
            weights = rng.poisson(rate * self.copies)
        elif rate < 1:
            weights = (rng.random(len(self.copies), np.float32) < rate).astype(
                self.copies.dtype
            )
            duplicate_indices, duplicate_counts = self._repeated
            weights[duplicate_indices] = rng.binomial(duplicate_counts, rate)
        counts = np.add.reduceat(weights, self.starts, dtype=float)
        return np.stack([counts, np.add.reduceat(weights * self.labels, self.starts)])

    def moments(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Return per-pool row counts and mean labels, and the total within-pool sum of squares."""
        counts = np.add.reduceat(self.copies, self.starts, dtype=float)
        means = np.add.reduceat(self.copies * self.labels, self.starts) / counts
        deviations = self.labels - means.repeat(
            np.diff(self.starts, append=len(self.labels))
        )
        return counts, means, (self.copies * deviations**2).sum()

    @cached_property
    def _repeated(self) -> tuple[np.ndarray, np.ndarray]:
        duplicate_indices = np.flatnonzero(self.copies > 1)
        return duplicate_indices, self.copies[duplicate_indices].astype(np.int64)


@dataclass(frozen=True)
class BinnedDataset:
    """Binned training rows, stored as materialized ``blocks``.

    ``edges[f][b]`` is the upper edge of bin ``b`` of feature ``f``. ``size`` is the pool count.
    """

    features: Sequence[str]
    edges: Sequence[np.ndarray]
    blocks: RDD[BinnedBlock]
    size: int

    @classmethod
    def of(
        cls, rows: DataFrame, features: Sequence[str], size: int, bins: int
    ) -> BinnedDataset:
        """Bin and group ``size`` materialized rows with finite ``features`` and a ``label``.

        The blocks, and therefore the samples, are independent of row order and partitioning.
        """
        return cls.cut_at(
            _compute_bin_edges(rows, features, bins), rows, features, size
        )

    @classmethod
    def cut_at(
        cls,
        edges: Sequence[np.ndarray],
        rows: DataFrame,
        features: Sequence[str],
        size: int,
    ) -> BinnedDataset:
        """Like :meth:`of`, but use precomputed bin ``edges``, such as those of a trained model."""
        shape = [len(feature_edges) + 1 for feature_edges in edges]
        bin_cols = [f"{name}_bin" for name in features]
        splits = [
            [-math.inf, *np.nextafter(feature_edges, np.inf).tolist(), math.inf]
            for feature_edges in edges
        ]
        bucketizer = Bucketizer(
            inputCols=list(features), outputCols=bin_cols, splitsArray=splits
        )
        pool_id = sum(
            F.col(c).cast("long") * math.prod(shape[i + 1 :])
            for i, c in enumerate(bin_cols)
        )
        num_tasks = math.ceil(
            max(math.sqrt(size / _MIN_ROWS_PER_TASK), size / _MAX_ROWS_PER_TASK)
        )
        num_blocks = num_tasks * math.ceil(size / num_tasks / _ROWS_PER_BLOCK)

        def serialize_block(table):
            block = _merge_packed_rows(table, shape)
            return pa.table(
                {"pools": [len(block.starts)], "content": [pickle.dumps(block)]}
            )

        ship_package(rows.sparkSession)
        blocks_df = materialize(
            bucketizer.transform(rows)
            .select(pool_id.alias("pool"), F.col("label").cast("double").alias("label"))
            .withColumn(
                "block", F.pmod(F.xxhash64("pool"), F.lit(num_blocks)).cast("int")
            )
            .mapInArrow(_pack_rows_by_block, _PACKED_ROWS_SCHEMA)
            .withColumn("task", F.col("block") % num_tasks)
            .repartitionById(num_tasks, "task")
            .groupBy("task", "block")
            .applyInArrow(serialize_block, "pools long, content binary")
        )
        num_pools = blocks_df.agg(F.sum("pools")).first()[0]
        blocks_rdd = blocks_df.rdd.map(lambda row: pickle.loads(row.content))
        return cls(features, edges, blocks_rdd, num_pools)

    @property
    def tasks(self) -> int:
        """The number of tasks to use when scanning per-pool aggregates."""
        return math.ceil(self.size / _POOLS_PER_TASK)

    @property
    def widths(self) -> list[int]:
        """The number of bins for each feature."""
        return [len(feature_edges) + 1 for feature_edges in self.edges]

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Temporarily cache the Python RDD of blocks on the executors for repeated scans."""
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            yield
        finally:
            self.blocks.unpersist()

    def variance(self) -> float:
        """Return the population variance of the labels, exactly zero if all are equal."""
        block_moments = self.blocks.map(
            lambda block: _weighted_moments(block.labels, block.copies)
        ).collect()
        counts, means, ss_within = np.array(block_moments).T
        num_rows, _, ss_between = _weighted_moments(means, counts)
        return float((ss_within.sum() + ss_between) / num_rows)


def _weighted_moments(
    values: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Return the total weight, weighted mean and weighted sum of squared deviations."""
    mean = values[0] + np.average(values - values[0], weights=weights)
    return weights.sum(dtype=float), mean, (weights * (values - mean) ** 2).sum()


def _compute_bin_edges(
    rows: DataFrame, features: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Compute edges for at most ``bins`` approximately equal-frequency bins per feature.

    The edges come from exact row counts in narrow logarithmic buckets. Unlike a quantile sketch,
    this is independent of row order and partitioning.
    """
    value = F.col("value")
    log_bucket = F.floor(F.log(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucket_stats = (
        rows.select(F.posexplode(F.array(*features)).alias("feature", "value"))
        .groupBy("feature", F.signum(value).alias("sign"), log_bucket.alias("band"))
        .agg(F.struct(F.min(value), F.max(value), F.count("*")).alias("content"))
        .collect()
    )
    edges = []
    for feature_idx in range(len(features)):
        feature_buckets = sorted(
            row.content for row in bucket_stats if row.feature == feature_idx
        )
        min_values, max_values, counts = np.array(feature_buckets, dtype=float).T
        midpoints = max_values[:-1] / 2 + min_values[1:] / 2
        if len(feature_buckets) > bins:
            midpoints = midpoints[
                np.diff((counts.cumsum() - counts / 2) * bins // counts.sum()) > 0
            ]
        edges.append(midpoints if len(midpoints) else np.zeros(1))
    return edges


def _pack_rows_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate duplicate rows and pack them into arrays by block to shuffle fewer records."""

    def aggregate_batches(buffer: Sequence[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return (
            pa.Table.from_batches(buffer)
            .group_by(["block", "pool", "label"], use_threads=False)
            .aggregate([([], "count_all")])
            .group_by("block", use_threads=False)
            .aggregate([(name, "list") for name in ("pool", "label", "count_all")])
            .select(["block", "pool_list", "label_list", "count_all_list"])
            .rename_columns(["block", "pool", "label", "copies"])
            .to_batches()
        )

    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _AGGREGATION_BATCH_ROWS:
            yield from aggregate_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield from aggregate_batches(buffer)


def _merge_packed_rows(packed_rows: pa.Table, shape: Sequence[int]) -> BinnedBlock:
    """Merge packed rows into a single block, sorted by pool and label."""
    pool_ids, labels, counts = (
        packed_rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in ("pool", "label", "copies")
    )
    if not np.isfinite(labels).all():
        raise ValueError("labels must not be null, NaN or infinite")
    # Adding zero turns -0.0 into 0.0. One integer key sorts much faster than two columns.
    labels = labels + 0.0
    sort_keys = _ranks(pool_ids) * len(labels) + _ranks(labels)
    order = sort_keys.argsort()
    key_starts = _run_starts(sort_keys[order])
    pool_ids = pool_ids[order[key_starts]]
    labels = labels[order[key_starts]]
    counts = np.add.reduceat(counts[order], key_starts)
    pool_starts = _run_starts(pool_ids)
    bins = np.array(
        np.unravel_index(pool_ids[pool_starts], shape), np.min_scalar_type(max(shape))
    )
    counts = counts.astype(np.min_scalar_type(counts.max()))
    return BinnedBlock(
        packed_rows["block"][0].as_py(), bins, pool_starts, labels, counts
    )


def _ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    encoded = pa.array(values).dictionary_encode()
    return (
        encoded.dictionary.to_numpy()
        .argsort()
        .argsort()
        .take(encoded.indices.to_numpy())
    )


def _run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. Keys must be non-negative."""
    return np.flatnonzero(np.diff(keys, prepend=-1))
