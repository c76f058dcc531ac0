"""Deterministic sampling and train/test splits.

Identical rows are counted, and each copy gets its own random key (``lot``), uniform on [0, 1), from
a hash of its values and its copy index. Results are therefore independent of input order,
partitioning and task retries, and duplicates (e.g. from a stuck meter) are sampled like other rows.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.config import DEFAULT_SEED
from meterhouse.functions.frames import broadcast_if_under_row_limit, select_bottom_k
from meterhouse.functions.numeric import uniform_hash
from meterhouse.session import materialize_as_table

DEFAULT_TEST_SHARE = 0.2
DEFAULT_SAMPLE_SIZE = 100_000

_COPIES_PER_CHUNK = 100_000
_LOW_FREQUENCY_THRESHOLD = 4
_SPARE_DEVIATIONS = 6


def train_test_split(
    rows: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column: each row is 'test' with probability ``test_share``, else 'train'."""
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie between 0 and 1")
    split_label = F.when(F.col("lot") < test_share, "test").otherwise("train")
    return (
        with_random_key(rows, seed, "split")
        .withColumn("split", split_label)
        .drop("lot")
    )


def sample_rows(
    rows: DataFrame, size: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer.

    Selects the rows with the smallest random keys. ``rows`` is read twice.
    """
    if size < 0:
        raise ValueError("size must not be negative")
    candidates = _select_sample_candidates(rows, size, seed, "sample")
    return select_bottom_k(
        candidates, size, F.col("lot") + sys.float_info.min, *rows.columns
    ).drop("lot")


def with_random_key(
    rows: DataFrame, seed: int, salt: str, copies_per_piece: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Add the random key column ``lot``. Different ``salt`` values give independent keys.

    ``rows`` is read once and materialized as distinct rows with counts. Heavily duplicated rows are
    split into chunks across tasks to avoid skew.
    """
    row_counts = materialize_as_table(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    )
    copies = F.col("copies")
    chunk_start = F.col("first_copy")
    chunk_size = F.lit(copies_per_piece)
    chunks = row_counts.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(0), copies - 1, chunk_size))
    )
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    random_key = _random_key(rows, seed, salt, F.col("copy"))
    return (
        chunks.filter(copies <= chunk_size)
        .unionByName(
            chunks.filter(copies > chunk_size).repartition(
                num_partitions, "first_copy", *rows.columns
            )
        )
        .withColumn(
            "copy",
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + chunk_size, copies) - 1)
            ),
        )
        .select(*rows.columns, random_key.alias("lot"))
    )


def _random_key(rows: DataFrame, seed: int, salt: str, copy: Column) -> Column:
    return uniform_hash(seed, F.lit(salt), copy.cast("long"), *rows.columns)


def _select_sample_candidates(
    rows: DataFrame, size: int, seed: int, salt: str
) -> DataFrame:
    """Return a subset of :func:`with_random_key` output that includes its ``size`` smallest keys.

    To avoid shuffling all rows, a count by fingerprint finds those that may have more than a few
    copies. Any other row is a candidate only if one of its first few keys is below a threshold.
    Falls back to keying all rows if too few keys are below it.
    """
    fingerprint = F.xxhash64(*rows.columns)
    copies = F.col("count")
    fingerprint_counts = materialize_as_table(
        rows.groupBy(fingerprint.alias("fingerprint"))
        .count()
        .groupBy(
            F.when(copies > _LOW_FREQUENCY_THRESHOLD, F.col("fingerprint")).alias(
                "frequent_fingerprint"
            )
        )
        .agg(F.sum(copies).alias("count"))
    )
    population_size, group_count = fingerprint_counts.agg(
        F.zeroifnull(F.sum(copies)), F.count("*")
    ).first()
    oversample_size = size + _SPARE_DEVIATIONS * math.sqrt(size)
    if oversample_size * _LOW_FREQUENCY_THRESHOLD < population_size:
        key_threshold = oversample_size / population_size
        frequent_fingerprints = broadcast_if_under_row_limit(
            fingerprint_counts.drop("count"), group_count
        )
        min_key = F.least(
            *(
                _random_key(rows, seed, salt, F.lit(copy))
                for copy in range(_LOW_FREQUENCY_THRESHOLD)
            )
        )
        candidates = (
            rows.join(
                frequent_fingerprints,
                fingerprint == F.col("frequent_fingerprint"),
                "left",
            )
            .filter(F.isnotnull("frequent_fingerprint") | (min_key < key_threshold))
            .select(*rows.columns)
        )
        keyed_candidates = with_random_key(candidates, seed, salt).filter(
            F.col("lot") < key_threshold
        )
        if keyed_candidates.count() >= size:
            return keyed_candidates
    return with_random_key(rows, seed, salt)
