"""Row counts read from stored datasets, so that jobs report what was actually written."""

from __future__ import annotations

from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import functions as F

from meterhouse.functions.frames import union_all
from meterhouse.sources.dataset import Dataset

Key = TypeVar("Key")


def row_counts(datasets: Mapping[Key, Dataset]) -> dict[Key, int]:
    """Count the rows in each dataset (0 if missing) in one query that reads only Parquet footers."""
    count_dfs = [
        dataset.read().agg(
            F.lit(index).alias("position"), F.count("*").alias("row_count")
        )
        for index, dataset in enumerate(datasets.values())
        if dataset.exists()
    ]
    counts_by_index = dict(union_all(count_dfs).collect()) if count_dfs else {}
    return {key: counts_by_index.get(index, 0) for index, key in enumerate(datasets)}
