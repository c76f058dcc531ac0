"""Running this package's array code inside Spark tasks, in bounded memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.llm import arrays
from meterhouse.session import ship_package

# Working arrays take some tens of bytes per byte of text, so batches are cut to about this size.
SLICE_BYTES = 512 << 10

Columns = Sequence[np.ndarray | pa.Array | list]


def documents(docs: DataFrame) -> DataFrame:
    """The id and the text, with a ``version`` that tells apart rows that share an id."""
    return docs.select(
        F.col("doc_id").cast("long"), text_hash().alias("version"), "text"
    )


def text_hash(text: Column | str = "text") -> Column:
    return F.hash(text)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``document`` beside its key, so that no column name can clash."""
    return docs.select(
        F.struct("*").alias("document"), "doc_id", text_hash().alias("version")
    )


def slice_batch(
    batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, so that each part has about ``size`` bytes in ``column``."""
    lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    firsts = np.flatnonzero(
        arrays.run_start_mask(arrays.sizes_to_offsets(lengths)[:-1] // size)
    )
    for first, stop in pairwise([*firsts, len(batch)]):
        yield batch.slice(first, stop - first)


def map_partitions(
    frame: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Give ``function`` the slices of a partition. It yields the columns of ``schema`` in order."""
    target = _prepare_arrow_schema(frame.sparkSession, schema)

    def each_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (rows for batch in batches for rows in slice_batch(batch, column, size))
        yield from (_to_record_batch(columns, target) for columns in function(parts))
        _release_memory()

    each_partition.__name__ = _get_function_name(function)
    return frame.mapInArrow(each_partition, schema)


def map_slices(
    frame: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to each slice of rows on its own."""

    def each_slice(parts: Iterable[pa.RecordBatch]) -> Iterable[Columns]:
        return map(function, parts)

    each_slice.__name__ = _get_function_name(function)
    return map_partitions(frame, each_slice, schema, column, size)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group of rows. The caller keeps the groups bounded."""
    target = _prepare_arrow_schema(frame.sparkSession, schema)

    def each_group(table):
        columns = function(pa.concat_batches(table.to_batches()))
        if table.get_total_buffer_size() > SLICE_BYTES:
            _release_memory()
        return pa.Table.from_batches([_to_record_batch(columns, target)])

    each_group.__name__ = _get_function_name(function)
    return frame.groupBy(*keys).applyInArrow(each_group, schema)


def struct_udf(
    spark: SparkSession,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
) -> Callable[[Column], Column]:
    """Like :func:`map_slices`, from struct to struct, so that other columns stay in the JVM."""
    target = _prepare_arrow_schema(spark, schema)

    def each_batch(structs):
        batch = pa.RecordBatch.from_struct_array(structs)
        parts = [
            _to_record_batch(function(rows), target)
            for rows in slice_batch(batch, column)
        ]
        _release_memory()
        return pa.concat_batches(parts).to_struct_array()

    each_batch.__name__ = _get_function_name(function)
    return F.arrow_udf(each_batch, schema)


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks, and would sit on it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=schema)


def _get_function_name(function: Callable) -> str:
    """The name under which a function, or a partial one, shows in query plans."""
    return getattr(function, "func", function).__name__.lstrip("_")
