"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 32 << 20
_BUCKETS_PER_LOG_UNIT = 500


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Explode each row into one row per variant, a mapping of names to columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def select_bottom_k(
    rows: DataFrame, limit: int, value: Column, *tiebreakers: str
) -> DataFrame:
    """Return the ``limit`` rows of a materialised DataFrame with the lowest ``value``.

    ``value`` must be positive. ``orderBy`` with ``limit`` would send that many rows from every
    partition to a single task. Instead, a histogram of narrow log-scale buckets locates the cutoff,
    and only the bucket containing it is sorted.
    """
    bucket = F.floor(F.log(value) * _BUCKETS_PER_LOG_UNIT)
    for bucket_id, count in sorted(rows.groupBy(bucket).count().collect()):
        if count > limit:
            cutoff_df = (
                rows.where(bucket == bucket_id)
                .orderBy(value, *tiebreakers)
                .limit(limit)
            )
            return rows.where(bucket < bucket_id).union(cutoff_df)
        limit -= count
    return rows


def broadcast_if_under_row_limit(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count bound, ``max_rows``, is within the limit."""
    return F.broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def broadcast_if_under_byte_limit(df: DataFrame) -> DataFrame:
    """Measure a materialised DataFrame and broadcast it if small. Otherwise its join shuffles."""
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate whether a materialised DataFrame fits in ``MAX_BROADCAST_BYTES`` of memory."""
    row_bytes = _estimate_size_bytes(F.struct("*"), df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        element_type = kind.elementType
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, element_type),
        )
        return slot_bytes + F.coalesce(array_bytes, slot_bytes)
    if isinstance(kind, (StringType, BinaryType)):
        return slot_bytes + F.coalesce(F.octet_length(value) + slot_bytes, slot_bytes)
    return slot_bytes
