"""Build the trip fact table, assign its dense surrogate key and check referential integrity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.frames import (
    broadcast_if_under_byte_limit,
    explode_variants,
    union_all,
)
from meterhouse.functions.labels import lookup
from meterhouse.session import materialize

FACT_COLUMNS = (
    "trip_id",
    "trip_date",
    "pickup_hour",
    "day_of_week",
    "pulocationid",
    "dolocationid",
    "taxi_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_distance",
    "duration_minutes",
    "payment_type",
    "passenger_count",
)

# The dashboard's filter columns, plus file_month so each monthly file can be read or deleted alone.
FACT_PARTITIONS = ("taxi_type", "trip_year", "file_month")
_FILE_BUCKETS = 256

# Dimension name -> (foreign key in the fact table, key in the dimension).
DIMENSION_JOIN_KEYS = {
    "dim_location": ("pulocationid", "location_id"),
    "dim_time": ("trip_date", "date"),
    "dim_weather": ("trip_date", "date"),
    "dim_taxi_type": ("taxi_type", "taxi_type"),
}


def assign_row_ids(
    scans: Iterable[DataFrame], id_col: str, first: int = 1
) -> tuple[DataFrame, int]:
    """Assign consecutive IDs from ``first`` to Parquet scans. Return the rows and their count.

    Each ID is the file's offset plus the row's index in that file. The rows need no shuffle or
    sort, and the IDs are deterministic across task retries. The scans may skip whole files, but
    must not filter rows within a file.
    """
    combined_df = union_all(
        scan.selectExpr(
            "*", "_metadata.file_path AS file", "_metadata.row_index AS position"
        )
        for scan in scans
    )
    # Take running sums within file buckets, then across buckets, so no task processes every file.
    bucket = F.pmod(F.hash("file"), F.lit(_FILE_BUCKETS))
    file_counts_df = materialize(
        combined_df.groupBy("file").count().withColumn("bucket", bucket)
    )
    bucket_counts = dict(
        sorted(file_counts_df.groupBy("bucket").sum("count").collect())
    )
    bucket_offsets = dict(
        zip(
            bucket_counts,
            accumulate(bucket_counts.values(), initial=first),
            strict=False,
        )
    )
    running_count = F.sum("count").over(Window.partitionBy("bucket").orderBy("file"))
    offset = (
        lookup(F.col("bucket"), bucket_offsets or {0: first})
        + running_count
        - F.col("count")
    )
    indexed_df = (
        combined_df.join(
            broadcast_if_under_byte_limit(
                file_counts_df.select("file", offset.alias("offset"))
            ),
            "file",
        )
        .withColumn(id_col, F.col("offset") + F.col("position"))
        .drop("file", "position", "offset")
    )
    return indexed_df, sum(bucket_counts.values())


def build_fact_rows(trips: DataFrame, load_no: int) -> DataFrame:
    """Convert cleaned trips that have a ``trip_id`` to the fact table's storage schema."""
    return trips.withColumns(
        {
            "duration_minutes": F.col("duration_minutes").cast("float"),
            "payment_type": F.col("payment_type").cast("string"),
            "load_no": F.lit(load_no),
            "trip_year": F.year("trip_date"),
        }
    ).select(*FACT_COLUMNS, "load_no", "trip_year", "file_month")


def validate_joins(
    key_counts_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the matched and orphaned fact rows for each dimension.

    ``key_counts_df`` holds ``trips`` by taxi type, trip date and pickup zone, so the fact table is
    scanned once and never joined directly.
    """
    join_metrics = []
    for name, (foreign_key, dim_key) in DIMENSION_JOIN_KEYS.items():
        dim_keys_df = dimensions[name].select(
            F.col(dim_key).alias(foreign_key), F.lit(True).alias(name)
        )
        key_counts_df = key_counts_df.join(dim_keys_df.distinct(), foreign_key, "left")
        join_metrics.append(
            {
                "dimension": name,
                "fact_rows": F.zeroifnull(F.sum("trips")),
                "matched_rows": F.zeroifnull(
                    F.sum(F.when(F.col(name), F.col("trips")))
                ),
                "orphan_rows": F.zeroifnull(
                    F.sum(F.when(F.isnull(name), F.col("trips")))
                ),
                "orphan_keys": F.count_distinct(
                    F.when(F.isnull(name), F.col(foreign_key))
                ),
            }
        )
    return key_counts_df.select(explode_variants(join_metrics))
