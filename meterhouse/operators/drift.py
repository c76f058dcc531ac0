"""Measure distribution drift between each fleet's consecutive monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.calendar import month_start
from meterhouse.functions.frames import explode_variants
from meterhouse.functions.numeric import finite_or_null

DRIFT_FIELDS = ("passenger_count", "payment_type", "pulocationid")
VALUE_KEYS = ("file_month", "taxi_type", "field", "value")


def value_counts(trips: DataFrame) -> DataFrame:
    """Count raw trips by :data:`VALUE_KEYS` as ``row_count``, treating NaN and infinities as null."""
    numeric_df = trips.withColumns(
        {name: F.col(name).cast("double") for name in DRIFT_FIELDS}
    )
    field_values = explode_variants(
        {"field": name, "value": finite_or_null(name)} for name in DRIFT_FIELDS
    )
    return (
        numeric_df.select(
            month_start("file_month").alias("file_month"), "taxi_type", field_values
        )
        .groupBy(*VALUE_KEYS)
        .agg(F.count("*").alias("row_count"))
    )


def compute_drift(counts_df: DataFrame) -> DataFrame:
    """Compute the total variation distance from the previous file, per file and field.

    Takes the output of :func:`value_counts`. The distance is half the sum of the absolute
    differences in relative frequency: 0 for identical distributions, 1 if they have no value in
    common, and null for a fleet's first file.
    """
    keys = ["taxi_type", "file_month", "field"]
    row_count = F.col("row_count")
    month_window = Window.partitionBy("taxi_type", "field").orderBy("file_month")
    file_stats_df = (
        counts_df.groupBy(*keys)
        .agg(
            F.sum(row_count).alias("size"),
            F.sum(F.nvl2("value", F.lit(0), row_count)).alias("missing_rows"),
        )
        .withColumn("previous_month", F.lag("file_month").over(month_window))
        .withColumn("next_month", F.lead("file_month").over(month_window))
    )
    signed_frequencies = [
        {"file_month": F.col("file_month"), "share": row_count / F.col("size")},
        {"file_month": F.col("next_month"), "share": -row_count / F.col("size")},
    ]
    distances_df = (
        counts_df.join(file_stats_df, keys)
        .select("taxi_type", "field", "value", explode_variants(signed_frequencies))
        .groupBy(*keys, "value")
        .agg(F.abs(F.sum("share")).alias("difference"))
        .groupBy(*keys)
        .agg((F.sum("difference") / 2).alias("distance"))
    )
    return file_stats_df.join(distances_df, keys).select(
        *keys,
        F.col("size").alias("row_count"),
        "missing_rows",
        "previous_month",
        F.when(F.isnotnull("previous_month"), F.col("distance")).alias("drift"),
    )
