"""Verify which monthly trip files have been ingested by inspecting the raw layer's data files."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.config import DEFAULT_RULES, FLEETS, TAXI_TYPES, CleaningRules, Fleet
from meterhouse.execution import format_preview
from meterhouse.functions.calendar import list_months_in_range
from meterhouse.functions.frames import create_local_dataframe, union_all
from meterhouse.functions.labels import lookup
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.lake import Lake

log = logging.getLogger(__name__)

_BYTES_PER_MB = 1024 * 1024
_FILE_STATS_SCHEMA = (
    "taxi_type string, file_month date, landed_in_run int, row_count bigint, column_count int, "
    "size_mb double, first_pickup timestamp_ntz, last_pickup timestamp_ntz"
)


def describe_landed_files(lake: Lake) -> DataFrame:
    """Return the run number, size, row count and pickup range of each ingested monthly file."""
    datasets = {fleet: lake.raw(fleet.taxi_type) for fleet in FLEETS}
    fleet_stats = [
        _compute_file_stats(dataset, fleet)
        for fleet, dataset in datasets.items()
        if dataset.partition_values("file_month")
    ]
    file_stats = (
        union_all(fleet_stats)
        if fleet_stats
        else create_local_dataframe(lake.spark, [], _FILE_STATS_SCHEMA)
    )
    return file_stats.withColumn("file_name", _file_name())


def verify_landing(lake: Lake, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Check the ingested trip files against the cleaning period's months and log a preview."""
    for taxi_type in TAXI_TYPES:
        _log_first_file_preview(lake.raw(taxi_type))
    months = list_months_in_range(rules.period_start, rules.period_end)
    expected_files = create_local_dataframe(
        lake.spark,
        [(taxi_type, month, True) for taxi_type in TAXI_TYPES for month in months],
        "taxi_type string, file_month date, is_expected boolean",
    )
    status = F.when(F.isnull("row_count"), "missing").when(F.col("is_expected"), "ok")
    file_count_by_type = F.count("row_count").over(Window.partitionBy("taxi_type"))
    return expected_files.join(
        describe_landed_files(lake), ["taxi_type", "file_month"], "full"
    ).select(
        _file_name().alias("file_name"),
        "taxi_type",
        status.otherwise("unexpected").alias("status"),
        F.zeroifnull("row_count").alias("row_count"),
        "column_count",
        file_count_by_type.cast("int").alias("files_of_type"),
        "size_mb",
    )


def _compute_file_stats(dataset: Dataset, fleet: Fleet) -> DataFrame:
    trips = dataset.read()
    run_no = lookup(
        F.col("file_month").cast("string"), dataset.notes()["landed_in_run"]
    )
    part_file_stats = trips.groupBy(
        "file_month", "_metadata.file_path", "_metadata.file_size"
    ).agg(
        F.count("*").alias("row_count"),
        F.min(fleet.pickup_column).alias("first_pickup"),
        F.max(fleet.pickup_column).alias("last_pickup"),
    )
    return part_file_stats.groupBy("file_month").agg(
        F.lit(fleet.taxi_type).alias("taxi_type"),
        run_no.alias("landed_in_run"),
        F.sum("row_count").alias("row_count"),
        F.lit(len(trips.drop("file_month").columns)).alias("column_count"),
        (F.sum("file_size") / _BYTES_PER_MB).alias("size_mb"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    )


def _log_first_file_preview(dataset: Dataset) -> None:
    months = dataset.partition_values("file_month")
    if not months:
        log.warning("no %s trip files are landed", dataset.name)
        return
    first_month_df = (
        dataset.read().filter(F.col("file_month") == months[0]).drop("file_month")
    )
    log.info(
        "first %s file, %s:\n%s",
        dataset.name,
        months[0],
        format_preview(first_month_df, 3),
    )


def _file_name() -> Column:
    year_month = (F.year("file_month"), F.month("file_month"))
    return F.format_string("%s_tripdata_%04d-%02d.parquet", "taxi_type", *year_month)
