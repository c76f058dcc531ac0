"""Streaming jobs that ingest, clean and aggregate trips as their files arrive.

The rules match batch cleaning, except that a missing passenger count is imputed as 1 because the
median is not known in advance. This keeps results independent of arrival order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.analytics.marts import aggregate_daily_totals
from meterhouse.config import DEFAULT_RULES, TAXI_TYPES, CleaningRules
from meterhouse.functions import calendar
from meterhouse.functions.exact import (
    exact_sum,
    round_decimals_to_double,
    cast_decimals_to_double,
)
from meterhouse.functions.numeric import percent
from meterhouse.operators import cleaning, drift
from meterhouse.operators.dimensions import flag_holidays
from meterhouse.operators.totals import trip_totals
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import Lake
from meterhouse.sources.running import RunningTable
from meterhouse.sources.zones import read_zone_lookup
from meterhouse.streaming.sinks import (
    StreamingJob,
    append_once,
    start_incremental_aggregation,
    start,
)
from meterhouse.streaming.sources import AVAILABLE_NOW, Pace, trip_stream

_DEFAULT_PASSENGER_FILL = dict.fromkeys(TAXI_TYPES, cleaning.DEFAULT_PASSENGERS)

_DAILY_SUMS = (
    "total_trips",
    "total_revenue",
    "total_tip",
    "yellow_trips",
    "yellow_revenue",
    "green_trips",
    "green_revenue",
)


def land_trips(inputs: Inputs, lake: Lake, pace: Pace = AVAILABLE_NOW) -> StreamingJob:
    """Ingest trips exactly once in the unified schema, partitioned by taxi type and file month."""
    output = lake.streamed("landed_trips")
    append_batch = partial(
        append_once, output, partition_by=["taxi_type", "file_month"]
    )
    return start(trip_stream(inputs, pace), append_batch, output)


def clean_trips(
    inputs: Inputs,
    lake: Lake,
    pace: Pace = AVAILABLE_NOW,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingJob:
    """Append valid trips to the cleaned dataset (the job's output) and quarantine the rest."""
    clean_dataset = lake.streamed("clean_trips")
    quarantine = lake.streamed("rejected_trips")

    def clean_batch(batch_df: DataFrame, load_no: int) -> None:
        valid_df = cleaning.clean_trips(
            batch_df, rules, _DEFAULT_PASSENGER_FILL
        ).select(*cleaning.CLEAN_COLUMNS)
        append_once(
            quarantine,
            cleaning.rejected_trips(batch_df, rules, _DEFAULT_PASSENGER_FILL),
            load_no,
        )
        append_once(clean_dataset, valid_df, load_no)

    return start(trip_stream(inputs, pace), clean_batch, clean_dataset)


def revenue_daily(
    inputs: Inputs,
    lake: Lake,
    pace: Pace = AVAILABLE_NOW,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingJob:
    """Incrementally aggregate daily revenue, including late-arriving trips of any age."""
    holidays_df = inputs.holidays()

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        totals_df = trip_totals(
            cleaning.clean_trips(batch_df, rules, _DEFAULT_PASSENGER_FILL), "trip_date"
        )
        return aggregate_daily_totals(totals_df).select("trip_date", *_DAILY_SUMS)

    def build_output(daily_df: DataFrame) -> DataFrame:
        return round_decimals_to_double(flag_holidays(daily_df, holidays_df))

    table = RunningTable(lake.live_table("revenue_daily"), ["trip_date"], build_output)
    columns = ["trip_date", "is_holiday", *_DAILY_SUMS]
    return start_incremental_aggregation(
        trip_stream(inputs, pace), aggregate_batch, table, columns
    )


def zone_hourly_demand(
    inputs: Inputs,
    lake: Lake,
    pace: Pace = AVAILABLE_NOW,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingJob:
    """Incrementally aggregate pickups and revenue by zone and hourly window."""
    zones_df = read_zone_lookup(lake.spark, inputs.zone_lookup_path)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            cleaning.clean_trips(batch_df, rules, _DEFAULT_PASSENGER_FILL)
            .groupBy(
                F.col("pulocationid").alias("location_id"), "trip_date", "pickup_hour"
            )
            .agg(
                F.count("*").alias("total_trips"),
                exact_sum("total_amount").alias("total_revenue"),
            )
            .withColumn("hour_start", calendar.hour_start("trip_date", "pickup_hour"))
            .drop("trip_date", "pickup_hour")
        )

    def build_output(hourly_df: DataFrame) -> DataFrame:
        return cast_decimals_to_double(
            hourly_df.join(
                zones_df.select("location_id", "borough"), "location_id", "left"
            )
        )

    keys = ["hour_start", "location_id"]
    table = RunningTable(lake.live_table("zone_hourly_demand"), keys, build_output)
    columns = ["location_id", "hour_start", "borough", "total_trips", "total_revenue"]
    return start_incremental_aggregation(
        trip_stream(inputs, pace), aggregate_batch, table, columns
    )


def quality_monitor(
    inputs: Inputs,
    lake: Lake,
    pace: Pace = AVAILABLE_NOW,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingJob:
    """Incrementally count each monthly file's rows by first failed rule; rule 0 means valid."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            cleaning.classify_trips(batch_df, rules, _DEFAULT_PASSENGER_FILL)
            .groupBy(
                calendar.month_start("file_month").alias("file_month"),
                "taxi_type",
                "rule_no",
            )
            .agg(F.count("*").alias("row_count"))
        )

    def build_output(counts_df: DataFrame) -> DataFrame:
        file_row_count = F.sum("row_count").over(
            Window.partitionBy("taxi_type", "file_month")
        )
        return counts_df.withColumn("pct_of_file", percent("row_count", file_row_count))

    keys = ["file_month", "taxi_type", "rule_no"]
    table = RunningTable(lake.live_table("quality_monitor"), keys, build_output)
    columns = ["taxi_type", "file_month", "rule_no", "row_count", "pct_of_file"]
    return start_incremental_aggregation(
        trip_stream(inputs, pace), aggregate_batch, table, columns
    )


def start_delivery_drift_stream(
    inputs: Inputs, lake: Lake, pace: Pace = AVAILABLE_NOW
) -> StreamingJob:
    """Track data drift between consecutive files, including late-arriving ones.

    A backfilled file also changes the drift of the next one, so value counts are maintained
    incrementally and the small drift table is recomputed from them after each batch.
    """
    counts_table = RunningTable(
        lake.live_table("value_counts"), drift.VALUE_KEYS, lambda df: df
    )
    drift_table = lake.live_table("delivery_drift")

    def update_drift(batch_df: DataFrame, load_no: int) -> None:
        counts_table.add(drift.value_counts(batch_df), load_no)
        drift_table.replace(drift.compute_drift(counts_table.dataset.read()))

    return start(trip_stream(inputs, pace, with_late=True), update_drift, drift_table)
