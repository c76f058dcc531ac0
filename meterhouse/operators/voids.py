"""Reconcile voids: negative-amount records that cancel a trip the meter has already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.calendar import date_of
from meterhouse.functions.exact import exact_sum, cast_decimals_to_double
from meterhouse.functions.frames import broadcast_if_under_byte_limit
from meterhouse.functions.numeric import finite_or_null
from meterhouse.session import materialize_as_table

_AMOUNT_COLUMNS = ("fare_amount", "total_amount")
_MATCH_KEYS = [
    "taxi_type",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    *_AMOUNT_COLUMNS,
]


def reconcile_voids(raw_trips: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """Return cleaned trip counts and revenue before and after voids, per fleet and day.

    A void cancels one trip with the same times, zones and distance and the opposite amounts. Voids
    are aggregated by join key first, so duplicates cannot cause join fan-out.
    """
    voids = materialize_as_table(
        raw_trips.filter(
            (finite_or_null("fare_amount") < 0) & (finite_or_null("total_amount") < 0)
        )
        .withColumns({amount_col: -F.col(amount_col) for amount_col in _AMOUNT_COLUMNS})
        .groupBy(*_MATCH_KEYS)
        .agg(F.count("*").alias("voids"))
    )
    matched_trips = (
        clean_trips.join(broadcast_if_under_byte_limit(voids), _MATCH_KEYS)
        .groupBy(*_MATCH_KEYS, "trip_date", "voids")
        .agg(F.least(F.count("*"), "voids").alias("cancelled"))
    )
    refund = F.col("total_amount").cast("decimal(27, 8)") * F.col("cancelled").cast(
        "decimal(10)"
    )
    daily_keys = ["taxi_type", "trip_date"]
    entries = (
        clean_trips.groupBy(*daily_keys)
        .agg(F.count("*").alias("trips"), exact_sum("total_amount").alias("gross"))
        .unionByName(
            matched_trips.select(*daily_keys, "cancelled", refund.alias("refund")), True
        )
        .unionByName(
            voids.select(
                daily_keys[0], date_of("pickup_datetime").alias(daily_keys[1]), "voids"
            ),
            True,
        )
    )
    trip_count, gross_revenue, cancelled_count, refund, void_count = (
        F.zeroifnull(F.sum(name))
        for name in ("trips", "gross", "cancelled", "refund", "voids")
    )
    return cast_decimals_to_double(
        entries.groupBy(*daily_keys).agg(
            trip_count.alias("total_trips"),
            cancelled_count.alias("voided_trips"),
            (void_count - cancelled_count).alias("unmatched_voids"),
            gross_revenue.alias("gross_revenue"),
            refund.alias("voided_revenue"),
            (gross_revenue - refund).alias("net_revenue"),
        )
    )
