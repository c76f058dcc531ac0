"""Additive trip totals, and the metrics that marts and reports derive from them.

"Totals by X" is a frame with ``taxi_type``, the keys X and the :data:`MEASURES`. Measures only ever
get added, so totals can be rolled up to a coarser grain or merged with later totals, and a key may
occur in several rows. Trips are reduced to totals inside each scan task, before any shuffle or
join, which is why a zone or day with a large share of all trips does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.config import DEFAULT_RULES, TAXI_TYPES, CleaningRules
from meterhouse.functions.exact import exact_sum
from meterhouse.operators import cleaning
from meterhouse.session import materialize

MEASURES = ("trips", "revenue", "fare", "tip", "distance", "minutes", "riders")

# The two grains of a summary. Between them they serve every mart and dashboard report, with at most
# one row per fleet and hour of the calendar, or per fleet, zone and year.
SUMMARY_GRAINS = {
    "hour": ("trip_year", "trip_date", "day_of_week", "pickup_hour"),
    "zone": ("trip_year", "pulocationid"),
}

# Every published metric is defined here once, as an aggregate over totals. Amounts and means are
# exact decimals. A fleet without trips has 0 trips and a null revenue.
METRICS = {
    "total_trips": "coalesce(sum(trips), 0)",
    "total_revenue": "sum(revenue)",
    "total_fare": "sum(fare)",
    "total_tip": "sum(tip)",
    "avg_revenue_per_trip": "sum(revenue) / sum(trips)",
    "avg_fare": "sum(fare) / sum(trips)",
    "avg_tip": "sum(tip) / sum(trips)",
    "avg_distance_miles": "sum(distance) / sum(trips)",
    "avg_duration_min": "cast(sum(minutes) AS decimal(20, 0)) / sum(trips)",
    "avg_passengers": "cast(sum(riders) AS decimal(20, 0)) / sum(trips)",
    **{
        f"{taxi_type}_trips": f"coalesce(sum(trips) FILTER (WHERE taxi_type = '{taxi_type}'), 0)"
        for taxi_type in TAXI_TYPES
    },
    **{
        f"{taxi_type}_revenue": f"sum(revenue) FILTER (WHERE taxi_type = '{taxi_type}')"
        for taxi_type in TAXI_TYPES
    },
}


def metric(name: str) -> Column:
    return F.expr(METRICS[name])


def metrics(*names: str) -> list[Column]:
    """The named :data:`METRICS`, for ``agg`` over totals."""
    return [F.expr(f"{METRICS[name]} AS {name}") for name in names]


def trip_totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Totals of cleaned trips or fact rows by ``keys``. Measures that nobody reads cost nothing."""
    return trips.groupBy("taxi_type", *keys).agg(*_measure_columns())


def grouped_trips(
    trips: DataFrame, *keys: Column | str, saved: bool = False, **measures: Column
) -> DataFrame:
    """The number of ``trips`` and any ``measures`` by fleet and ``keys``, stored if ``saved``."""
    named = [measure.alias(name) for name, measure in measures.items()]
    groups = trips.groupBy("taxi_type", *keys).agg(F.count("*").alias("trips"), *named)
    return materialize(groups) if saved else groups


def summarise(trips: DataFrame, *also_by: str) -> DataFrame:
    """Totals at both :data:`SUMMARY_GRAINS` from a single scan; ``grain`` tells them apart."""
    sets = [["taxi_type", *also_by, *keys] for keys in SUMMARY_GRAINS.values()]
    all_keys = dict.fromkeys(key for keys in sets for key in keys)
    grain = F.when(F.grouping("pulocationid") == 0, "zone").otherwise("hour")
    return trips.groupingSets(sets, *all_keys).agg(
        grain.alias("grain"), *_measure_columns()
    )


def clean_totals(
    raw_trips: DataFrame, *keys: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Totals of the trips that cleaning would keep, straight from the raw trips in one scan."""
    return (
        cleaning.aggregate_clean_trips(raw_trips, rules, keys, _sum_expressions())
        .withColumn("riders", F.col("trips") * F.col("passenger_count"))
        .drop("passenger_count")
    )


def _measure_columns() -> list[Column]:
    measures = {
        "trips": F.count("*"),
        **_sum_expressions(),
        "riders": F.sum("passenger_count"),
    }
    return [measures[name].alias(name) for name in MEASURES]


def _sum_expressions() -> dict[str, Column]:
    return {
        "revenue": exact_sum("total_amount"),
        "fare": exact_sum("fare_amount"),
        "tip": exact_sum("tip_amount"),
        "distance": exact_sum("trip_distance"),
        "minutes": F.sum("duration_minutes"),
    }
