"""The ten trip validation rules, and the repairs applied to valid trips.

A rejected trip is attributed to the first rule it fails; a null, NaN or infinite value fails its
rule. Rule 9 is the exception: it imputes a missing passenger count with the fleet's median over
the trips that pass rules 1 to 8. That dependency is handled in two ways:

* for row-level output, :func:`compute_passenger_medians` scans once for the medians, and
  :func:`clean_trips` is then a plain filter;
* for aggregates, :func:`classify_groups` and :func:`aggregate_clean_trips` group first and apply
  rule 9 to the groups, so they need a single scan.

All functions take raw trips in the schema of :func:`meterhouse.sources.inputs.to_unified_schema`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.config import DEFAULT_RULES, TAXI_TYPES, CleaningRules
from meterhouse.functions import calendar
from meterhouse.functions.labels import lookup
from meterhouse.functions.numeric import finite_or_null
from meterhouse.session import materialize
from meterhouse.sources.schemas import TRIP_VALUES

PASSED = 0
TOTAL_RULE = 5
PASSENGER_RULE = 9
DEFAULT_PASSENGERS = 1

CLEAN_COLUMNS = (
    "taxi_type",
    "pickup_datetime",
    "dropoff_datetime",
    *TRIP_VALUES,
    "trip_date",
    "pickup_hour",
    "day_of_week",
    "duration_minutes",
)

# Fill value for missing passenger counts, keyed by taxi type.
PassengerFill = Mapping[str, int]
Keys = Sequence[Column | str]
Measures = Mapping[str, Column]


@dataclass(frozen=True)
class CleaningRule:
    """A numbered SQL predicate that a valid trip must satisfy."""

    number: int
    label: str
    condition: str


def in_period(rules: CleaningRules) -> str:
    start, end = (
        f"TIMESTAMP_NTZ'{day}'" for day in (rules.period_start, rules.period_end)
    )
    return f"pickup_datetime >= {start} AND pickup_datetime < {end}"


def build_trip_rules(rules: CleaningRules = DEFAULT_RULES) -> list[CleaningRule]:
    """Build the rules in order, using source columns where possible to allow predicate pushdown."""
    zone_range = f"between {rules.min_zone} and {rules.max_zone}"
    passenger_range = f"between {rules.min_passengers} and {rules.max_passengers}"
    duration_range = f"between {rules.min_duration} and {rules.max_duration}"
    conditions = {
        "dropoff after pickup": "dropoff_datetime > pickup_datetime",
        f"pickup from {rules.period_start} and before {rules.period_end}": in_period(
            rules
        ),
        f"fare at least {rules.min_fare:g}": _finite_and(
            "fare_amount", f">= {rules.min_fare}"
        ),
        f"fare at most {rules.max_fare:g}": f"fare_amount <= {rules.max_fare}",
        "total above 0": _finite_and("total_amount", "> 0"),
        "distance above 0": _finite_and("trip_distance", "> 0"),
        f"distance at most {rules.max_distance:g}": f"trip_distance <= {rules.max_distance}",
        f"both zones {zone_range}": f"pulocationid {zone_range} AND dolocationid {zone_range}",
        f"passengers {passenger_range}": f"coalesce(passengers, passenger_fill) {passenger_range}",
        f"minutes {duration_range}": f"duration_minutes {duration_range}",
    }
    return [
        CleaningRule(number, *entry)
        for number, entry in enumerate(conditions.items(), start=1)
    ]


def passes_rules_through(rule_number: int) -> Column:
    """Return a predicate for classified rows that pass rules 1 to ``rule_number``, inclusive."""
    return (F.col("rule_no") == PASSED) | (F.col("rule_no") > rule_number)


def with_derived_values(trips: DataFrame) -> DataFrame:
    """Add the derived columns used by the rules and reports, without applying repairs.

    ``passengers`` is the count rounded half to even, or null if it is missing or non-finite.
    """
    trip_date = calendar.date_of("pickup_datetime")
    return trips.withColumns(
        {
            "passengers": F.rint(finite_or_null("passenger_count")),
            "trip_date": trip_date,
            "trip_year": F.year(trip_date),
            "pickup_hour": calendar.hour_of("pickup_datetime"),
            "day_of_week": calendar.day_of_week(trip_date),
            "duration_minutes": calendar.count_minute_boundaries(
                "pickup_datetime", "dropoff_datetime"
            ),
        }
    )


def compute_passenger_medians(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> PassengerFill:
    """Compute each fleet's median passenger count for imputation. Triggers one scan."""
    passengers = F.rint(finite_or_null("passenger_count")).alias("passengers")
    counts_df = (
        _filter_plausible_trips(trips, rules)
        .groupBy("taxi_type", passengers)
        .agg(_trip_count())
    )
    return _collect_passenger_fill(counts_df)


def clean_trips(
    trips: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    fill: PassengerFill | None = None,
) -> DataFrame:
    """Return valid trips with repairs applied, selecting :data:`CLEAN_COLUMNS` and ``file_month``.

    Missing and negative tips become 0. Missing passenger counts are imputed per fleet from
    ``fill``, which defaults to the medians of ``trips``. Trips are not deduplicated.
    """
    fill = compute_passenger_medians(trips, rules) if fill is None else fill
    return (
        _with_passenger_fill(with_derived_values(trips), fill)
        .filter(_passes_all_rules(build_trip_rules(rules)))
        .withColumns({**_repair_expressions(), "passenger_count": _filled_passengers()})
        .selectExpr(*CLEAN_COLUMNS, "file_month")
    )


def classify_trips(
    trips: DataFrame, rules: CleaningRules, fill: PassengerFill
) -> DataFrame:
    """Add ``rule_no``: the first rule that a trip fails, or :data:`PASSED`."""
    derived_df = _with_passenger_fill(with_derived_values(trips), fill)
    return derived_df.withColumn("rule_no", _first_failed_rule(build_trip_rules(rules)))


def rejected_trips(
    trips: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    fill: PassengerFill | None = None,
) -> DataFrame:
    """Return the trips that :func:`clean_trips` drops, unrepaired, with their first failed rule."""
    fill = compute_passenger_medians(trips, rules) if fill is None else fill
    double_cols = [
        name for name, data_type in TRIP_VALUES.items() if data_type == "double"
    ]
    return (
        classify_trips(trips, rules, fill)
        .filter(F.col("rule_no") != PASSED)
        .withColumns({name: finite_or_null(name) for name in double_cols})
        .select(*trips.columns, "rule_no")
    )


def classify_groups(
    trips: DataFrame, rules: CleaningRules, keys: Keys, measures: Measures
) -> DataFrame:
    """Aggregate raw trips and classify the groups in a single scan.

    Trips are grouped by fleet, ``keys``, passenger count and their result under all rules except
    rule 9, which is then applied using medians weighted by group size. Each group has ``trips``,
    the ``measures``, ``passengers``, ``passenger_fill`` and the final ``rule_no``.

    All groups of a fleet share one window partition, so ``keys`` must have bounded cardinality:
    days, hours and zones are fine, amounts and timestamps are not.
    """
    other_rules = [
        rule for rule in build_trip_rules(rules) if rule.number != PASSENGER_RULE
    ]
    groups_df = _aggregate_by_rule(
        with_derived_values(trips), other_rules, keys, measures
    )
    return _apply_passenger_rule(_with_computed_passenger_fill(groups_df), rules)


def aggregate_clean_trips(
    trips: DataFrame,
    rules: CleaningRules,
    keys: Keys,
    measures: Measures,
    saved: bool = False,
) -> DataFrame:
    """Aggregate valid trips directly from the raw data, with repairs applied.

    Returns ``trips`` and ``measures`` by fleet, ``keys`` and the imputed ``passenger_count``.
    ``keys`` must have bounded cardinality, as in :func:`classify_groups`, unless ``saved`` is set.
    In that case the groups are eagerly materialized to the shared directory, which supports
    high-cardinality keys and makes repeated reads cheap.
    """
    repaired_df = with_derived_values(
        _filter_plausible_trips(trips, rules)
    ).withColumns(_repair_expressions())
    groups_df = _aggregate_by_rule(
        repaired_df, build_trip_rules(rules)[PASSENGER_RULE:], keys, measures
    )
    if saved:
        groups_df = materialize(groups_df)
        groups_df = _with_passenger_fill(groups_df, _collect_passenger_fill(groups_df))
    else:
        groups_df = _with_computed_passenger_fill(groups_df)
    return (
        _apply_passenger_rule(groups_df, rules)
        .filter(F.col("rule_no") == PASSED)
        .withColumn("passenger_count", _filled_passengers())
        .drop("passengers", "passenger_fill", "rule_no")
    )


def _finite_and(column: str, test: str) -> str:
    # Spark orders NaN above infinity, so one upper bound excludes both.
    return f"{column} {test} AND {column} < double('inf')"


def _passes_all_rules(rules: Sequence[CleaningRule]) -> Column:
    return F.expr(" AND ".join(f"({rule.condition})" for rule in rules))


def _first_failed_rule(rules: Sequence[CleaningRule]) -> Column:
    when_clauses = " ".join(
        f"WHEN ({rule.condition}) IS NOT TRUE THEN {rule.number}" for rule in rules
    )
    return F.expr(f"CASE {when_clauses} ELSE {PASSED} END")


def _repair_expressions() -> dict[str, Column]:
    return {
        "tip_amount": F.expr(f"if({_finite_and('tip_amount', '> 0')}, tip_amount, 0)"),
        "payment_type": F.expr("try_cast(rint(payment_type) AS int)"),
        "duration_minutes": F.expr("try_cast(duration_minutes AS int)"),
    }


def _filter_plausible_trips(trips: DataFrame, rules: CleaningRules) -> DataFrame:
    """Keep the trips that pass all rules before the passenger rule. These determine the medians."""
    return trips.filter(
        _passes_all_rules(build_trip_rules(rules)[: PASSENGER_RULE - 1])
    )


def _trip_count() -> Column:
    return F.count("*").alias("trips")


def _aggregate_by_rule(
    trips: DataFrame, rules: Sequence[CleaningRule], keys: Keys, measures: Measures
) -> DataFrame:
    rule_no = _first_failed_rule(rules).alias("rule_no")
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return trips.groupBy("taxi_type", *keys, "passengers", rule_no).agg(
        _trip_count(), *agg_exprs
    )


def _truncate_median(median: Column) -> Column:
    """Truncate the median to a bigint. Extreme values are clamped to fit and still fail validation."""
    median_or_default = F.coalesce(median, F.lit(DEFAULT_PASSENGERS))
    return F.greatest(F.lit(-9e18), F.least(F.lit(9e18), median_or_default)).cast(
        "bigint"
    )


def _collect_passenger_fill(groups_df: DataFrame) -> PassengerFill:
    median = _truncate_median(F.percentile("passengers", 0.5, F.col("trips")))
    return dict(groups_df.groupBy("taxi_type").agg(median).collect())


def _with_passenger_fill(df: DataFrame, fill: PassengerFill) -> DataFrame:
    fill_values = {
        taxi_type: fill.get(taxi_type, DEFAULT_PASSENGERS) for taxi_type in TAXI_TYPES
    }
    return df.withColumn("passenger_fill", lookup(F.col("taxi_type"), fill_values))


def _with_computed_passenger_fill(groups_df: DataFrame) -> DataFrame:
    eligible_passengers = F.when(
        passes_rules_through(PASSENGER_RULE - 1), F.col("passengers")
    )
    median = F.percentile(eligible_passengers, 0.5, F.col("trips")).over(
        Window.partitionBy("taxi_type")
    )
    return groups_df.withColumn("passenger_fill", _truncate_median(median))


def _filled_passengers() -> Column:
    return F.expr("try_cast(coalesce(passengers, passenger_fill) AS int)")


def _apply_passenger_rule(groups_df: DataFrame, rules: CleaningRules) -> DataFrame:
    fails_rule = passes_rules_through(PASSENGER_RULE - 1) & ~_passes_all_rules(
        [build_trip_rules(rules)[PASSENGER_RULE - 1]]
    )
    return groups_df.withColumn(
        "rule_no", F.when(fails_rule, PASSENGER_RULE).otherwise(F.col("rule_no"))
    )
