"""Data quality metrics for trip cleaning, and validation of its output."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.config import DEFAULT_RULES, TAXI_TYPES, CleaningRules
from meterhouse.errors import DataQualityError
from meterhouse.functions import calendar
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.functions.numeric import finite_or_null, percent
from meterhouse.operators import cleaning
from meterhouse.operators.cleaning import (
    PASSED,
    PASSENGER_RULE,
    TOTAL_RULE,
    passes_rules_through,
)
from meterhouse.sources.schemas import TRIP_VALUES

TRIP_KEY_COLUMNS = ("taxi_type", "pickup_datetime", "dropoff_datetime", *TRIP_VALUES)


def counts_by_rule(
    raw_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count raw trips by fleet and first failed rule. One scan feeds the funnel and the medians."""
    negative_tips = F.count_if(finite_or_null("tip_amount") < 0)
    return (
        cleaning.classify_groups(raw_trips, rules, [], {"negative_tips": negative_tips})
        .groupBy("taxi_type", "passenger_fill", "rule_no")
        .agg(
            F.sum("trips").alias("trips"),
            _sum_where("trips", F.isnull("passengers")).alias("null_passengers"),
            F.sum("negative_tips").alias("negative_tips"),
        )
    )


def build_cleaning_funnel(
    rule_counts: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return row counts before and after each rule, per fleet, from :func:`counts_by_rule`."""
    labels = {rule.number: rule.label for rule in cleaning.build_trip_rules(rules)} | {
        PASSED: "passed"
    }
    steps = create_local_dataframe(
        rule_counts.sparkSession,
        [(taxi_type, *step) for taxi_type in TAXI_TYPES for step in labels.items()],
        "taxi_type string, rule_no int, rule_label string",
    )
    remaining_steps_window = (
        Window.partitionBy("taxi_type")
        .orderBy(F.col("rule_no") == PASSED, "rule_no")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        steps.join(rule_counts, ["taxi_type", "rule_no"], "left")
        .withColumn("rows_removed", F.zeroifnull("trips"))
        .withColumn("rows_before", F.sum("rows_removed").over(remaining_steps_window))
        .filter(F.col("rule_no") != PASSED)
        .select(
            *steps.columns,
            "rows_before",
            "rows_removed",
            (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"),
            percent("rows_removed", "rows_before").alias("pct_removed"),
        )
        .sortWithinPartitions("taxi_type", "rule_no")
    )


def count_corrections(rule_counts: DataFrame) -> DataFrame:
    """Count corrected tips and imputed passenger counts per fleet, from :func:`counts_by_rule`."""
    fleets = create_local_dataframe(
        rule_counts.sparkSession, zip(TAXI_TYPES), "taxi_type string"
    )
    passenger_fill = F.coalesce(
        F.max("passenger_fill"), F.lit(cleaning.DEFAULT_PASSENGERS)
    )
    return (
        fleets.join(rule_counts, "taxi_type", "left")
        .groupBy("taxi_type")
        .agg(
            F.zeroifnull(F.sum("trips")).alias("raw_rows"),
            F.zeroifnull(F.sum("null_passengers")).alias("raw_null_passengers"),
            _sum_where("negative_tips", passes_rules_through(TOTAL_RULE)).alias(
                "negative_tips"
            ),
            passenger_fill.alias("median_passengers"),
            _sum_where(
                "null_passengers", passes_rules_through(PASSENGER_RULE - 1)
            ).alias("imputed_passengers"),
        )
    )


@dataclass(frozen=True)
class QualityCheck:
    """A post-condition that aggregates ``value`` with ``combine`` and compares it to ``limit``."""

    name: str
    combine: Callable[[Column | str], Column]
    value: Column
    compare: Callable[[float, float], bool]
    limit: float

    def holds(self, metric_value: float | None) -> bool:
        """Return whether the check passes. A null metric (no trips to aggregate) passes."""
        return metric_value is None or self.compare(metric_value, self.limit)


class Postconditions:
    """The eight quality checks that cleaned trips must pass before they are published."""

    def __init__(self, rules: CleaningRules = DEFAULT_RULES) -> None:
        passengers = F.rint(finite_or_null("passenger_count"))
        violations = {
            "bad_period": ~F.expr(cleaning.in_period(rules)),
            "bad_duration": ~F.col("duration_minutes").between(
                rules.min_duration, rules.max_duration
            ),
            "bad_passengers": ~passengers.between(
                rules.min_passengers, rules.max_passengers
            ),
        }
        self.checks = [
            QualityCheck(
                "min_fare",
                F.min,
                finite_or_null("fare_amount"),
                operator.ge,
                rules.min_fare,
            ),
            QualityCheck(
                "max_fare",
                F.max,
                finite_or_null("fare_amount"),
                operator.le,
                rules.max_fare,
            ),
            QualityCheck(
                "min_total", F.min, finite_or_null("total_amount"), operator.gt, 0
            ),
            QualityCheck(
                "min_tip", F.min, finite_or_null("tip_amount"), operator.ge, 0
            ),
            QualityCheck(
                "min_distance", F.min, finite_or_null("trip_distance"), operator.gt, 0
            ),
            *(
                QualityCheck(name, F.sum, violation.cast("int"), operator.eq, 0)
                for name, violation in violations.items()
            ),
        ]

    def measures(self) -> dict[str, Column]:
        """Return each check's aggregate expression, keyed by check name."""
        return {
            check.name: check.combine(check.value).alias(check.name)
            for check in self.checks
        }

    def broken(self, metrics: Mapping[str, float | None]) -> list[str]:
        return [
            check.name
            for check in self.checks
            if not check.holds(metrics.get(check.name))
        ]

    def enforce(self, taxi_type: str, metrics: Mapping[str, float | None]) -> None:
        """Raise ``DataQualityError`` with the name and value of every failed check, if any."""
        if failed_checks := self.broken(metrics):
            details = ", ".join(f"{name} = {metrics[name]}" for name in failed_checks)
            raise DataQualityError(
                f"cleaned {taxi_type} trips break post-conditions: {details}"
            )


def validate_cleaning(
    raw_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the post-conditions on raw and cleaned trips; raise if cleaned trips violate one.

    The scan that computes the raw metrics also yields the medians that cleaning needs.
    """
    postconditions = Postconditions(rules)
    measures = postconditions.measures()
    raw_metric_rows = (
        cleaning.classify_groups(raw_trips, rules, [], measures)
        .groupBy("taxi_type", "passenger_fill")
        .agg(
            *(
                check.combine(check.name).alias(check.name)
                for check in postconditions.checks
            )
        )
        .collect()
    )
    passenger_fill = {row.taxi_type: row.passenger_fill for row in raw_metric_rows}
    clean_metrics = cleaning.clean_trips(raw_trips, rules, passenger_fill).groupBy(
        "taxi_type"
    )
    clean_metrics = clean_metrics.agg(*measures.values())

    report_rows = []
    for stage, rows in {
        "raw": raw_metric_rows,
        "clean": clean_metrics.collect(),
    }.items():
        metrics_by_fleet = {row.taxi_type: row.asDict() for row in rows}
        for taxi_type in TAXI_TYPES:
            metrics = metrics_by_fleet.get(taxi_type, {})
            if stage == "clean":
                postconditions.enforce(taxi_type, metrics)
            passed = not postconditions.broken(metrics)
            report_rows.append((taxi_type, stage, *map(metrics.get, measures), passed))
    measures_ddl = clean_metrics.drop("taxi_type").schema.toDDL()
    schema = f"taxi_type string, stage string, {measures_ddl}, passed boolean"
    count_columns = [
        check.name for check in postconditions.checks if check.combine is F.sum
    ]
    return create_local_dataframe(raw_trips.sparkSession, report_rows, schema).fillna(
        0, count_columns
    )


def count_by_arrival_delay(
    raw_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count each monthly file's rows by arrival delay, in months since pickup."""
    keys = [
        calendar.month_start("file_month").alias("file_month"),
        calendar.calendar_month_diff("file_month", "trip_date").alias("months_late"),
    ]
    groups = cleaning.classify_groups(
        raw_trips, rules, keys, {"revenue": F.sum("total_amount")}
    )
    is_clean = F.col("rule_no") == PASSED
    return groups.groupBy("taxi_type", "file_month", "months_late").agg(
        F.sum("trips").alias("row_count"),
        _sum_where("trips", is_clean).alias("clean_rows"),
        _sum_where("revenue", is_clean).alias("clean_revenue"),
    )


def repeated_trips(clean_trips: DataFrame) -> DataFrame:
    """Return one row per duplicated cleaned trip, with the revenue its duplicates add."""
    return (
        clean_trips.groupBy(*TRIP_KEY_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .withColumn("surplus_revenue", F.col("total_amount") * (F.col("copies") - 1))
    )


def _sum_where(column_name: str, condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col(column_name))))
