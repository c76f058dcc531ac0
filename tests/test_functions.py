"""Tests for shared column expressions and configuration."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from meterhouse import CleaningRules, Selection
from meterhouse.functions import calendar, labels
from meterhouse.functions.exact import exact_sum, round_decimals_to_double
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.functions.numeric import encode_cyclical
from tests.builders import at


def evaluate_column(spark, column, rows, schema):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema).select(column).collect()
    ]


def test_exact_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(7)
    groups = {
        key: [
            round(rng.uniform(0, 10 ** rng.randint(0, 6)), digits)
            for _ in range(key % 4 + 1)
        ]
        for key, digits in enumerate([1, 2, 2, 3, 7] * 400)
    }
    groups |= {
        -1: [12.34, 12.35],
        -2: [12.339999999999998, 12.35],
        -3: [1.005],
        -4: [1e12, 0.01],
    }
    rows = [(key, amount) for key, amounts in groups.items() for amount in amounts]
    aggregated_df = (
        create_local_dataframe(spark, rows, "key int, amount double")
        .repartition(5)
        .groupBy("key")
        .agg(
            exact_sum("amount").alias("total"),
            (exact_sum("amount") / F.count("*")).alias("mean"),
        )
    )
    expected = {
        key: sum(Decimal(repr(x)) for x in amounts) for key, amounts in groups.items()
    }
    assert {row.key: row.total for row in aggregated_df.collect()} == expected
    assert {
        row.key: row.mean for row in round_decimals_to_double(aggregated_df).collect()
    } == {
        key: float((total / len(groups[key])).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for key, total in expected.items()
    }


def test_exact_sum_preserves_cent_precision_with_large_amounts(spark):
    amounts = [1e17, 0.01, 2e17, 0.02]
    total = evaluate_column(spark, exact_sum("amount"), zip(amounts), "amount double")
    assert total == [Decimal("300000000000000000.03")]


@pytest.mark.parametrize("amounts", [[1e25], [-1e19], [6e18, 6e18]])
def test_exact_sum_overflow_raises_with_column_name(spark, amounts):
    with pytest.raises(SparkRuntimeException, match="tolls is too large"):
        evaluate_column(spark, exact_sum("tolls"), zip(amounts), "tolls double")


def test_minute_boundaries_use_wall_clock_time_across_dst_transitions(spark):
    expected = {
        ("2025-01-01 10:00:59", "2025-01-01 10:01:01"): 1,
        ("2025-01-01 10:00:00", "2025-01-01 10:00:59.999999"): 0,
        ("2025-03-09 01:50", "2025-03-09 02:30"): 40,
        ("2025-11-02 00:30", "2025-11-02 02:30"): 120,
    }
    rows = [tuple(map(at, interval)) for interval in expected]
    minutes = calendar.count_minute_boundaries("a", "b")
    assert evaluate_column(
        spark, minutes, rows, "a timestamp_ntz, b timestamp_ntz"
    ) == [*expected.values()]


def test_day_of_week_is_zero_based_from_sunday(spark):
    day_name = calendar.day_name(calendar.day_of_week("day"))
    days = [date(2025, 1, 5), date(2025, 1, 11), date(1969, 12, 1)]
    assert evaluate_column(
        spark, calendar.day_of_week("day"), zip(days), "day date"
    ) == [0, 6, 1]
    assert evaluate_column(spark, day_name, zip(days), "day date") == [
        "Sunday",
        "Saturday",
        "Monday",
    ]


@pytest.mark.parametrize("months", [[], [3], [1, 2, 3], [1, 3, 4, 12]])
def test_in_months_covers_exactly_the_given_months(spark, months):
    days = [
        date(year, m, day)
        for year in (2025, 2026)
        for m in range(1, 13)
        for day in (1, 28)
    ]
    predicate = calendar.in_months("day", [date(2025, month, 1) for month in months])
    expected = [day.year == 2025 and day.month in months for day in days]
    assert evaluate_column(spark, predicate, zip(days), "day date") == expected


def test_compact_counts_round_half_to_even(spark):
    expected = {
        0: "0K",
        500: "0K",
        1_500: "2K",
        2_500: "2K",
        999_999: "1000K",
        1_000_000: "1.0M",
        1_150_000: "1.2M",
        3_450_000: "3.4M",
        3_450_001: "3.5M",
    }
    actual = evaluate_column(
        spark, labels.format_compact_count("n"), zip(expected), "n long"
    )
    assert actual == list(expected.values())


def test_cyclical_encoding_has_exact_zeros(spark):
    encoded = F.array(*encode_cyclical("month", F.col("month"), 12))
    assert evaluate_column(spark, encoded, zip([3, 6, 12]), "month int") == [
        [1, 0],
        [0, -1],
        [0, 1],
    ]


def test_selection_accepts_case_insensitive_display_names():
    assert Selection.of(" GREEN cab").taxi_types == ("green",)
    assert Selection.of(["Green Cab", "yellow"], [2025, 2024]) == Selection.of(
        "All", [2024, 2025]
    )
    assert [selection.name for selection in Selection.of("all").breakdown] == [
        "all",
        "yellow",
        "green",
    ]
    assert [selection.name for selection in Selection.of("green").breakdown] == [
        "green"
    ]


@pytest.mark.parametrize("arguments", [("blue",), ([],), ("all", [])])
def test_rejects_invalid_selections(arguments):
    with pytest.raises(ValueError):
        Selection.of(*arguments)


def test_cleaning_rules_derive_years_from_date_range():
    assert CleaningRules().years == (2025,)
    assert CleaningRules.for_years([2025, 2023]).years == (2023, 2024, 2025)
