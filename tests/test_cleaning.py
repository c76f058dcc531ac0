"""Tests for trip validation boundaries, imputation and the cleaning job's failure handling."""

import logging
from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from meterhouse import CleaningRules, Inputs
from meterhouse.config import DEFAULT_RULES
from meterhouse.errors import DataQualityError, MissingInputError
from meterhouse.operators import cleaning, quality
from meterhouse.plans import cleaning as jobs
from tests.builders import trip, write_inputs
from tests.checks import (
    assert_same_rows,
    collect_by_key,
    crash_before_publishing,
    collect_records,
)

CASES = [
    (trip(seconds=0), 1),
    (trip(dropoff_datetime=None), 1),
    (trip("2024-12-31 23:59:59"), 2),
    (trip("2025-01-01 00:00:00"), 0),
    (trip("2025-12-31 23:59:59"), 0),
    (trip("2026-01-01 00:00:00"), 2),
    (trip(fare_amount=2.99), 3),
    (trip(fare_amount=3.0), 0),
    (trip(fare_amount=500.0), 0),
    (trip(fare_amount=500.01), 4),
    (trip(fare_amount=inf), 3),
    (trip(total_amount=0.0), 5),
    (trip(total_amount=nan), 5),
    (trip(total_amount=0.01), 0),
    (trip(trip_distance=0.0), 6),
    (trip(trip_distance=nan), 6),
    (trip(trip_distance=100.0), 0),
    (trip(trip_distance=100.01), 7),
    (trip(pulocationid=0), 8),
    (trip(pulocationid=263), 0),
    (trip(dolocationid=264), 8),
    (trip(passenger_count=0.5), 9),
    (trip(passenger_count=6.5), 0),
    (trip(passenger_count=6.51), 9),
    (trip(passenger_count=None), 0),
    (trip("2025-03-05 10:00:00", seconds=59), 10),
    (trip("2025-03-05 10:00:59", seconds=2), 0),
    (trip(seconds=480 * 60 + 59), 0),
    (trip(seconds=481 * 60), 10),
    (trip(seconds=1, passenger_count=0), 9),
    (trip(fare_amount=0.0, trip_distance=0.0), 3),
]


@pytest.fixture
def raw(spark, tmp_path):
    return lambda **trips: Inputs(spark, write_inputs(tmp_path, **trips)).trips()


def test_trips_are_classified_by_first_failed_rule(raw):
    trips_df = raw(
        green=[
            {**row, "payment_type": case_id} for case_id, (row, _) in enumerate(CASES)
        ]
    )
    passenger_medians = cleaning.compute_passenger_medians(trips_df)
    by_row_df = cleaning.classify_trips(trips_df, DEFAULT_RULES, passenger_medians)
    by_group_df = cleaning.classify_groups(
        trips_df, DEFAULT_RULES, ["payment_type"], {}
    )
    for classified_df in (by_row_df, by_group_df):
        actual = [
            row.rule_no for row in classified_df.orderBy("payment_type").collect()
        ]
        assert actual == [rule_no for _, rule_no in CASES]


@pytest.mark.parametrize(
    ("counts", "kept"),
    [
        ([None], [1]),
        ([2, 5, None], [2, 3, 5]),
        ([0, 4, 9, None], [4, 4]),
        ([0, 1, None], [1]),
        ([6, 8, None], [6]),
        ([2.5, 2.5, inf], [2, 2, 2]),
    ],
)
def test_imputes_missing_passenger_counts_with_truncated_median_per_taxi_type(
    raw, counts, kept
):
    invalid_trips = [trip(passenger_count=6, fare_amount=0.0)] * 9
    green_trips = [*(trip(passenger_count=count) for count in counts), *invalid_trips]
    cleaned_df = cleaning.clean_trips(
        raw(green=green_trips, yellow=[trip(passenger_count=6)] * 9)
    )
    actual = [
        row.passenger_count for row in cleaned_df.collect() if row.taxi_type == "green"
    ]
    assert sorted(actual) == kept


def test_cleaning_thresholds_are_configurable(raw):
    trips_df = raw(
        yellow=[trip("2024-06-01"), trip("2024-06-01", fare_amount=60.0), trip()]
    )
    rules = CleaningRules(date(2024, 1, 1), date(2025, 1, 1), max_fare=50)
    cleaned_df = cleaning.clean_trips(trips_df, rules).select(
        "trip_date", "fare_amount"
    )
    assert cleaned_df.collect() == [(date(2024, 6, 1), 10.0)]


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = cleaning.clean_trips(Inputs(spark, awkward_dir).trips())
    assert_same_rows(
        collect_records(cleaning.clean_trips(cleaned_df)), collect_records(cleaned_df)
    )


def test_postcondition_failure_prevents_publishing(spark, tmp_path, lake, monkeypatch):
    inputs = Inputs(spark, write_inputs(tmp_path, yellow=[trip()], green=[trip()]))
    jobs.store_clean_trips(inputs, lake)
    original_clean_trips = cleaning.clean_trips

    def clean_with_invalid_tips(*args):
        bad_tip = F.when(F.col("taxi_type") == "green", -1.0).otherwise(9.0)
        return original_clean_trips(*args).withColumn("tip_amount", bad_tip)

    monkeypatch.setattr(cleaning, "clean_trips", clean_with_invalid_tips)
    with pytest.raises(DataQualityError, match="green.*min_tip"):
        jobs.run_cleaning(inputs, lake)
    with pytest.raises(DataQualityError, match="green.*min_tip"):
        quality.validate_cleaning(inputs.trips())
    assert [row.tip_amount for row in lake.cleaned_trips().collect()] == [1.0, 1.0]
    assert not lake.clean("weather").exists()


def test_skips_missing_taxi_type_and_warns_on_empty_result(
    spark, tmp_path, lake, caplog
):
    inputs = Inputs(
        spark, write_inputs(tmp_path, yellow=[trip(fare_amount=1.0)], green=None)
    )
    with caplog.at_level(logging.INFO, "meterhouse"):
        counts = collect_by_key(jobs.run_cleaning(inputs, lake), "dataset")
    assert (counts["yellow"]["rows_removed"], counts["green"]["rows_in"]) == (1, 0)
    for message in (
        "skipping green",
        "no yellow trip passed",
        "fare at least 3",
        "negative_tips",
    ):
        assert message in caplog.text


def test_clears_stale_trips_when_taxi_type_has_no_source_files(
    spark, tmp_path, lake, caplog
):
    jobs.run_cleaning(
        Inputs(spark, write_inputs(tmp_path / "a", [trip()], [trip()])), lake
    )
    with caplog.at_level(logging.INFO, "meterhouse"):
        inputs = Inputs(
            spark, write_inputs(tmp_path / "b", [trip(fare_amount=77.5)], None)
        )
        counts = collect_by_key(jobs.run_cleaning(inputs, lake), "dataset")
    assert counts["green"]["rows_out"] == lake.clean("green").read().count() == 0
    assert lake.cleaned_trips().select("taxi_type").collect() == [("yellow",)]
    assert caplog.text.split("cleaned trips as stored")[1].count("77.5") == 3


def test_failed_step_is_retried_once(spark, tmp_path, lake):
    inputs = Inputs(spark, write_inputs(tmp_path, yellow=[trip()]))
    with crash_before_publishing("clean/yellow", times=1):
        assert (
            collect_by_key(jobs.run_cleaning(inputs, lake), "dataset")["yellow"][
                "rows_out"
            ]
            == 1
        )


@pytest.mark.parametrize("table", ["weather_daily", "holidays"])
def test_missing_weather_or_holidays_input_raises(spark, tmp_path, lake, table):
    inputs = Inputs(
        spark, write_inputs(tmp_path, yellow=None, green=None, **{table: None})
    )
    with pytest.raises(MissingInputError, match=table):
        jobs.run_cleaning(inputs, lake)
