"""Tests for marts and reports built from a persisted warehouse."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from meterhouse import CleaningRules, Inputs, Lake, Selection
from meterhouse.analytics import fares, marts, reports, trends, zones
from meterhouse.analytics.star import InputStarSchema, StoredStar
from meterhouse.errors import MissingInputError
from meterhouse.models import features, pricing
from meterhouse.plans import marts as jobs
from meterhouse.plans.end_to_end import run_end_to_end
from meterhouse.plans.ingestion import store_zone_coordinates
from meterhouse.queries import marts as queries
from tests.builders import trip, write_inputs
from tests.checks import (
    assert_same_rows,
    collect_by_key,
    crash_before_publishing,
    run_reference_sql,
    collect_records,
    data_file_mtimes,
)


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    lake = Lake(spark)
    run_end_to_end(inputs, lake)
    store_zone_coordinates(inputs, lake)
    return lake


@pytest.mark.parametrize(
    ("analysis", "definition"),
    [
        (fares.trip_summary, "clean_summary"),
        (fares.tipping_by_payment_type, "tipping_by_payment_type"),
        (trends.service_gaps, "service_gaps"),
        (zones.borough_flows, "borough_flows"),
        (zones.top_demand_zones, "top_demand_zones"),
        (zones.zone_quantiles, "approx_zone_quantiles"),
        (features.fare_features, "fare_features"),
        (pricing.zone_profile, "zone_profile"),
    ],
)
def test_warehouse_analyses_match_reference_sql(
    warehouse, awkward_dir, analysis, definition
):
    assert_same_rows(
        collect_records(analysis(StoredStar(warehouse))),
        run_reference_sql(definition, awkward_dir),
    )


def test_published_marts_are_queryable_by_name(spark, warehouse, awkward_dir):
    summary = collect_by_key(jobs.build_marts(warehouse), "mart")
    assert len(summary) == 5
    for name, mart in summary.items():
        expected = run_reference_sql(name, awkward_dir)
        total_trips = sum(row["total_trips"] for row in expected)
        assert_same_rows(collect_records(spark.table(name)), expected)
        assert list(mart.values()) == [
            name,
            len(expected),
            total_trips,
            True,
            list(expected[0]),
        ]
    assert collect_by_key(jobs.build_marts(warehouse), "mart") == summary


def test_empty_or_failing_mart_does_not_block_other_marts(
    warehouse, monkeypatch, caplog
):
    def failing(star):
        return star.zones().select(
            F.raise_error("made-up failure").cast("int").alias("id")
        )

    def empty(star):
        return marts.agg_revenue_daily(star).limit(0)

    monkeypatch.setattr(marts, "MARTS", (failing, empty, marts.agg_revenue_daily))
    assert [mart.passed for mart in jobs.build_marts(warehouse).collect()] == [
        False,
        False,
        True,
    ]
    assert "mart failing failed" in caplog.text
    assert "mart empty is empty" in caplog.text


def test_reports_are_written_without_modifying_warehouse(warehouse, awkward_dir):
    initial_mtimes = data_file_mtimes(warehouse.path("warehouse"))
    counts = dict(jobs.build_reports(warehouse).collect())
    assert len(counts) == 12
    for name, count in counts.items():
        expected = run_reference_sql(name, awkward_dir)
        assert_same_rows(collect_records(warehouse.report(name).read()), expected)
        assert count == len(expected)
    assert data_file_mtimes(warehouse.path("warehouse")) == initial_mtimes


@pytest.mark.parametrize("job", [jobs.build_marts, jobs.build_reports])
def test_jobs_raise_when_warehouse_is_missing(lake, job):
    with pytest.raises(MissingInputError, match="first"):
        job(lake)


def test_reports_filter_by_taxi_type_and_year(spark, tmp_path):
    green_trips = [
        trip("2024-05-01", total_amount=5.0),
        trip("2025-05-01", total_amount=7.0),
    ]
    input_dir = write_inputs(tmp_path, yellow=[trip("2024-06-01")], green=green_trips)
    star = InputStarSchema(spark, input_dir, CleaningRules.for_years([2024, 2025]))
    selection = Selection.of("Green Cab", [2024])
    assert reports.kpi_overview(star, selection).collect() == [
        ("green", 1, 5.0, 2.0, 5.0)
    ]
    assert reports.market_share(star, selection).collect() == [
        ("Green Cab", 1, 5.0, 1.0)
    ]
    assert reports.monthly_trips(star, selection).collect() == [
        ("green", "2024-05", 2024, 5, 1, 0, 1, "0K")
    ]


def test_combined_revenue_is_zero_or_null_when_a_fleet_has_no_trips(spark, tmp_path):
    star = InputStarSchema(spark, write_inputs(tmp_path, yellow=[trip()]))
    kpis = collect_by_key(reports.kpi_overview(star), "selection")
    monthly = collect_by_key(reports.monthly_revenue(star), "selection")
    assert (kpis["all"]["total_revenue"], kpis["yellow"]["total_revenue"]) == (0, 12.0)
    assert (monthly["all"]["revenue"], monthly["all"]["revenue_all_days"]) == (
        None,
        12.0,
    )
    assert ("Green Cab", 0, None, None) in reports.market_share(star).collect()


def test_day_types_are_sorted_holiday_first(spark, awkward_dir):
    comparison_df = queries.agg_holiday_comparison(spark, awkward_dir)
    for mart_df in (comparison_df, spark.table("agg_holiday_comparison")):
        assert [row.day_type for row in mart_df.collect()] == [
            "Holiday",
            "Weekend",
            "Weekday",
        ]


def test_interrupted_refresh_does_not_double_count_files(spark, awkward_dir, lake):
    star = InputStarSchema(spark, awkward_dir)
    refresh = partial(jobs.refresh_daily_mart, star.trips(), star.holidays(), lake)
    assert refresh(before=date(2025, 2, 1)) == 1
    with crash_before_publishing(jobs.DAILY_MART), pytest.raises(OSError):
        refresh()
    assert (refresh(before=date(2025, 10, 1)), refresh(), refresh()) == (2, 3, 3)
    daily_df = lake.mart(jobs.DAILY_MART).read().select(*marts.DAILY_COLUMNS)
    assert_same_rows(
        collect_records(daily_df), run_reference_sql("agg_revenue_daily", awkward_dir)
    )
