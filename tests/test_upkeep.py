"""Tests that marts and reports stay in sync across revisions, increments, withdrawals and rebuilds."""

from datetime import date

import pytest

from meterhouse import CleaningRules, Inputs, Selection
from meterhouse.analytics.marts import MARTS
from meterhouse.analytics.star import StoredStar
from meterhouse.config import GREEN, YELLOW
from meterhouse.plans import marts, revisions
from meterhouse.plans.end_to_end import run_end_to_end, run_increment
from meterhouse.plans.ingestion import store_zone_coordinates
from meterhouse.plans.withdrawal import withdraw_files
from meterhouse.queries import upkeep
from meterhouse.sources.lake import FACT
from tests.builders import (
    at,
    write_monthly_file,
    holiday_body,
    trip,
    weather_body,
    write_inputs,
)
from tests.checks import assert_same_rows, crash_before_publishing, collect_records

LOOKUP_TABLES = {
    "zone_lookup": [(1, "North", "Docks", "Core")],
    "weather_daily": [(at("2025-01-06"), 4.0, 6.0, 1.0, 0.0, 0)],
    "holidays": [(at("2025-01-06"), "Old feast", 2025)],
    "weather_responses": [
        (1, 2025, 200, weather_body(["2025-01-06"], precipitation_sum=[9.0]))
    ],
    "holiday_responses": [(1, 2025, 200, holiday_body("2025-01-07", "2025-11-03"))],
}


class FactOnlyStarSchema(StoredStar):
    """Star schema that ignores the summary table and always computes from the fact table."""

    def summary(self):
        return None


def assert_marts_match_fact_table(lake):
    for mart in MARTS:
        published_df = lake.spark.table(mart.__name__)
        assert_same_rows(
            collect_records(published_df),
            collect_records(mart(FactOnlyStarSchema(lake))),
        )


@pytest.fixture
def inputs(spark, tmp_path, lake):
    """Write monthly input files and build the warehouse and marts from them."""
    input_dir = write_inputs(tmp_path / "in", yellow=None, green=None, **LOOKUP_TABLES)
    write_monthly_file(
        input_dir,
        YELLOW,
        "2025-01",
        [trip("2025-01-06"), trip("2025-01-06", fare_amount=2.0)],
    )
    write_monthly_file(input_dir, GREEN, "2025-01", [trip("2025-01-07")])
    write_monthly_file(
        input_dir, YELLOW, "2025-02", [trip("2025-01-06"), trip("2025-02-04")]
    )
    run_end_to_end(Inputs(spark, input_dir), lake)
    marts.build_marts(lake)
    return Inputs(spark, input_dir)


def test_marts_stay_consistent_after_revision_incremental_load_and_rebuild(
    spark, inputs, lake
):
    with crash_before_publishing("agg_revenue_daily"), pytest.raises(OSError):
        revisions.update_holiday_flags(inputs, lake)
    marts.register_views(lake)
    assert_marts_match_fact_table(lake)

    write_monthly_file(inputs.folder.path, GREEN, "2025-11", [trip("2025-11-03")])
    run_increment(inputs, lake)
    assert_marts_match_fact_table(lake)
    holidays_df = spark.sql(
        "SELECT string(trip_date) FROM agg_revenue_daily WHERE is_holiday"
    )
    assert sorted(holidays_df.collect()) == [("2025-01-07",), ("2025-11-03",)]

    store_zone_coordinates(inputs, lake)
    marts.build_reports(lake, Selection.of("yellow"))
    run_end_to_end(inputs, lake, CleaningRules(min_fare=1))
    assert_marts_match_fact_table(lake)
    assert spark.table("holiday_volume").drop("day_label").collect() == [
        ("yellow", False, 4)
    ]
    assert marts.refresh_published(lake) == []


def test_interrupted_withdrawal_completes_before_corrected_file_is_loaded(inputs, lake):
    unaffected_rows = collect_records(
        lake.table(FACT).read().filter("month(file_month) = 1")
    )
    with crash_before_publishing("clean/yellow"), pytest.raises(OSError):
        withdraw_files(
            lake, [("yellow", date(2025, 2, 1)), ("green", date(2025, 9, 1))]
        )
    write_monthly_file(
        inputs.folder.path, YELLOW, "2025-02", [trip("2025-02-05", total_amount=30.0)]
    )
    run_increment(inputs, lake)

    fact_df = lake.table(FACT).read()
    assert_same_rows(
        collect_records(fact_df.filter("month(file_month) = 1")), unaffected_rows
    )
    corrected_df = fact_df.filter("month(file_month) = 2").select(
        "trip_id", "total_amount"
    )
    assert corrected_df.collect() == [(5, 30)]
    assert lake.raw("yellow").read().count() == 3
    assert sorted(row.day for row in lake.table("dim_time").read().collect()) == [
        5,
        6,
        7,
    ]
    assert lake.path("raw/yellow/commit=1/file_month=2025-02-01") in lake.unused_paths()
    assert_marts_match_fact_table(lake)


def test_withdrawal_deletes_late_trips_but_keeps_duplicates_in_other_files(
    spark, tmp_path, lake
):
    late_trip = trip("2025-01-06", file_month=date(2025, 3, 20))
    yellow_trips = [
        trip("2025-01-06"),
        late_trip,
        trip("2025-03-05"),
        trip("2025-12-24"),
    ]
    input_dir = write_inputs(
        tmp_path / "in", yellow_trips, [trip("2025-03-05", total_amount=7.5)]
    )
    assert sorted(
        upkeep.withdraw_trip_files(spark, input_dir, lake.root).collect()
    ) == [
        (date(2025, 1, 6), 2, 1, True, 1, 12.0),
        (date(2025, 3, 5), 2, 1, True, 1, 7.5),
        (date(2025, 12, 24), 1, 0, False, None, None),
    ]
    withdraw_files(lake, upkeep.FAULTY_FILES)
    assert spark.table(FACT).count() == 2
    withdraw_files(lake, [("yellow", date(2025, 1, 1)), ("green", date(2025, 3, 1))])
    assert [
        spark.table(name).count() for name in (FACT, "dim_time", marts.DAILY_MART)
    ] == [0, 0, 0]


def test_refresh_publishes_trip_weather_and_holiday_changes(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, [trip("2025-01-06")], [trip("2025-11-03")], **LOOKUP_TABLES
    )
    assert set(upkeep.refresh_marts_and_reports(spark, input_dir).collect()) == {
        ("agg_revenue_daily", "2025-01-06", False, None, 1, 12.0),
        ("agg_revenue_daily", "2025-11-03", True, None, 1, 12.0),
        ("agg_weather_vs_trips", "2025-01-06", None, "Rainy", 1, 12.0),
        ("agg_revenue_by_zone", "1", None, None, 2, 24.0),
        ("agg_heatmap_hour_day", "1/0", None, None, 2, 24.0),
        ("agg_holiday_comparison", "Holiday", None, None, 1, 12.0),
        ("agg_holiday_comparison", "Weekday", None, None, 1, 12.0),
        ("holiday_volume", "all/true", True, None, 1, None),
        ("holiday_volume", "all/false", False, None, 1, None),
        ("holiday_volume", "green/true", True, None, 1, None),
        ("holiday_volume", "yellow/false", False, None, 1, None),
    }
