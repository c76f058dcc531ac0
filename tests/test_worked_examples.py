"""Tests against hand-computed results for seven trips: ties, null groups and half-cent rounding."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pytest import approx

from meterhouse.queries import insights
from meterhouse.queries.catalog import QUERIES
from tests.builders import at, square_ring, trip, write_inputs

MON, TUE, SUN, NEXT_MON = (date(2025, 3, day) for day in (3, 4, 9, 10))
MARCH, MAY = date(2025, 3, 1), date(2025, 5, 1)
NONE = (None,)

# Trip defaults: zone 1 to zone 2, 2 miles, 10 minutes, a fare of 10 and a tip of 1.
DUPLICATE_TRIP = trip(
    "2025-03-04 09:00", total_amount=10.0, pulocationid=2, payment_type=None
)
TABLES = {
    "yellow": [
        trip("2025-03-03 08:00", total_amount=12.34, trip_distance=1.01),
        DUPLICATE_TRIP,
        {**DUPLICATE_TRIP, "file_month": MAY},
        trip(
            "2025-03-09 23:00",
            1_200,
            total_amount=20.0,
            pulocationid=3,
            tip_amount=-4.0,
        ),
        trip("2025-03-10 07:00", total_amount=40.0, pulocationid=9, dolocationid=1),
        trip("2025-04-01 08:00", fare_amount=1.0, file_month=MARCH),
    ],
    "green": [
        trip(
            "2025-03-03 08:30", total_amount=12.35, tip_amount=1.01, passenger_count=2
        ),
        trip("2025-03-10 07:00", total_amount=9.38),
    ],
    "zone_lookup": [
        (1, "North", "Docks", "Core"),
        (2, None, "Mill", None),
        (3, "South", "Mill", ""),
    ],
    "zone_shapes": [(7, 1, [square_ring(0.0, 0.0, 2.0)]), (8, 9, None)],
    "holidays": [(at("2025-03-09"), "Feast", 2025), (at("2025-03-09"), "Fair", 2025)],
    "weather_daily": [
        (at("2025-03-03"), 5.0, None, None, 0.0, 0),
        (at("2025-03-04"), 5.0, None, None, 6.0, 61),
        (at("2025-03-05"), 0.0, None, None, 0.0, 71),
        (at("2025-03-09"), 8.0, None, None, 0.0, 3),
    ],
}

# Maps each query name to a filter predicate followed by the expected rows.
EXPECTED = {
    "agg_revenue_daily": (
        "day(trip_date) IN (3, 9)",
        (
            MON,
            2025,
            3,
            "Monday",
            False,
            False,
            2,
            24.69,
            12.35,
            20,
            2.01,
            1.01,
            1,
            12.34,
            1,
            12.35,
        ),
        (SUN, 2025, 3, "Sunday", True, True, 1, 20, 20, 10, 0, 0, 1, 20, 0, None),
    ),
    "agg_revenue_by_zone": (
        "true",
        (
            1,
            "North",
            "Docks",
            "Core",
            3,
            34.07,
            11.36,
            30,
            3.01,
            1.67,
            10,
            1,
            2,
            12.34,
            21.73,
        ),
        (2, None, "Mill", None, 2, 20, 10, 20, 2, 2, 10, 2, 0, 20, None),
        (3, "South", "Mill", "", 1, 20, 20, 10, 0, 2, 20, 1, 0, 20, None),
    ),
    "agg_heatmap_hour_day": (
        "pickup_hour IN (8, 23)",
        (0, 23, "Sunday", True, 1, 20, 20, 2, 20, 1, 0),
        (1, 8, "Monday", False, 2, 24.69, 12.35, 1.51, 10, 1, 1),
    ),
    "agg_weather_vs_trips": (
        "day(date) NOT IN (4, 9)",
        (
            MON,
            "Clear",
            False,
            False,
            5,
            0,
            0,
            2,
            24.69,
            12.35,
            1.51,
            10,
            1.5,
            1.01,
            1,
            1,
        ),
        (date(2025, 3, 5), "Snowy", False, True, 0, 0, 71, 0, *NONE * 6, 0, 0),
    ),
    "agg_holiday_comparison": (
        "true",
        ("Holiday", 1, 1, 1, 20, 20, 20, 10, 0, 2, 20, 1, 1, 0, 20, None),
        (
            "Weekday",
            3,
            6,
            2,
            94.07,
            15.68,
            31.36,
            10,
            1,
            1.84,
            10,
            1.17,
            4,
            2,
            72.34,
            21.73,
        ),
    ),
    "revenue_rollup": (
        "rollup_level IN (3, 6, 7)",
        (3, "yellow", None, None, 5, 92.34, 4),
        (3, "green", None, None, 2, 21.73, 2.01),
        (6, None, None, "North", 3, 34.07, 3.01),
        (6, None, None, "South", 1, 20, 0),
        (6, None, None, None, 3, 60, 3),
        (7, None, None, None, 7, 114.07, 6.01),
    ),
    "mart_reconciliation": (
        "missing_trips != 0 OR missing_revenue != 0",
        ("agg_revenue_by_zone", 6, 7, 1, 74.07, 114.07, 40),
        ("agg_weather_vs_trips", 5, 7, 2, 64.69, 114.07, 49.38),
    ),
    "revenue_trend": (
        "true",
        (MON, 24.69, 1, 24.69, None, 24.69),
        (TUE, 20, 2, approx(22.345), None, 44.69),
        (SUN, 20, 3, approx(64.69 / 3), None, 64.69),
        (NEXT_MON, 49.38, 3, approx(89.38 / 3), 2, 114.07),
    ),
    "weather_demand_effect": (
        "true",
        ("Weekday", "Clear", 1, 2, 24.69, 10, 1),
        ("Weekday", "Rainy", 1, 2, 20, 10, 1),
        ("Holiday", "Cloudy", 1, 1, 20, 20, None),
    ),
    "weather_correlations": (
        "true",
        ("temp_mean_c", "total_trips", 3, approx(-1)),
        ("temp_mean_c", "total_revenue", 3, approx(-0.5)),
        ("temp_mean_c", "avg_duration_min", 3, approx(1)),
        ("precipitation", "total_trips", 3, approx(0.5)),
        ("precipitation", "total_revenue", 3, approx(-0.5)),
        ("precipitation", "avg_duration_min", 3, approx(-0.5)),
    ),
    "borough_flows": (
        "true",
        ("North", None, 3, 34.07, 1.67, 1),
        ("South", None, 1, 20, 2, 1),
        (None, None, 2, 20, 2, 2 / 3),
        (None, "North", 1, 40, 2, 1 / 3),
    ),
    "zone_peak_hours": (
        "location_id IN (1, 9)",
        (1, 1, 1, 8, 2, 2 / 3),
        (1, 2, 1, 7, 1, 1 / 3),
        (9, 1, 1, 7, 1, 1),
    ),
    "zone_balance": (
        "location_id < 3",
        ("yellow", 1, 1, 1, 0, 0),
        ("yellow", 2, 2, 4, 2, 1 / 3),
        ("green", 1, 2, 0, -2, -1),
        ("green", 2, 0, 2, 2, 1),
    ),
    "service_gaps": (
        "true",
        ("yellow", date(2025, 3, 5), date(2025, 3, 8), 4),
        ("green", TUE, SUN, 6),
    ),
    "repeated_trips": (
        "true",
        (
            "yellow",
            at("2025-03-04 09"),
            at("2025-03-04 09:10"),
            2,
            2,
            2,
            10,
            1,
            10,
            None,
            1,
            2,
            10,
        ),
    ),
    "late_trip_report": (
        "true",
        ("yellow", MARCH, -1, 1, 0, 0),
        ("yellow", MARCH, 0, 4, 4, 82.34),
        ("yellow", MAY, 2, 1, 1, 10),
        ("green", MARCH, 0, 2, 2, 21.73),
    ),
    "kpi_overview": (
        "selection != 'yellow'",
        ("all", 7, 114.07, 6.01, approx(114.07 / 7)),
        ("green", 2, 21.73, 6.01, approx(10.865)),
    ),
    "market_share": (
        "true",
        ("Yellow Cab", 5, 92.34, approx(92.34 / 114.07)),
        ("Green Cab", 2, 21.73, approx(21.73 / 114.07)),
    ),
    "monthly_revenue": (
        "selection = 'all'",
        ("all", "2025-03", 2025, 3, 74.07, 114.07),
    ),
    "monthly_trips": (
        "selection = 'green'",
        ("green", "2025-03", 2025, 3, 2, 0, 2, "0K"),
    ),
    "revenue_by_borough": (
        "selection = 'yellow'",
        ("yellow", "South", 20, 1),
        ("yellow", None, 20, 2),
        ("yellow", "North", 12.34, 3),
    ),
    "top_zones_by_revenue": (
        "selection = 'all'",
        ("all", 1, "Docks", "North", 34.07, 3),
        ("all", 2, "Mill", "South", 20, 1),
        ("all", 3, "Mill", None, 20, 2),
    ),
    "pickup_density_map": (
        "selection = 'all'",
        ("all", 7, 1, 3, 1, 1, "Docks", "North"),
        ("all", 8, 9, 1, *NONE * 4),
    ),
    "revenue_per_taxi_type": (
        "true",
        ("yellow", "Yellow Cab", 18.47, 1.8),
        ("green", "Green Cab", 10.87, 2),
    ),
    "hour_weekday_matrix": (
        "selection = 'all' AND day_order IN (1, 3, 7)",
        ("all", 1, "Senin", *NONE * 7, 2, 2, *NONE * 15),
        ("all", 3, "Rabu", *NONE * 24),
        ("all", 7, "Minggu", *NONE * 23, 1),
    ),
    "trips_by_temperature": (
        "selection = 'all'",
        ("all", 5, "Clear", 2),
        ("all", 5, "Rainy", 2),
        ("all", 8, "Cloudy", 1),
    ),
    "holiday_volume": (
        "selection = 'all'",
        ("all", True, "Hari Libur Nasional", 1),
        ("all", False, "Hari Kerja Biasa", 6),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_inputs(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_query(name):
        return QUERIES[name](spark, input_dir).filter(EXPECTED[name][0]).collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    actual = list(map(tuple, results[name].result()))
    expected = EXPECTED[name][1:]
    assert [row for row in expected if row not in actual] == [], actual
    assert len(actual) == len(expected)


@pytest.mark.parametrize(
    ("green_days", "gap"),
    [
        (["02-01"], (date(2025, 1, 1), date(2025, 1, 31), 31)),
        (["01-01"], (date(2025, 1, 2), date(2025, 2, 1), 31)),
        (None, (date(2025, 1, 1), date(2025, 2, 1), 32)),
    ],
    ids=["first month lost", "last month lost", "fleet absent"],
)
def test_leading_and_trailing_service_gaps_are_reported(
    spark, tmp_path, green_days, gap
):
    green_trips = green_days and [trip(f"2025-{day}") for day in green_days]
    input_dir = write_inputs(
        tmp_path, [trip("2025-01-01"), trip("2025-02-01")], green_trips
    )
    gaps_df = insights.service_gaps(spark, input_dir).filter("taxi_type = 'green'")
    assert gaps_df.collect() == [("green", *gap)]


def test_concurrent_trips_span_hour_and_dst_boundaries_with_exclusive_end(
    spark, tmp_path
):
    yellow_trips = [
        trip("2025-03-09 01:50", 4_200),
        trip("2025-03-09 02:10", 600),
        trip("2025-03-09 02:20", 600),
        trip("2025-03-09 02:29:59.999999", 60),
        trip("2025-12-31 23:59", 120),
    ]
    hourly_df = insights.trips_under_way(spark, write_inputs(tmp_path, yellow_trips))
    assert sorted(hourly_df.drop("taxi_type").collect()) == [
        (at("2025-03-09 01:00"), 1, 1, at("2025-03-09 01:50"), 10),
        (at("2025-03-09 02:00"), 4, 3, at("2025-03-09 02:29:59.999999"), 81),
        (at("2025-12-31 23:00"), 1, 1, at("2025-12-31 23:59"), 1),
        (at("2026-01-01 00:00"), 1, 1, at("2026-01-01 00:00"), 1),
    ]


def test_each_void_cancels_at_most_one_trip(spark, tmp_path):
    def make_void(total, **overrides):
        return trip(fare_amount=-10.0, total_amount=-total, **overrides)

    trips = [trip(total_amount=total) for total in (12.1, 12.1, 12.1, 20.0, 30.0)]
    voids = [
        make_void(12.1),
        make_void(12.1),
        make_void(20.0),
        make_void(20.0),
        make_void(30.0, trip_distance=2.5),
    ]
    input_dir = write_inputs(
        tmp_path, trips + voids, [make_void(30.0, pickup_datetime=None)]
    )
    assert set(insights.void_reconciliation(spark, input_dir).collect()) == {
        ("yellow", date(2025, 3, 5), 5, 3, 2, 86.3, 44.2, 42.1),
        ("green", None, 0, 0, 1, 0, 0, 0),
    }


def test_fleet_metadata_supports_dashboard_captions(spark, empty_dir):
    fleets_df = QUERIES["fleet_metadata"](spark, empty_dir, captions=True)
    actual = fleets_df.select("Tipe", "Deskripsi", "Cakupan Wilayah").collect()
    assert ("YELLOW", "Yellow Cab", "Manhattan & all boroughs") in actual
