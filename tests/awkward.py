"""A small synthetic dataset with edge cases in every input table."""

import random
from datetime import date, timedelta
from math import inf, nan

from tests.builders import at, holiday_body, square_ring, trip, weather_body

_DAYS = [
    "2025-01-01",
    "2025-01-04",
    "2025-01-08",
    "2025-03-09",
    "2025-09-30",
    "2025-11-02",
]


def _generate_ordinary_trips(count, passenger_counts, seed):
    """Generate trips from low-cardinality values to produce ties and half-cent averages."""
    choice = random.Random(seed).choice
    return [
        trip(
            str(at(choice(_DAYS)) + timedelta(minutes=choice([0, 90, 150, 1439]))),
            seconds=choice([59, 600, 3600, 7200, 7260]),
            file_month=choice([date(2025, 1, 1), date(2025, 9, 17), date(2025, 10, 1)]),
            pulocationid=choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 263]),
            dolocationid=choice([1, 2, 5, 6, 9]),
            trip_distance=choice([0.01, 1.005, 2.5, 100.0]),
            fare_amount=choice([3.0, 12.34, 12.35, 500.0]),
            tip_amount=choice([None, -1.0, 0.0, 0.285, 2.01, nan, inf, -inf]),
            total_amount=choice([0.001, 12.34, 12.35, 20.005, 412380.7]),
            payment_type=choice([None, 0, 1, 2**40]),
            passenger_count=choice(passenger_counts),
        )
        for _ in range(count)
    ]


_INVALID_TRIPS = [
    *(
        trip(**{column: value})
        for column in ("trip_distance", "fare_amount", "total_amount")
        for value in (None, nan, inf, -inf, -0.0, -5.0, -1e300)
    ),
    *(
        trip(**{column: None})
        for column in ("pickup_datetime", "dropoff_datetime", "pulocationid")
    ),
    trip(fare_amount=1e300, total_amount=1e300),
    trip(trip_distance=100.01),
    trip(dolocationid=264),
    trip(pulocationid=2**40),
    trip(seconds=0),
    trip(seconds=30),
    trip(dropoff_datetime=at("9999-12-31")),
    trip("0001-01-01 00:00", file_month=date(2026, 2, 1)),
    trip("2024-12-31 23:59:59", file_month=date(2025, 1, 1)),
    trip("2026-01-01 00:00"),
]

EDGE_CASE_TABLES = {
    "yellow": [
        *_generate_ordinary_trips(300, [None, 0, 1, 2, 3, 6, 7], seed=1),
        *_INVALID_TRIPS,
        *[trip("2025-12-31 23:59:59", seconds=2)] * 100,
        trip("2025-03-09 01:50", seconds=80 * 60),
    ],
    # The median green passenger count is 0, so trips with a missing count are dropped.
    "green": [
        *_generate_ordinary_trips(
            200, [None, nan, 0, 0, 0, 0, 0.5, -1.0, 1.5, 2.5, 1e300], seed=2
        ),
        trip(payment_type=2.5),
        trip(payment_type=nan),
    ],
    "weather_daily": [
        (at("2024-12-31"), 1.0, 2.0, 0.0, 0.0, 0),
        (at("2025-01-01"), -0.0, nan, None, 1.0, 61),
        (at("2025-01-04"), 0.0, 3.0, -3.0, None, None),
        (at("2025-01-08 06:00"), None, 3.0, nan, 8.0, 75),
        (at("2025-01-08 18:00"), 30.0, 31.0, 29.0, 0.0, 0),
        (at("2025-03-09 02:30"), nan, 9.0, 1.0, nan, 45),
        (at("2025-06-01"), 21.5, 25.0, 15.0, 0.0, 1),
        (at("2025-11-02"), 7.25, 9.0, 5.0, 1.1, 3),
    ],
    "holidays": [
        (at("2025-01-01"), "New Year", 2025),
        (at("2025-01-01"), "New Year", 2025),
        (at("2025-01-01 23:30"), None, 2024),
        (at("2025-03-09 02:30"), " Café Day ", 2025),
        (at("2025-07-04"), "Day Without Trips", 2025),
    ],
    "weather_responses": [
        (1, 2025, 500, weather_body(["2025-01-01"], 99.0)),
        (
            2,
            2025,
            200,
            weather_body(["2025-01-01", "2025-02-30", None, "2025-1-2"], 1.5),
        ),
        (3, 2025, 200, weather_body(["2025-01-01", "2025-01-08"], None)),
        (4, 2025, 200, weather_body(["2025-05-05"] * 2, temperature_2m_mean=[1, 2])),
        (5, 2026, 200, weather_body(["2026-01-01"], weathercode=[])),
        (6, 2026, None, None),
    ],
    "holiday_responses": [
        (1, 2025, 200, holiday_body("2025-01-01", "2025-01-01", "2025-13-01")),
        (2, 2025, 200, holiday_body("2025-01-04", "2025-03-09", "2025-07-04")),
        (3, 2025, 200, "[1]"),
        (4, 2024, 200, "[]"),
        (5, 2024, 200, holiday_body("2025-01-08")),
        (
            6,
            2023,
            200,
            '[{"date": "2022-05-01"}, {"name": "\\u00e9\\n", "date": "2023-05-01"}]',
        ),
    ],
    "zone_lookup": [
        (1, "North", "Docks", "Core"),
        (2, "North", "Docks", None),
        (3, "north", "Docks ", "Core"),
        (4, None, 'Mill, "Old"', "Edge"),
        (5, "South", None, ""),
        (263, "South", "Café", "Edge"),
        (265, None, None, None),
    ],
    "zone_shapes": [
        (
            10,
            1,
            [square_ring(-41.25, 33.25, 0.5), square_ring(-41.25, 33.25, 0.25)[::-1]],
        ),
        (11, 1, [square_ring(-40.0, 33.0, 0.125)[:-1], None, []]),
        (12, 2, None),
        (13, 3, []),
        (14, 4, [[(0.0, 0.0), None, (nan, 1.0), (3.0, 0.0), (1.0, None), (0.0, 3.0)]]),
        (15, 5, [[(-41.1, 33.1), (-41.2, 33.2), (-41.3, 33.3)]]),
        (16, 6, [square_ring(1.0, 1.0, 1.0)[::-1]]),
    ],
    "price_requests": [
        (1, "All", "Weekday", "Clear", 5, 1),
        (2, "  YELLOW CAB cab ", " holiday", "SNOWY ", None, 2),
        (3, "Green Cab", "Weekend", "Rainy", -10, None),
        (4, "green", "Weekend", "Rainy", 40, 264),
        (5, "Yellow\tCab", "Weekday", "Clear", 5, 1),
        (6, "Yellow Cab", "Wee\N{KELVIN SIGN}day", "Clear", 5, 1),
        (7, None, "Weekday", "Clear", 5, 1),
        (8, "All", "", None, 5, 1),
    ],
}
