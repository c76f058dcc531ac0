"""Helpers for building small input folders from rows defined in tests."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.config import GREEN, YELLOW

TIMESTAMP_TYPE = pa.timestamp("us")
POINT_TYPE = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
RESPONSE_SCHEMA = {
    "response_id": pa.int64(),
    "request_year": pa.int32(),
    "http_status": pa.int32(),
    "body": pa.string(),
}
SIDE_TABLE_SCHEMAS = {
    "weather_daily": {
        "weather_date": TIMESTAMP_TYPE,
        "temp_mean_c": pa.float64(),
        "temp_max_c": pa.float64(),
        "temp_min_c": pa.float64(),
        "precipitation_mm": pa.float64(),
        "weathercode": pa.int32(),
    },
    "holidays": {
        "holiday_date": TIMESTAMP_TYPE,
        "holiday_name": pa.string(),
        "holiday_year": pa.int32(),
    },
    "weather_responses": RESPONSE_SCHEMA,
    "holiday_responses": RESPONSE_SCHEMA,
    "zone_lookup": {
        "locationid": pa.int64(),
        "borough": pa.string(),
        "zone_name": pa.string(),
        "service_zone": pa.string(),
    },
    "zone_shapes": {
        "shape_id": pa.int64(),
        "locationid": pa.int64(),
        "rings": pa.list_(pa.list_(POINT_TYPE)),
    },
    "price_requests": {
        "request_id": pa.int64(),
        "taxi_choice": pa.string(),
        "day_type": pa.string(),
        "weather": pa.string(),
        "temp_mean_c": pa.int32(),
        "locationid": pa.int64(),
    },
}


def at(text):
    return datetime.fromisoformat(text)


def trip(pickup="2025-03-05 10:00", seconds=600, **changes):
    """Build a trip record that is valid by default, with ``changes`` overriding its fields."""
    pickup_time = at(pickup)
    return {
        "file_month": date(pickup_time.year, pickup_time.month, 1),
        "pickup_datetime": pickup_time,
        "dropoff_datetime": pickup_time + timedelta(seconds=seconds),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "tip_amount": 1.0,
        "total_amount": 12.0,
        "payment_type": 1,
        "passenger_count": 1,
        **changes,
    }


def write_trips(path, fleet, trips, count_type=None, without=()):
    """Write trips to Parquet. Counts default to integers for yellow and floats for green."""
    count_type = count_type or (pa.int64() if fleet is YELLOW else pa.float64())
    column_types = {
        "file_month": pa.date32(),
        **dict.fromkeys(["pickup_datetime", "dropoff_datetime"], TIMESTAMP_TYPE),
        **dict.fromkeys(["pulocationid", "dolocationid"], pa.int64()),
        **dict.fromkeys(["trip_distance", "fare_amount"], pa.float64()),
        **dict.fromkeys(["tip_amount", "total_amount"], pa.float64()),
        **dict.fromkeys(["payment_type", "passenger_count"], count_type),
        "vendorid": pa.int64(),
    }
    renames = {
        "pickup_datetime": fleet.pickup_column,
        "dropoff_datetime": fleet.dropoff_column,
    }
    table = pa.Table.from_pylist(list(trips), pa.schema(column_types)).drop_columns(
        list(without)
    )
    _write_atomically(table.rename_columns(renames), path)


def write_side_table(path, name, rows):
    column_types = SIDE_TABLE_SCHEMAS[name]
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    _write_atomically(pa.Table.from_pylist(records, pa.schema(column_types)), path)


def write_inputs(
    folder, yellow=(), green=(), late_yellow=(), late_green=(), **side_tables
):
    """Write all input tables. Tables default to empty; those passed as None are skipped."""
    folder = Path(folder)
    for fleet, trips in ((YELLOW, yellow), (GREEN, green)):
        if trips is not None:
            write_trips(folder / f"{fleet.taxi_type}_trips.parquet", fleet, trips)
    write_trips(folder / "late_yellow_file.parquet", YELLOW, late_yellow, pa.float64())
    write_trips(folder / "late_green_file.parquet", GREEN, late_green, pa.int64())
    for name, rows in {**dict.fromkeys(SIDE_TABLE_SCHEMAS, ()), **side_tables}.items():
        if rows is not None:
            write_side_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_monthly_file(folder, fleet, month, trips, **options):
    """Write the trip file for ``month`` (e.g. '2025-03') to an input folder."""
    path = Path(folder) / f"{fleet.taxi_type}_tripdata_{month}.parquet"
    write_trips(path, fleet, trips, **{"without": ["file_month"], **options})


def weather_body(days, temperature=10.0, **overrides):
    """Build a weather API response body for ``days``; ``overrides`` replace its daily arrays."""
    defaults = {
        "temperature_2m_mean": temperature,
        "temperature_2m_max": 15,
        "temperature_2m_min": 5.5,
        "precipitation_sum": 0.0,
        "weathercode": 3,
    }
    daily = {
        "time": days,
        **{name: [value] * len(days) for name, value in defaults.items()},
    }
    return json.dumps({"latitude": 1.5, "daily": {**daily, **overrides}})


def holiday_body(*days):
    return json.dumps([{"name": f"Feast of {day}", "date": day} for day in days])


def square_ring(lon, lat, side):
    """Return a square as a closed, counter-clockwise ring."""
    return [
        (lon, lat),
        (lon + side, lat),
        (lon + side, lat + side),
        (lon, lat + side),
        (lon, lat),
    ]


def _write_atomically(table, path):
    """Write to a hidden temp file and rename it, so a running stream never sees a partial file."""
    temp_path = Path(path).with_name(".incoming")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, temp_path)
    temp_path.replace(path)
