"""Input schemas, declared as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from meterhouse.config import Fleet
from meterhouse.errors import SchemaError

ColumnTypes = Mapping[str, str]

# Payment types and passenger counts are integers in some files and floats in others.
TRIP_COUNTS = ("payment_type", "passenger_count")

TRIP_VALUES: ColumnTypes = {
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
    **dict.fromkeys(TRIP_COUNTS, "double"),
}

WEATHER_MEASURES: ColumnTypes = {
    "temp_mean_c": "double",
    "temp_max_c": "double",
    "temp_min_c": "double",
    "precipitation_mm": "double",
    "weathercode": "int",
}

WEATHER: ColumnTypes = {"weather_date": "timestamp_ntz", **WEATHER_MEASURES}

HOLIDAYS: ColumnTypes = {
    "holiday_date": "timestamp_ntz",
    "holiday_name": "string",
    "holiday_year": "int",
}

FEED_RESPONSES: ColumnTypes = {
    "response_id": "bigint",
    "request_year": "int",
    "http_status": "int",
    "body": "string",
}

ZONES: ColumnTypes = {
    "location_id": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}

ZONE_SHAPES: ColumnTypes = {
    "shape_id": "bigint",
    "locationid": "bigint",
    "rings": "array<array<struct<lon: double, lat: double>>>",
}

# A zone can have multiple shapes; shape_id distinguishes their centroids.
ZONE_COORDINATES: ColumnTypes = {
    "location_id": "bigint",
    "lat": "double",
    "lon": "double",
    "shape_id": "bigint",
}

PRICE_REQUESTS: ColumnTypes = {
    "request_id": "bigint",
    "taxi_choice": "string",
    "day_type": "string",
    "weather": "string",
    "temp_mean_c": "double",
    "locationid": "bigint",
}


def trip_file_schema(fleet: Fleet) -> ColumnTypes:
    """Return the schema of the ten columns read from a fleet's trip files."""
    timestamp_columns = dict.fromkeys(
        (fleet.pickup_column, fleet.dropoff_column), "timestamp_ntz"
    )
    return {**timestamp_columns, **TRIP_VALUES}


def trip_table_schema(fleet: Fleet) -> ColumnTypes:
    """Return the trip file schema plus ``file_month``, which identifies each row's source file."""
    return {**trip_file_schema(fleet), "file_month": "date"}


def to_ddl(schema: ColumnTypes) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, schema: ColumnTypes, source: str) -> None:
    """Raise SchemaError listing any declared columns missing from ``df``, ignoring case."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in schema if name not in actual_columns]
    if missing_columns:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing_columns)}")


def conform_to_schema(df: DataFrame, schema: ColumnTypes, source: str) -> DataFrame:
    """Select the schema's columns, cast them to their declared types and lowercase their names."""
    require_columns(df, schema, source)
    source_names = {name.lower(): name for name in df.columns}
    return df.selectExpr(
        *(
            f"cast(`{source_names[name]}` AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )
