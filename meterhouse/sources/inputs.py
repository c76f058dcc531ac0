"""Readers for the input folder containing trip, weather, holiday and zone files."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.config import FLEETS, Fleet
from meterhouse.errors import MissingInputError
from meterhouse.execution import run_together
from meterhouse.functions.frames import union_all
from meterhouse.sources import schemas
from meterhouse.sources.filesystem import Folder, escape_glob, parquet_layout

WEATHER_TABLE = "weather_daily.parquet"
HOLIDAY_TABLE = "holidays.parquet"
WEATHER_RESPONSE_TABLE = "weather_responses.parquet"
HOLIDAY_RESPONSE_TABLE = "holiday_responses.parquet"
PRICE_REQUEST_TABLE = "price_requests.parquet"
ZONE_SHAPE_TABLE = "zone_shapes.parquet"
ZONE_LOOKUPS = ("zone_lookup.parquet", "zone_lookup.csv", "taxi_zone_lookup.csv")

_MONTHLY_FILE_PATTERN = re.compile(r"_tripdata_(\d{4}-\d{2})\.parquet$")
_MONTH_GLOB = "[12][0-9][0-9][0-9]-{0[1-9],1[0-2]}"


def trip_table_name(fleet: Fleet) -> str:
    return f"{fleet.taxi_type}_trips.parquet"


def late_table_name(fleet: Fleet) -> str:
    """Return the name of the late-arriving trips table, which is read only by jobs that opt in."""
    return f"late_{fleet.taxi_type}_file.parquet"


def trip_patterns(fleet: Fleet) -> list[str]:
    """Return glob patterns for a fleet's trip table and its top-level or nested monthly files."""
    monthly_glob = f"{fleet.taxi_type}_tripdata_{_MONTH_GLOB}.parquet"
    return [trip_table_name(fleet), monthly_glob, f"{fleet.taxi_type}/{monthly_glob}"]


def month_of(path: str) -> date | None:
    """The month of a file like yellow_tripdata_2025-03.parquet; None for a part of a table."""
    match = _MONTHLY_FILE_PATTERN.search(path)
    return date.fromisoformat(f"{match[1]}-01") if match else None


def to_unified_schema(trips_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Map a fleet's trips to the schema shared by all fleets, leaving values unchanged."""
    return trips_df.selectExpr(
        f"'{fleet.taxi_type}' AS taxi_type",
        f"{fleet.pickup_column} AS pickup_datetime",
        f"{fleet.dropoff_column} AS dropoff_datetime",
        *schemas.TRIP_VALUES,
        "file_month",
    )


class RawData(ABC):
    """Source of raw data for cleaning, backed by the input folder or the lake's raw layer."""

    spark: SparkSession

    @abstractmethod
    def fleet_trips(self, fleet: Fleet) -> DataFrame | None:
        """Return the fleet's raw trips in the unified schema, or None if it has no files."""

    @abstractmethod
    def weather(self) -> DataFrame:
        """Return the daily weather."""

    @abstractmethod
    def holidays(self) -> DataFrame:
        """Return the public holidays."""

    def trips_by_fleet(self) -> dict[Fleet, DataFrame]:
        """Return raw trips keyed by fleet, omitting fleets with no files."""
        tasks = {fleet: partial(self.fleet_trips, fleet) for fleet in FLEETS}
        fleet_dfs = run_together(self.spark, tasks)
        return {fleet: df for fleet, df in fleet_dfs.items() if df is not None}

    def trips(self) -> DataFrame:
        """Return the union of all fleets' raw trips."""
        fleet_dfs = self.trips_by_fleet()
        if not fleet_dfs:
            raise MissingInputError("there are no trip files of any taxi type")
        return union_all(fleet_dfs.values())


class Inputs(RawData):
    """Read-only access to an input folder's tables, conformed to their declared schemas."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        if not self.folder.exists():
            raise MissingInputError(f"input folder {path} is absent")

    def open(self, name: str) -> DataFrame:
        """Read a Parquet file or folder with its stored schema."""
        if not self.folder.exists(name):
            raise MissingInputError(f"input {self.folder / name} is absent")
        return self.spark.read.parquet(escape_glob(self.folder / name))

    def table(self, name: str, schema: schemas.ColumnTypes) -> DataFrame:
        """Read a Parquet table and conform it to ``schema``.

        The schema is applied after reading. Passing it to the reader would fill missing columns
        with nulls and fail on counts stored as integers instead of floats.
        """
        return schemas.conform_to_schema(self.open(name), schema, self.folder / name)

    def trip_files(self, fleet: Fleet) -> list[str]:
        """List the fleet's trip file paths across all supported locations."""
        names = [
            name
            for pattern in trip_patterns(fleet)
            for name in self.folder.find(pattern)
        ]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([escape_glob(self.folder / name) for name in names])
        return sorted(map(unquote, files_df.inputFiles()))

    def open_alike(self, paths: Sequence[str]) -> dict[str, DataFrame]:
        """Read one DataFrame per base path and file schema, keyed by each group's first path."""
        tasks = {path: partial(parquet_layout, self.spark, path) for path in paths}
        groups = defaultdict(list)
        for path, file_schema in run_together(self.spark, tasks).items():
            base_path = re.sub(r"(/[^/=]+=[^/]*)*/[^/]+$", "", path)
            groups[base_path, file_schema].append(path)
        return {
            group[0]: self.spark.read.option("basePath", base_path).parquet(
                *map(escape_glob, group)
            )
            for (base_path, _), group in groups.items()
        }

    def read_trips(self, fleet: Fleet, paths: Sequence[str]) -> DataFrame:
        """Read the ten trip columns under their fleet-specific names, plus ``file_month``."""
        file_month = F.substring(
            "_metadata.file_name", -len("2025-03.parquet"), 7
        ).cast("date")
        dfs = self.open_alike([path for path in paths if not month_of(path)])
        for first_path, df in self.open_alike(list(filter(month_of, paths))).items():
            dfs[first_path] = df.withColumn("file_month", file_month)
        schema = schemas.trip_table_schema(fleet)
        return union_all(
            schemas.conform_to_schema(df, schema, first_path)
            for first_path, df in dfs.items()
        )

    def fleet_trips(self, fleet: Fleet) -> DataFrame | None:
        paths = self.trip_files(fleet)
        return (
            to_unified_schema(self.read_trips(fleet, paths), fleet) if paths else None
        )

    def weather(self) -> DataFrame:
        return self.table(WEATHER_TABLE, schemas.WEATHER)

    def holidays(self) -> DataFrame:
        return self.table(HOLIDAY_TABLE, schemas.HOLIDAYS)

    def weather_responses(self) -> DataFrame:
        return self.table(WEATHER_RESPONSE_TABLE, schemas.FEED_RESPONSES)

    def holiday_responses(self) -> DataFrame:
        return self.table(HOLIDAY_RESPONSE_TABLE, schemas.FEED_RESPONSES)

    def price_requests(self) -> DataFrame:
        return self.table(PRICE_REQUEST_TABLE, schemas.PRICE_REQUESTS)

    def zone_shapes(self) -> DataFrame:
        """Read zone shapes without casting, as a cast matches ``lon`` and ``lat`` by position."""
        shapes_df = self.open(ZONE_SHAPE_TABLE)
        schemas.require_columns(
            shapes_df, schemas.ZONE_SHAPES, self.folder / ZONE_SHAPE_TABLE
        )
        return shapes_df.select(*schemas.ZONE_SHAPES)

    @property
    def zone_lookup_path(self) -> str:
        """Path of the first existing zone lookup, or the default path if none exists."""
        existing_names = (name for name in ZONE_LOOKUPS if self.folder.exists(name))
        return self.folder / next(existing_names, ZONE_LOOKUPS[0])
