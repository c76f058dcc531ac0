"""Directory layout of the data lake that the jobs write to."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.config import TAXI_TYPES, Fleet
from meterhouse.functions.frames import union_all
from meterhouse.session import new_scratch_path
from meterhouse.sources import schemas
from meterhouse.sources.dataset import Dataset, VersionedFolder, require_existing
from meterhouse.sources.filesystem import Folder
from meterhouse.sources.inputs import RawData, to_unified_schema
from meterhouse.sources.ledger import Ledger

FACT = "fact_trips"
DIMENSIONS = ("dim_location", "dim_time", "dim_weather", "dim_taxi_type")
WAREHOUSE_TABLES = (FACT, *DIMENSIONS)
STAGED_DATASETS = (*TAXI_TYPES, "weather", "holidays")


class Lake:
    """Catalog of the datasets under one root folder.

    The root defaults to a new scratch path in the session's shared folder, for one-off runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "lake")).rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def raw(self, name: str) -> Dataset:
        """Return the raw dataset for a taxi type, 'weather' or 'holidays'."""
        return Dataset(self.spark, self.path("raw", name))

    def clean(self, name: str) -> Dataset:
        """Return the cleaned dataset for a taxi type, 'weather' or 'holidays'."""
        return Dataset(self.spark, self.path("clean", name))

    def cleaned_trips(self, *taxi_types: str) -> DataFrame:
        """Read cleaned trips for the given taxi types, defaulting to all with cleaned data.

        Each fleet's ``taxi_type`` is set as a literal so that filters on it prune whole files.
        """
        selected_types = taxi_types or [
            name for name in TAXI_TYPES if self.clean(name).exists()
        ]
        return union_all(
            self.clean(taxi_type).read().withColumn("taxi_type", F.lit(taxi_type))
            for taxi_type in selected_types or TAXI_TYPES
        )

    def cleaned_files(self) -> Ledger:
        """Return a ledger of the monthly files with cleaned trips, based on partition values."""
        require_existing(*map(self.clean, TAXI_TYPES), advice="run the cleaning first")
        return Ledger().including(
            (taxi_type, date.fromisoformat(month))
            for taxi_type in TAXI_TYPES
            for month in self.clean(taxi_type).partition_values("file_month")
        )

    def quarantine(self) -> Dataset:
        return self.clean("rejected_trips")

    def zone_coordinates(self) -> Dataset:
        return Dataset(
            self.spark, self.path("raw", "zone_coordinates"), file_format="csv"
        )

    def amended_holidays(self) -> Dataset:
        """Return the feed's latest holidays for each year, which override the raw holidays."""
        return self.raw("amended_holidays")

    def withdrawals(self) -> VersionedFolder:
        """Return the folder that tracks in-progress withdrawals of monthly files."""
        return VersionedFolder(self.spark, self.path("raw", "withdrawals"))

    def table(self, name: str) -> Dataset:
        """Return a star schema table."""
        return Dataset(self.spark, self.path("warehouse", name))

    def mart(self, name: str) -> Dataset:
        return Dataset(self.spark, self.path("marts", name))

    def summary(self) -> Dataset:
        """Return the trip totals that marts and reports are computed from."""
        return self.mart("trip_totals")

    def report(self, name: str) -> Dataset:
        return Dataset(self.spark, self.path("reports", name))

    def finding(self, name: str) -> Dataset:
        """Return an output dataset of the predictive analysis."""
        return Dataset(self.spark, self.path("analysis", name))

    def streamed(self, name: str) -> Dataset:
        """Return an append-only streaming output dataset."""
        return Dataset(self.spark, self.path("streams", name))

    def live_table(self, name: str) -> Dataset:
        """Return an aggregate table maintained by a streaming job."""
        return Dataset(self.spark, self.path("live", name))

    def register_views(self) -> list[str]:
        """Register each table, mart, report and analysis output as a view and return the names."""
        published_datasets = [
            dataset
            for dataset in self._datasets("{warehouse,marts,reports,analysis,live}/*")
            if dataset.exists()
        ]
        for dataset in published_datasets:
            dataset.register()
        return [dataset.name for dataset in published_datasets]

    def unused_paths(self) -> list[str]:
        """List paths of superseded and aborted writes, safe to expire while no job is running."""
        return [
            path
            for dataset in self._datasets("*/*")
            for path in dataset.unused_commits()
        ]

    def _datasets(self, pattern: str) -> list[Dataset]:
        names = Folder(self.spark, self.root).find(pattern)
        return [Dataset(self.spark, self.path(name)) for name in names]


class LandedData(RawData):
    """Reads ingested data from a lake's raw layer."""

    def __init__(self, lake: Lake) -> None:
        self.spark = lake.spark
        self.lake = lake

    def fleet_trips(self, fleet: Fleet) -> DataFrame | None:
        raw_dataset = self.lake.raw(fleet.taxi_type)
        return (
            to_unified_schema(raw_dataset.read(), fleet)
            if raw_dataset.exists()
            else None
        )

    def weather(self) -> DataFrame:
        return self.lake.raw("weather").read().select(*schemas.WEATHER)

    def holidays(self) -> DataFrame:
        return self.lake.raw("holidays").read().select(*schemas.HOLIDAYS)
