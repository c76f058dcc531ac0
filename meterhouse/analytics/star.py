"""Star schema interface for analyses, backed by stored tables or derived from raw files on read.

Analyses request totals by the keys they need and join dimensions to those aggregates, never to
individual trips. Each implementation chooses its cheapest way to compute the totals.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.config import DEFAULT_RULES, CleaningRules
from meterhouse.operators import cleaning, dimensions, totals
from meterhouse.operators.geometry import zone_centroids
from meterhouse.operators.weather import clean_weather
from meterhouse.session import materialize
from meterhouse.sources.dataset import require_existing
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import FACT, WAREHOUSE_TABLES, Lake
from meterhouse.sources.zones import read_zone_lookup


class Star(ABC):
    """Cleaned trips and their dimensions. Trips use the cleaned schema plus ``trip_year``."""

    spark: SparkSession

    @property
    @abstractmethod
    def years(self) -> tuple[int, ...]:
        """The years that may contain trips. They bound every table keyed by trip date."""

    @abstractmethod
    def trips(self) -> DataFrame:
        """Return one row per cleaned trip."""

    @abstractmethod
    def summary(self) -> DataFrame | None:
        """Return the pre-aggregated summary of all trips, or ``None`` if it is missing or stale."""

    @abstractmethod
    def scan_totals(self, *keys: str) -> DataFrame:
        """Compute :meth:`totals` by scanning the trips."""

    @abstractmethod
    def aggregate(
        self, *keys: Column | str, saved: bool = False, **measures: Column
    ) -> DataFrame:
        """Aggregate like :meth:`totals`, returning a ``trips`` count and custom measures.

        Set ``saved`` to materialize the result when reading it repeatedly, or when grouping by
        amounts or other high-cardinality keys.
        """

    @abstractmethod
    def zones(self) -> DataFrame:
        """Return the location dimension."""

    @abstractmethod
    def zone_coordinates(self) -> DataFrame:
        """Return the centroid of each zone shape, read from the stored CSV."""

    @abstractmethod
    def weather(self) -> DataFrame:
        """Return the weather dimension."""

    @abstractmethod
    def holidays(self) -> DataFrame:
        """Return at least one ``holiday_date`` row for every holiday that has trips."""

    def totals(self, *keys: str) -> DataFrame:
        """Return the measures from :mod:`meterhouse.operators.totals` by day, hour or zone."""
        summary_df = self.summary()
        for grain, grain_keys in totals.SUMMARY_GRAINS.items():
            if summary_df is not None and set(keys) <= set(grain_keys):
                grain_df = summary_df.filter(F.col("grain") == grain)
                return grain_df.select("taxi_type", *keys, *totals.MEASURES)
        return self.scan_totals(*keys)

    def weather_by_trip_date(self) -> DataFrame:
        return self.weather().withColumnRenamed("date", "trip_date")

    def zone_totals(self, *keys: str) -> DataFrame:
        """Return totals by pickup zone, keyed by ``location_id`` to match the location dimension."""
        return self.totals("pulocationid", *keys).withColumnRenamed(
            "pulocationid", "location_id"
        )


class InputStarSchema(Star):
    """Star schema that cleans raw input on read, for ad hoc queries with no build step."""

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.inputs = Inputs(spark, path)
        self.rules = rules
        self._summary: DataFrame | None = None
        self._one_median_scan = Lock()

    @property
    def years(self) -> tuple[int, ...]:
        return self.rules.years

    @cached_property
    def _raw_trips(self) -> DataFrame:
        return self.inputs.trips()

    @cached_property
    def _passenger_fill(self) -> cleaning.PassengerFill:
        return cleaning.compute_passenger_medians(self._raw_trips, self.rules)

    def trips(self) -> DataFrame:
        with self._one_median_scan:
            trips_df = cleaning.clean_trips(
                self._raw_trips, self.rules, self._passenger_fill
            )
        return trips_df.withColumn("trip_year", F.year("trip_date"))

    def summarise(self) -> None:
        """Materialize the summary so that multiple marts and reports can share one scan."""
        self._summary = materialize(totals.summarise(self.trips()))

    def summary(self) -> DataFrame | None:
        return self._summary

    def scan_totals(self, *keys: str) -> DataFrame:
        return totals.clean_totals(self._raw_trips, *keys, rules=self.rules)

    def aggregate(
        self, *keys: Column | str, saved: bool = False, **measures: Column
    ) -> DataFrame:
        return cleaning.aggregate_clean_trips(
            self._raw_trips, self.rules, keys, measures, saved
        )

    def zones(self) -> DataFrame:
        return read_zone_lookup(self.spark, self.inputs.zone_lookup_path)

    def zone_coordinates(self) -> DataFrame:
        centroids_df = zone_centroids(self.inputs.zone_shapes())
        return Lake(self.spark).zone_coordinates().replace(centroids_df)

    def weather(self) -> DataFrame:
        return dimensions.dim_weather(clean_weather(self.inputs.weather()))

    def holidays(self) -> DataFrame:
        return self.inputs.holidays()


class StoredStar(Star):
    """Read-only star schema backed by a lake's warehouse tables."""

    def __init__(self, lake: Lake) -> None:
        require_existing(
            *map(lake.table, WAREHOUSE_TABLES), advice="build the warehouse first"
        )
        self.spark = lake.spark
        self.lake = lake

    @property
    def years(self) -> tuple[int, ...]:
        return tuple(map(int, self.lake.table(FACT).partition_values("trip_year")))

    def trips(self) -> DataFrame:
        int_casts = {
            name: F.col(name).cast("int")
            for name in ("duration_minutes", "payment_type")
        }
        return self.lake.table(FACT).read().withColumns(int_casts)

    def summary(self) -> DataFrame | None:
        summary_table = self.lake.summary()
        is_current = (
            summary_table.notes().get("folders")
            == self.lake.table(FACT).manifest().folders
        )
        return summary_table.read() if is_current else None

    def scan_totals(self, *keys: str) -> DataFrame:
        return totals.trip_totals(self.trips(), *keys)

    def aggregate(
        self, *keys: Column | str, saved: bool = False, **measures: Column
    ) -> DataFrame:
        return totals.grouped_trips(self.trips(), *keys, saved=saved, **measures)

    def zones(self) -> DataFrame:
        return self.lake.table("dim_location").read()

    def zone_coordinates(self) -> DataFrame:
        require_existing(
            self.lake.zone_coordinates(), advice="compute the zone coordinates first"
        )
        return self.lake.zone_coordinates().read()

    def weather(self) -> DataFrame:
        return self.lake.table("dim_weather").read()

    def holidays(self) -> DataFrame:
        calendar_df = self.lake.table("dim_time").read()
        return calendar_df.filter("is_holiday").select(
            F.col("date").alias("holiday_date")
        )
