"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics.star import StoredStar
from meterhouse.config import ALL_FLEETS, DEFAULT_RULES, CleaningRules, Selection
from meterhouse.errors import MeterhouseError
from meterhouse.models.pricing import DAY_CHOICES, DEFAULT_TEMPERATURE, WEATHER_CHOICES
from meterhouse.plans import (
    analysis,
    cleaning,
    end_to_end,
    ingestion,
    marts,
    revisions,
    warehouse,
)
from meterhouse.plans.verification import verify_landing
from meterhouse.plans.withdrawal import withdraw_files
from meterhouse.queries.catalog import QUERIES, describe_query
from meterhouse.session import build_session
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import Lake, LandedData
from meterhouse.sources.ledger import TripFile
from meterhouse.streaming import quotes, trips
from meterhouse.streaming.sources import Pace

log = logging.getLogger(__name__)

TRIP_STREAMS = {
    "landing": trips.land_trips,
    "cleaning": trips.clean_trips,
    "revenue": trips.revenue_daily,
    "demand": trips.zone_hourly_demand,
    "quality": trips.quality_monitor,
}


def taxi_type(label: str) -> str:
    """Normalise a taxi type argument, raising on unknown labels so argparse rejects them."""
    return Selection.of(label).name


def trip_file(name: str) -> TripFile:
    """Parse a monthly trip file argument such as yellow/2025-03."""
    fleet_label, month = name.split("/")
    (fleet_key,) = Selection.of(fleet_label).taxi_types
    return fleet_key, date.fromisoformat(f"{month}-01")


_ARGUMENTS = {
    "files": {
        "type": trip_file,
        "nargs": "+",
        "help": "monthly files, such as yellow/2025-03",
    },
    "query": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "a name from the list command",
    },
    "stream": {"choices": [*TRIP_STREAMS, "drift", "quotes"]},
    "statement": {"help": "Spark SQL over the stored tables, marts and reports"},
    "--input": {"required": True, "help": "folder with the delivered files"},
    "--lake": {
        "required": True,
        "help": "folder in which the jobs store their results",
    },
    "--years": {"type": int, "nargs": "+", "default": DEFAULT_RULES.years},
    "--taxi-types": {"type": taxi_type, "nargs": "+", "default": [ALL_FLEETS]},
    "--day-types": {"choices": DAY_CHOICES, "nargs": "+", "default": DAY_CHOICES},
    "--weather": {"choices": WEATHER_CHOICES, "nargs": "+", "default": WEATHER_CHOICES},
    "--temperature": {
        "type": float,
        "default": DEFAULT_TEMPERATURE,
        "help": "in degrees Celsius",
    },
    "--every": {"help": "keep running with this trigger interval, such as '5 minutes'"},
    "--max-files": {"type": int, "help": "the most files of a taxi type in one batch"},
}


class Commands:
    """Subcommand handlers and the dependencies they build from the parsed arguments."""

    def __init__(self, arguments: argparse.Namespace) -> None:
        self.arguments = arguments

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(self.arguments.master)

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.arguments.input)

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.arguments.lake)

    @property
    def rules(self) -> CleaningRules:
        return CleaningRules.for_years(self.arguments.years)

    @property
    def selection(self) -> Selection:
        return Selection.of(self.arguments.taxi_types, self.arguments.years)

    def run(self) -> DataFrame:
        """Land, clean and build the warehouse."""
        return end_to_end.run_end_to_end(self.inputs, self.lake, self.rules)

    def increment(self) -> DataFrame:
        """Carry only the new files into the warehouse, the marts and the reports."""
        return end_to_end.run_increment(self.inputs, self.lake, self.rules)

    def ingest(self) -> DataFrame:
        """Land the trip files and the feeds' answers, and verify the landed files."""
        ingestion.run_ingestion(self.inputs, self.lake)
        return verify_landing(self.lake, self.rules)

    def clean(self) -> DataFrame:
        """Clean everything that is landed."""
        return cleaning.run_cleaning(LandedData(self.lake), self.lake, self.rules)

    def quarantine(self) -> DataFrame:
        """Store the landed trips that cleaning drops, each with the rule that it broke."""
        return cleaning.store_rejected_trips(
            LandedData(self.lake), self.lake, self.rules
        )

    def warehouse(self) -> DataFrame:
        """Build the star schema from the cleaned datasets."""
        return warehouse.build_warehouse(
            self.lake, self.inputs.zone_lookup_path, self.rules
        )

    def coordinates(self) -> DataFrame:
        """Store the centres of the zone outlines for the maps."""
        return ingestion.store_zone_coordinates(self.inputs, self.lake)

    def revise(self) -> DataFrame:
        """Apply the feeds' revised weather and amended holiday lists."""
        revisions.upsert_weather(self.inputs, self.lake)
        holiday_flags_df = revisions.update_holiday_flags(self.inputs, self.lake)
        return holiday_flags_df.filter("was_holiday != is_holiday")

    def withdraw(self) -> None:
        """Take faulty monthly files back out of the lake."""
        withdraw_files(self.lake, self.arguments.files)

    def marts(self) -> DataFrame:
        """Publish the five marts over the warehouse."""
        return marts.build_marts(self.lake)

    def reports(self) -> DataFrame:
        """Store the twelve dashboard reports."""
        return marts.build_reports(self.lake, self.selection)

    def models(self) -> DataFrame:
        """Train, compare and select the daily revenue and fare models."""
        return analysis.run_predictive_analysis(self.lake, self.selection)

    def prices(self) -> DataFrame:
        """Store the map of predicted prices per zone under the given conditions."""
        conditions = (
            self.arguments.day_types,
            self.arguments.weather,
            self.arguments.temperature,
        )
        prices_df = analysis.build_price_map(
            StoredStar(self.lake), self.lake, self.selection, *conditions
        )
        return self.lake.report("zone_price_map").replace(prices_df)

    def stream(self) -> DataFrame:
        """Run a streaming job, by default until it has caught up."""
        trigger = Pace(self.arguments.every, self.arguments.max_files)
        if start_stream := TRIP_STREAMS.get(self.arguments.stream):
            return start_stream(self.inputs, self.lake, trigger, self.rules).finish()
        if self.arguments.stream == "drift":
            return trips.start_delivery_drift_stream(
                self.inputs, self.lake, trigger
            ).finish()
        star_schema = StoredStar(self.lake)
        return quotes.start_price_quote_stream(
            self.inputs, self.lake, star_schema, trigger, self.selection
        ).finish()

    def sql(self) -> DataFrame:
        """Ask the lake a question in SQL."""
        marts.register_views(self.lake)
        return self.spark.sql(self.arguments.statement)

    def query(self) -> DataFrame:
        """Run one query straight from the delivered files."""
        return QUERIES[self.arguments.query](self.spark, self.arguments.input)

    def list(self) -> None:
        """List the queries."""
        print("\n".join(f"{name:28}{describe_query(name)}" for name in QUERIES))

    def unused(self) -> None:
        """List the lake's replaced and abandoned folders, for a retention policy to expire."""
        print("\n".join(self.lake.unused_paths()))


_COMMANDS: dict[Callable[[Commands], DataFrame | None], str] = {
    Commands.run: "--input --lake --years",
    Commands.increment: "--input --lake --years",
    Commands.ingest: "--input --lake --years",
    Commands.clean: "--lake --years",
    Commands.quarantine: "--lake --years",
    Commands.warehouse: "--input --lake --years",
    Commands.coordinates: "--input --lake",
    Commands.revise: "--input --lake",
    Commands.withdraw: "files --lake",
    Commands.marts: "--lake",
    Commands.reports: "--lake --taxi-types --years",
    Commands.models: "--lake --taxi-types --years",
    Commands.prices: "--lake --taxi-types --years --day-types --weather --temperature",
    Commands.stream: "stream --input --lake --taxi-types --years --every --max-files",
    Commands.sql: "statement --lake",
    Commands.query: "query --input",
    Commands.list: "",
    Commands.unused: "--lake",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterhouse", description="Taxi trip analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    try:
        result = arguments.command(Commands(arguments))
    except MeterhouseError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(arguments.rows, truncate=False)
    return 0
