"""Idempotent ingestion into the lake's raw layer. Previously ingested data is skipped."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterhouse.config import FLEETS, Fleet
from meterhouse.execution import RetryPolicy, run_together
from meterhouse.functions import calendar
from meterhouse.operators.geometry import zone_centroids
from meterhouse.sources import feeds
from meterhouse.sources.inputs import Inputs, month_of
from meterhouse.sources.lake import Lake

log = logging.getLogger(__name__)

TRIP_FILE_RETRY = RetryPolicy(retries=3, pause_seconds=10)
FEED_RETRY = RetryPolicy(retries=2, pause_seconds=5)


def run_ingestion(
    inputs: Inputs, lake: Lake, from_feeds: bool = True, before: date | None = None
) -> dict[str, int]:
    """Ingest trips, weather and holidays, and return the number of rows added per dataset.

    Weather and holidays are parsed from feed responses if ``from_feeds`` is true, and read from the
    input tables otherwise. ``before`` limits the trip files to earlier months.
    """

    def ingest_weather() -> int:
        weather = (
            feeds.parse_weather_days(inputs.weather_responses())
            if from_feeds
            else inputs.weather()
        )
        return land_weather(weather, lake)

    def ingest_holidays() -> int:
        if from_feeds:
            return land_holiday_lists(
                feeds.parse_holiday_lists(inputs.holiday_responses()), lake
            )
        return land_holidays(inputs.holidays(), lake)

    steps = {
        **_build_trip_landing_steps(inputs, lake, before),
        "weather": partial(FEED_RETRY.run, "landing the weather", ingest_weather),
        "holidays": partial(FEED_RETRY.run, "landing the holidays", ingest_holidays),
    }
    rows_added = run_together(lake.spark, steps)
    log.info("rows landed: %s", rows_added)
    return rows_added


def land_trips(
    inputs: Inputs, lake: Lake, before: date | None = None
) -> dict[str, int]:
    """Ingest new trip files (only months before ``before``, if set) and return added row counts."""
    return run_together(lake.spark, _build_trip_landing_steps(inputs, lake, before))


def land_weather(weather: DataFrame, lake: Lake) -> int:
    """Append weather records for new dates and return the number of rows added.

    Each row also stores its source ``response_id`` (null if it did not come from a feed) and the
    ``action`` applied by the most recent write.
    """
    dataset = lake.raw("weather")
    if "response_id" not in weather.columns:
        weather = weather.withColumn("response_id", F.lit(None).cast("bigint"))
    if dataset.exists():
        weather = weather.join(dataset.read(), "weather_date", "left_anti")
    draft = dataset.draft(weather.withColumn("action", F.lit("inserted")))
    rows_added = draft.read().count()
    if rows_added or not dataset.exists():
        draft.append()
    return rows_added


def land_holiday_lists(holiday_lists: DataFrame, lake: Lake) -> int:
    """Ingest the feed's yearly holiday lists. Years with an empty list are also marked ingested."""
    return land_holidays(
        feeds.explode_holiday_lists(holiday_lists), lake, covered=holiday_lists
    )


def land_holidays(
    holidays: DataFrame, lake: Lake, covered: DataFrame | None = None
) -> int:
    """Append holidays for new years and return the number of rows added.

    ``covered`` supplies the ``holiday_year`` values to mark ingested and defaults to ``holidays``.
    """
    dataset = lake.raw("holidays")
    ingested_years = set(dataset.notes().get("years", []))
    years = (holidays if covered is None else covered).select("holiday_year").distinct()
    new_years = {row.holiday_year for row in years.collect()} - ingested_years
    if dataset.exists() and not new_years:
        return 0
    draft = dataset.draft(holidays.filter(F.col("holiday_year").isin(new_years)))
    rows_added = draft.read().count()
    draft.noting({"years": sorted(ingested_years | new_years)}).append()
    return rows_added


def store_zone_coordinates(inputs: Inputs, lake: Lake) -> DataFrame:
    """Write the centroid of each zone polygon to CSV for the maps and return the stored data."""
    return lake.zone_coordinates().replace(zone_centroids(inputs.zone_shapes()))


def _build_trip_landing_steps(
    inputs: Inputs, lake: Lake, before: date | None
) -> dict[str, Callable[[], int]]:
    return {
        fleet.taxi_type: partial(
            TRIP_FILE_RETRY.run,
            f"landing the {fleet.taxi_type} trips",
            partial(_land_fleet, inputs, lake, fleet, before),
        )
        for fleet in FLEETS
    }


def _land_fleet(inputs: Inputs, lake: Lake, fleet: Fleet, before: date | None) -> int:
    """Ingest all new files for a fleet in a single write."""
    dataset = lake.raw(fleet.taxi_type)
    metadata = {"run_no": 0, "landed_in_run": {}, **dataset.notes()}
    ingested_months = set(map(date.fromisoformat, metadata["landed_in_run"]))
    paths = [
        path
        for path in inputs.trip_files(fleet)
        if month_of(path) not in ingested_months
    ]
    if not paths:
        return 0
    trips = inputs.read_trips(fleet, paths).filter(
        ~calendar.in_months("file_month", ingested_months)
    )
    if before:
        trips = trips.filter(F.col("file_month") < before.replace(day=1))
    if ingested_months and trips.isEmpty():
        return 0

    observation = Observation()
    run_no = metadata["run_no"] + 1
    trips = trips.withColumn("file_month", calendar.month_start("file_month"))
    draft = dataset.draft(
        trips.observe(observation, F.count("*").alias("rows")), ["file_month"]
    )
    run_by_month = metadata["landed_in_run"] | dict.fromkeys(
        draft.partition_values("file_month"), run_no
    )
    draft.noting({"run_no": run_no, "landed_in_run": run_by_month}).append()
    return observation.get["rows"] if draft.folders else 0
