"""Clean trips, weather and holidays and write them to the lake's clean layer."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterhouse.analytics.fares import summarise_trips
from meterhouse.config import DEFAULT_RULES, TAXI_TYPES, CleaningRules
from meterhouse.execution import RetryPolicy, format_preview, run_together
from meterhouse.functions.calendar import month_start
from meterhouse.functions.frames import create_local_dataframe, union_all
from meterhouse.functions.numeric import percent
from meterhouse.operators import cleaning, quality, weather
from meterhouse.operators.totals import grouped_trips
from meterhouse.plans.accounting import row_counts
from meterhouse.session import materialize
from meterhouse.sources.dataset import Dataset, Draft
from meterhouse.sources.inputs import RawData
from meterhouse.sources.lake import STAGED_DATASETS, Lake

log = logging.getLogger(__name__)

CLEANING_RETRY = RetryPolicy(retries=1, pause_seconds=5)


def run_cleaning(
    raw: RawData, lake: Lake, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the four cleaned datasets, trips first, and return input and output row counts."""

    def clean_weather_and_holidays() -> dict[str, int]:
        steps = {"weather": store_clean_weather, "holidays": store_clean_holidays}
        run_together(
            lake.spark, {name: partial(step, raw, lake) for name, step in steps.items()}
        )
        return {"weather": raw.weather().count(), "holidays": raw.holidays().count()}

    rows_in = {
        **CLEANING_RETRY.run(
            "cleaning trips", partial(store_clean_trips, raw, lake, rules)
        ),
        **CLEANING_RETRY.run(
            "cleaning weather and holidays", clean_weather_and_holidays
        ),
    }
    rows_out = row_counts({name: lake.clean(name) for name in STAGED_DATASETS})
    # The summary needs an extra scan and is only used for logging.
    if log.isEnabledFor(logging.INFO) and any(rows_out[name] for name in TAXI_TYPES):
        trip_summary = summarise_trips(partial(grouped_trips, lake.cleaned_trips()))
        log.info("cleaned trips as stored:\n%s", format_preview(trip_summary))
    counts = [(name, rows_in.get(name, 0), rows_out[name]) for name in STAGED_DATASETS]
    counts_df = create_local_dataframe(
        lake.spark, counts, "dataset string, rows_in bigint, rows_out bigint"
    )
    return counts_df.select(
        "*",
        (F.col("rows_in") - F.col("rows_out")).alias("rows_removed"),
        percent("rows_out", "rows_in").alias("pct_kept"),
    )


def store_clean_trips(
    raw: RawData, lake: Lake, rules: CleaningRules = DEFAULT_RULES
) -> dict[str, int]:
    """Overwrite each fleet's cleaned trips, and return raw row counts for fleets that have files.

    The trips are read twice: once for the medians and the report, and once for the write, which
    also collects the post-condition metrics. Nothing is published unless all fleets pass. If a
    fleet no longer has any files, its cleaned trips are deleted.
    """
    trips_by_fleet = {
        fleet.taxi_type: trips for fleet, trips in raw.trips_by_fleet().items()
    }
    for taxi_type in set(TAXI_TYPES) - set(trips_by_fleet):
        log.warning("skipping %s trips: there are no files", taxi_type)
    raw_row_counts = (
        _replace_clean_trips(trips_by_fleet, lake, rules) if trips_by_fleet else {}
    )
    for taxi_type in set(TAXI_TYPES) - set(trips_by_fleet):
        lake.clean(taxi_type).drop_partitions(lambda partition: True)
    return raw_row_counts


def _replace_clean_trips(
    trips_by_fleet: dict[str, DataFrame], lake: Lake, rules: CleaningRules
) -> dict[str, int]:
    rule_counts = materialize(
        quality.counts_by_rule(union_all(trips_by_fleet.values()), rules)
    )
    corrections = {
        row.taxi_type: row for row in quality.count_corrections(rule_counts).collect()
    }
    fill = {taxi_type: row.median_passengers for taxi_type, row in corrections.items()}

    def log_cleaning_report() -> None:
        log.info(
            "rows removed per rule:\n%s",
            format_preview(quality.build_cleaning_funnel(rule_counts, rules)),
        )
        log.info("values repaired: %s", [row.asDict() for row in corrections.values()])

    write_steps = {
        taxi_type: partial(
            _write_validated_draft, lake.clean(taxi_type), trips, rules, fill
        )
        for taxi_type, trips in trips_by_fleet.items()
    }
    results = run_together(lake.spark, {"report": log_cleaning_report, **write_steps})
    for taxi_type in write_steps:
        results[taxi_type].noting({"passenger_fill": fill}).replace()
    return {taxi_type: corrections[taxi_type].raw_rows for taxi_type in trips_by_fleet}


def append_clean_trips(
    raw: RawData, lake: Lake, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Clean and append only the trip files that have not been processed yet.

    Missing passenger counts are imputed with the medians from the last full refresh, which keeps
    old and new rows consistent without rescanning the old ones.
    """
    is_new = lake.cleaned_files().is_new()

    def clean_and_append(dataset: Dataset, trips: DataFrame) -> None:
        if not trips.isEmpty():
            _write_validated_draft(
                dataset, trips, rules, dataset.notes()["passenger_fill"]
            ).append()

    steps = {
        fleet: partial(
            clean_and_append, lake.clean(fleet.taxi_type), trips.filter(is_new)
        )
        for fleet, trips in raw.trips_by_fleet().items()
    }
    run_together(lake.spark, steps)


def store_rejected_trips(
    raw: RawData, lake: Lake, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the quarantine dataset with the trips that cleaning rejects, and read it back."""
    return lake.quarantine().replace(cleaning.rejected_trips(raw.trips(), rules))


def store_clean_weather(raw: RawData, lake: Lake) -> DataFrame:
    """Overwrite the cleaned weather, and read it back."""
    return lake.clean("weather").replace(weather.clean_weather(raw.weather()))


def store_clean_holidays(raw: RawData, lake: Lake) -> DataFrame:
    """Overwrite the cleaned holidays, which only need their schema applied, and read them back."""
    return lake.clean("holidays").replace(raw.holidays())


def _write_validated_draft(
    dataset: Dataset,
    trips: DataFrame,
    rules: CleaningRules,
    fill: cleaning.PassengerFill,
) -> Draft:
    postconditions = quality.Postconditions(rules)
    observation = Observation()
    cleaned_trips = (
        cleaning.clean_trips(trips, rules, fill)
        .withColumn("file_month", month_start("file_month"))
        .observe(observation, *postconditions.measures().values())
    )
    draft = dataset.draft(cleaned_trips, partition_by=["file_month"])
    if draft.folders:
        postconditions.enforce(dataset.name, observation.get)
    else:
        log.warning("no %s trip passed cleaning", dataset.name)
    return draft
