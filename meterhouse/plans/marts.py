"""Publish the marts and dashboard reports, and keep them in sync with the warehouse.

Each records the versions of its source tables. Jobs that modify the warehouse end with
:func:`refresh_published`. :func:`register_views` also calls it, in case such a job was interrupted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.analytics import marts
from meterhouse.analytics.reports import REPORTS
from meterhouse.analytics.star import Star, StoredStar
from meterhouse.config import DEFAULT_SELECTION, Selection
from meterhouse.execution import format_preview, run_together
from meterhouse.functions.calendar import month_start
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.operators.totals import summarise, trip_totals
from meterhouse.plans.accounting import row_counts
from meterhouse.session import materialize
from meterhouse.sources.dataset import Notes, partition_of, require_existing
from meterhouse.sources.lake import FACT, WAREHOUSE_TABLES, Lake
from meterhouse.sources.ledger import Ledger
from meterhouse.sources.running import RunningTable

log = logging.getLogger(__name__)

Mart = Callable[[Star], DataFrame]
Report = Callable[[Star, Selection], DataFrame]

DAILY_MART = marts.agg_revenue_daily.__name__


def publish_mart(
    mart: Mart, star: Star, lake: Lake, notes: Notes | None = None
) -> DataFrame:
    """Create or replace a mart's dataset and view, both named after the mart function."""
    dataset = lake.mart(mart.__name__)
    dataset.draft(mart(star)).noting(notes or {}).replace()
    return dataset.register()


def build_marts(lake: Lake) -> DataFrame:
    """Publish and smoke-test the five marts. Empty or failed marts only log a warning."""
    metadata = {"sources": _get_source_versions(lake)}
    star = summarised_star(lake)
    steps = {
        mart: partial(_publish_and_test, mart, star, lake, metadata)
        for mart in marts.MARTS
    }
    return create_local_dataframe(
        lake.spark,
        run_together(lake.spark, steps).values(),
        "mart string, row_count bigint, total_trips bigint, passed boolean, "
        "column_names array<string>",
    )


def build_reports(lake: Lake, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Create or replace the twelve dashboard reports and return their row counts."""
    require_existing(
        lake.zone_coordinates(), advice="compute the zone coordinates first"
    )
    metadata = {"sources": _get_source_versions(lake), "selection": asdict(selection)}
    publish = partial(
        _publish_report, star=summarised_star(lake), lake=lake, notes=metadata
    )
    run_together(lake.spark, {report: partial(publish, report) for report in REPORTS})
    counts = row_counts(
        {report.__name__: lake.report(report.__name__) for report in REPORTS}
    )
    return create_local_dataframe(
        lake.spark, counts.items(), "report string, row_count bigint"
    )


def refresh_published(lake: Lake) -> list[str]:
    """Rebuild the marts and reports whose source tables have changed, and return their names."""
    if not all(lake.table(name).exists() for name in WAREHOUSE_TABLES):
        return []
    source_versions = _get_source_versions(lake)
    star = StoredStar(lake)
    output_types = (
        (marts.MARTS, lake.mart, publish_mart),
        (REPORTS, lake.report, _publish_report),
    )
    steps = {}
    for analyses, get_dataset, publish in output_types:
        for analysis in analyses:
            manifest = get_dataset(analysis.__name__).manifest()
            if manifest.version and manifest.notes.get("sources") != source_versions:
                metadata = {
                    "selection": manifest.notes.get("selection", {}),
                    "sources": source_versions,
                }
                steps[analysis.__name__] = partial(
                    publish, analysis, star, lake, metadata
                )
    if steps:
        summarised_star(lake)
        run_together(lake.spark, steps)
        log.info("published anew: %s", ", ".join(steps))
    return list(steps)


def register_views(lake: Lake) -> list[str]:
    """Refresh stale marts and reports, then register the lake's datasets as SQL views."""
    refresh_published(lake)
    return lake.register_views()


def refresh_daily_mart(
    trips: DataFrame, holidays: DataFrame, lake: Lake, before: date | None = None
) -> int:
    """Incrementally merge cleaned ``trips`` into the daily mart and return its latest load number.

    Only new files are read, and only the affected months are rewritten. A mart created by
    :func:`build_marts` does not track its source files, so the next refresh reads them all.
    ``before`` limits the files to earlier months.
    """
    format_daily_totals = partial(marts.present_days, holidays=holidays)
    table = RunningTable(lake.mart(DAILY_MART), ["trip_date"], format_daily_totals)
    ledger = Ledger.from_notes(table.dataset.notes())
    new_trips = trips.filter(ledger.is_new(before)).withColumn(
        "month", month_start("file_month")
    )
    totals = materialize(trip_totals(new_trips, "month", "trip_date"))
    new_files = totals.select("taxi_type", "month").distinct().collect()
    if new_files or not table.last_load():
        metadata = ledger.including(new_files).to_notes()
        table.add(marts.aggregate_daily_totals(totals), table.last_load() + 1, metadata)
    return table.last_load()


def summarised_star(lake: Lake) -> StoredStar:
    """Return the star schema with its summary refreshed, so queries avoid scanning the fact table.

    The summary stores totals per monthly file and tracks the fact table folders it covers. Only
    files added or rebuilt since the last refresh are read; totals for withdrawn files are dropped.
    """
    star, summary = StoredStar(lake), lake.summary()
    previous_folders = summary.notes().get("folders")
    current_folders = lake.table(FACT).manifest().folders
    if previous_folders == current_folders:
        return star
    previous_ledger = _ledger_from_folders(previous_folders or [])
    unchanged_ledger = Ledger(
        previous_ledger.files
        - _ledger_from_folders(set(previous_folders or []) ^ set(current_folders)).files
    )
    totals = summarise(star.trips().filter(unchanged_ledger.is_new()), "file_month")
    if previous_folders and unchanged_ledger == previous_ledger:
        summary.draft(totals).noting({"folders": current_folders}).append()
        return star
    if unchanged_ledger.files:
        totals = totals.unionByName(summary.read().filter(~unchanged_ledger.is_new()))
    summary.draft(totals).noting({"folders": current_folders}).replace()
    return star


def _ledger_from_folders(fact_folders: Iterable[str]) -> Ledger:
    return Ledger().including(
        (partition["taxi_type"], date.fromisoformat(partition["file_month"]))
        for partition in map(partition_of, fact_folders)
    )


def _get_source_versions(lake: Lake) -> dict[str, int]:
    sources = [*map(lake.table, WAREHOUSE_TABLES), lake.zone_coordinates()]
    return {source.name: source.manifest().version for source in sources}


def _publish_report(report: Report, star: Star, lake: Lake, notes: Notes) -> None:
    dataset = lake.report(report.__name__)
    dataset.draft(report(star, Selection.of(**notes["selection"]))).noting(
        notes
    ).replace()
    dataset.register()


def _publish_and_test(
    mart: Mart, star: Star, lake: Lake, notes: Notes
) -> tuple[str, int, int, bool, list[str]]:
    name = mart.__name__
    try:
        publish_mart(mart, star, lake, notes)
        mart_df = lake.spark.table(name)
        row_count, trip_count = mart_df.agg(
            F.count("*"), F.zeroifnull(F.sum("total_trips"))
        ).first()
        schema = mart_df.schema.toDDL()
        log.info(
            "%s has %d rows of (%s):\n%s",
            name,
            row_count,
            schema,
            format_preview(mart_df, 10),
        )
    except (PySparkException, Py4JJavaError) as error:
        log.warning("mart %s failed: %s", name, error)
        return name, 0, 0, False, []
    if not row_count:
        log.warning("mart %s is empty", name)
    return name, row_count, trip_count, row_count > 0, mart_df.columns
