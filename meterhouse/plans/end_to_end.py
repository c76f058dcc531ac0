"""Full and incremental pipelines from source files to a validated star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from meterhouse.config import DEFAULT_RULES, CleaningRules
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.plans import cleaning, marts, warehouse
from meterhouse.plans.accounting import row_counts
from meterhouse.plans.ingestion import run_ingestion
from meterhouse.plans.withdrawal import finish_withdrawal
from meterhouse.sources.dataset import require_existing
from meterhouse.sources.inputs import WEATHER_TABLE, Inputs
from meterhouse.sources.lake import STAGED_DATASETS, WAREHOUSE_TABLES, Lake, LandedData


def run_end_to_end(
    inputs: Inputs,
    lake: Lake,
    rules: CleaningRules = DEFAULT_RULES,
    before: date | None = None,
) -> DataFrame:
    """Land, clean and build the warehouse, and return the rows in every stored dataset.

    A stage that fails raises, so no later one starts. Running again is always safe: landing skips
    what it has, and the other stages replace their outputs. ``before`` holds back the trip files of
    later months.
    """
    _land_inputs(inputs, lake, before)
    cleaning.run_cleaning(LandedData(lake), lake, rules)
    warehouse.build_warehouse(lake, inputs.zone_lookup_path, rules)
    return _count_dataset_rows(lake)


def run_increment(
    inputs: Inputs, lake: Lake, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Incrementally load new files into an existing warehouse, its marts and any stored reports.

    Cost scales with the new files, not with the history. Each stage detects its own unprocessed
    files, so a run interrupted at any point is completed by the next one.
    """
    require_existing(
        *map(lake.table, WAREHOUSE_TABLES), advice="build the warehouse first"
    )
    _land_inputs(inputs, lake, None)
    landed_data = LandedData(lake)
    cleaning.append_clean_trips(landed_data, lake, rules)
    cleaning.store_clean_weather(landed_data, lake)
    cleaning.store_clean_holidays(landed_data, lake)
    warehouse.extend_warehouse(lake)
    if not lake.mart(marts.DAILY_MART).exists():
        marts.build_marts(lake)
    marts.register_views(lake)
    return _count_dataset_rows(lake)


def _land_inputs(inputs: Inputs, lake: Lake, before: date | None) -> None:
    """Ingest inputs, taking weather and holidays from prebuilt tables if present, else the feeds."""
    finish_withdrawal(lake)
    run_ingestion(
        inputs, lake, from_feeds=not inputs.folder.exists(WEATHER_TABLE), before=before
    )


def _count_dataset_rows(lake: Lake) -> DataFrame:
    counts = row_counts(
        {
            **{("raw", name): lake.raw(name) for name in STAGED_DATASETS},
            **{("clean", name): lake.clean(name) for name in STAGED_DATASETS},
            **{("warehouse", name): lake.table(name) for name in WAREHOUSE_TABLES},
        }
    )
    rows = [(*dataset_key, count) for dataset_key, count in counts.items()]
    return create_local_dataframe(
        lake.spark, rows, "stage string, dataset string, row_count bigint"
    )
