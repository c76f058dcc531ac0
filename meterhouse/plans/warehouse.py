"""Build, incrementally load and validate the star schema from the cleaned datasets."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterhouse.config import DEFAULT_RULES, CleaningRules
from meterhouse.execution import format_preview, run_together
from meterhouse.functions.frames import (
    explode_variants,
    create_local_dataframe,
    union_all,
)
from meterhouse.operators import dimensions
from meterhouse.operators.fact import validate_joins
from meterhouse.plans.accounting import row_counts
from meterhouse.plans.fact import LoadState, append_to_fact, draft_fact
from meterhouse.plans.marts import refresh_published
from meterhouse.session import materialize
from meterhouse.sources.dataset import Draft, require_existing
from meterhouse.sources.lake import FACT, STAGED_DATASETS, WAREHOUSE_TABLES, Lake
from meterhouse.sources.zones import read_zones_or_fallback

log = logging.getLogger(__name__)


def build_warehouse(
    lake: Lake, zone_lookup_path: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Create or replace the fact table and four dimensions, then refresh marts and reports.

    All five tables are staged before any is published, so a failed write keeps the old versions.
    Returns each table's row count, columns and number of matching fact rows.
    """
    require_existing(*map(lake.clean, STAGED_DATASETS), advice="run the cleaning first")
    dimension_dfs = {
        "dim_location": read_zones_or_fallback(lake.spark, zone_lookup_path, rules),
        "dim_weather": dimensions.dim_weather(lake.clean("weather").read()),
        "dim_taxi_type": dimensions.dim_taxi_type(lake.spark),
    }

    def stage_dim_time_and_validate_joins() -> tuple[Draft, list[Row]]:
        """Stage ``dim_time`` and validate dimension joins from a single trip aggregation."""
        grouped_trips = lake.cleaned_trips().groupBy(
            "taxi_type", "trip_date", "pulocationid"
        )
        trip_counts = materialize(grouped_trips.agg(F.count("*").alias("trips")))
        dim_time_draft = lake.table("dim_time").draft(build_calendar(trip_counts, lake))
        return (
            dim_time_draft,
            validate_joins(
                trip_counts, {**dimension_dfs, "dim_time": dim_time_draft.read()}
            ).collect(),
        )

    steps = {
        name: partial(lake.table(name).draft, df) for name, df in dimension_dfs.items()
    }
    steps |= {
        "dim_time": stage_dim_time_and_validate_joins,
        FACT: partial(draft_fact, lake),
    }
    drafts = run_together(lake.spark, steps)
    drafts["dim_time"], join_stats = drafts["dim_time"]
    for draft in drafts.values():
        draft.replace()
    refresh_published(lake)
    return _summarise_build(lake, join_stats)


def extend_warehouse(lake: Lake) -> None:
    """Update the weather and time dimensions, then append newly cleaned files to the fact table.

    Dimensions are written first so readers never see a fact row without its ``dim_time`` row.
    """
    lake.table("dim_weather").replace(
        dimensions.dim_weather(lake.clean("weather").read())
    )
    new_dates = (
        lake.cleaned_trips()
        .filter(LoadState.of(lake).loaded.is_new())
        .select("trip_date")
    )
    all_dates = new_dates.union(lake.table("dim_time").read().select("date"))
    lake.table("dim_time").replace(build_calendar(all_dates, lake))
    append_to_fact(lake)


def build_calendar(trips: DataFrame, lake: Lake) -> DataFrame:
    """Build ``dim_time`` from the trip dates, cleaned holidays and any amended holiday lists."""
    calendar_df = dimensions.dim_time(trips, lake.clean("holidays").read())
    amendments = lake.amended_holidays()
    return (
        dimensions.apply_holiday_lists(calendar_df, amendments.read())
        if amendments.exists()
        else calendar_df
    )


def _summarise_build(lake: Lake, join_stats: list[Row]) -> DataFrame:
    tables = {name: lake.table(name).register() for name in WAREHOUSE_TABLES}
    table_counts = row_counts({name: lake.table(name) for name in WAREHOUSE_TABLES})
    for stats in join_stats:
        if stats.orphan_rows:
            log.warning(
                "%d trips have no row in %s", stats.orphan_rows, stats.dimension
            )
    matched_counts = {stats.dimension: stats.matched_rows for stats in join_stats}
    summary = create_local_dataframe(
        lake.spark,
        [
            (name, table_counts[name], matched_counts.get(name), tables[name].columns)
            for name in tables
        ],
        "table_name string, row_count bigint, matched_trips bigint, column_names array<string>",
    )
    log.info("warehouse:\n%s", format_preview(summary))
    return summary


def describe_warehouse(lake: Lake) -> DataFrame:
    """Return a data dictionary with the position, type and null count of each warehouse column."""
    return union_all(
        _describe_table(name, lake.table(name).read()) for name in WAREHOUSE_TABLES
    )


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(
        explode_variants(
            {
                "table_name": table_name,
                "position": position,
                "column_name": column_name,
                "data_type": data_type,
                "row_count": F.count("*"),
                "null_count": F.count("*") - F.count(column_name),
            }
            for position, (column_name, data_type) in enumerate(df.dtypes, start=1)
        )
    )
