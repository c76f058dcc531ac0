"""Remove bad monthly files from the lake so corrected versions can be ingested.

Raw trips, cleaned trips and the fact table are all partitioned by monthly file, so no trips are
read or rewritten. Deleting the underlying data files is left to the lake's retention policy.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from meterhouse.config import TAXI_TYPES
from meterhouse.plans.fact import LoadState
from meterhouse.plans.marts import register_views, summarised_star
from meterhouse.plans.warehouse import build_calendar
from meterhouse.sources.dataset import Manifest, Partition, require_existing
from meterhouse.sources.lake import FACT, WAREHOUSE_TABLES, Lake
from meterhouse.sources.ledger import Ledger, TripFile

log = logging.getLogger(__name__)


def withdraw_files(lake: Lake, files: Iterable[TripFile]) -> None:
    """Remove the given files' trips from every layer, from raw data through to reports.

    Other trips keep their values and IDs, and files not in the lake are ignored. Replace or delete
    withdrawn files in the input directory, or the next run will ingest them again.
    """
    require_existing(
        *map(lake.table, WAREHOUSE_TABLES), advice="build the warehouse first"
    )
    files = {(taxi_type, month.replace(day=1)) for taxi_type, month in files}
    if unknown_types := {taxi_type for taxi_type, _ in files} - set(TAXI_TYPES):
        raise ValueError(f"unknown taxi types {sorted(unknown_types)}")
    _record_pending_withdrawal(
        lake, Ledger.from_notes(lake.withdrawals().notes()).including(files)
    )
    finish_withdrawal(lake)


def finish_withdrawal(lake: Lake) -> None:
    """Complete the pending withdrawal, if any. Every step is idempotent."""
    pending_files = Ledger.from_notes(lake.withdrawals().notes()).files
    if not pending_files:
        return
    for taxi_type in TAXI_TYPES:
        _drop_trips(
            lake, taxi_type, {file for file in pending_files if file[0] == taxi_type}
        )
    lake.table("dim_time").replace(
        build_calendar(summarised_star(lake).totals("trip_date"), lake)
    )
    register_views(lake)
    _record_pending_withdrawal(lake, Ledger())
    log.info(
        "withdrawn: %s",
        [f"{fleet}/{month:%Y-%m}" for fleet, month in sorted(pending_files)],
    )


def _record_pending_withdrawal(lake: Lake, ledger: Ledger) -> None:
    journal = lake.withdrawals()
    journal.publish(Manifest(journal.manifest().version + 1, notes=ledger.to_notes()))


def _drop_trips(lake: Lake, taxi_type: str, files: set[TripFile]) -> None:
    months = {str(month) for _, month in files}

    def is_withdrawn(partition: Partition) -> bool:
        return (
            partition.get("taxi_type", taxi_type) == taxi_type
            and partition["file_month"] in months
        )

    updated_ledger = Ledger(LoadState.of(lake).loaded.files - files)
    lake.table(FACT).drop_partitions(is_withdrawn, updated_ledger.to_notes())
    lake.clean(taxi_type).drop_partitions(is_withdrawn)
    run_by_month = lake.raw(taxi_type).notes().get("landed_in_run", {})
    remaining_runs = {
        month: run_no for month, run_no in run_by_month.items() if month not in months
    }
    lake.raw(taxi_type).drop_partitions(is_withdrawn, {"landed_in_run": remaining_runs})
