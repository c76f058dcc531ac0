"""Full and incremental loads of cleaned trips into the fact table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date

from meterhouse.config import TAXI_TYPES
from meterhouse.operators.fact import FACT_PARTITIONS, build_fact_rows, assign_row_ids
from meterhouse.sources.dataset import Draft, Notes
from meterhouse.sources.lake import FACT, Lake
from meterhouse.sources.ledger import Ledger

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadState:
    """The fact table's load progress, committed with the rows so the two stay consistent."""

    load_no: int = 0
    last_trip_id: int = 0
    loaded: Ledger = field(default_factory=Ledger)

    @classmethod
    def of(cls, lake: Lake) -> LoadState:
        """Read the fact table's load state, or return the initial state if there is none yet."""
        metadata = lake.table(FACT).notes()
        if not metadata:
            return cls()
        return cls(
            metadata["load_no"], metadata["last_trip_id"], Ledger.from_notes(metadata)
        )

    def to_notes(self) -> Notes:
        return {
            "load_no": self.load_no,
            "last_trip_id": self.last_trip_id,
            **self.loaded.to_notes(),
        }


def draft_fact(lake: Lake) -> Draft:
    """Stage a new fact table from all cleaned trips, ready to replace the current one."""
    return _write_load_draft(lake, LoadState(), before=None)


def append_to_fact(lake: Lake, before: date | None = None) -> int:
    """Append new cleaned files to the fact table as one load; return the number of trips added.

    ``trip_id`` continues without gaps, and an interrupted load is safe to rerun.
    ``before`` excludes the files of later months.
    """
    previous_state = LoadState.of(lake)
    if (
        previous_state.load_no
        and lake.cleaned_files().until(before).files <= previous_state.loaded.files
    ):
        log.info("%s has all cleaned files already", FACT)
        return 0
    _write_load_draft(lake, previous_state, before).append()
    return LoadState.of(lake).last_trip_id - previous_state.last_trip_id


def _write_load_draft(
    lake: Lake, previous_state: LoadState, before: date | None
) -> Draft:
    loaded_files = previous_state.loaded.including(
        lake.cleaned_files().until(before).files
    )
    is_new = previous_state.loaded.is_new(before)
    new_trip_dfs = [
        lake.cleaned_trips(taxi_type).filter(is_new) for taxi_type in TAXI_TYPES
    ]
    trips_with_ids, trip_count = assign_row_ids(
        new_trip_dfs, "trip_id", first=previous_state.last_trip_id + 1
    )
    new_state = LoadState(
        previous_state.load_no + 1,
        previous_state.last_trip_id + trip_count,
        loaded_files,
    )
    draft = lake.table(FACT).draft(
        build_fact_rows(trips_with_ids, new_state.load_no), FACT_PARTITIONS
    )
    return draft.noting(new_state.to_notes())
