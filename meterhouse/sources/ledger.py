"""Tracks which monthly trip files have been loaded into a table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.config import TAXI_TYPES
from meterhouse.functions.calendar import in_months
from meterhouse.sources.dataset import Notes

# A taxi type and the first day of a month.
TripFile = tuple[str, date]


@dataclass(frozen=True)
class Ledger:
    """The set of loaded files, stored in table metadata so it is committed with the rows."""

    files: frozenset[TripFile] = frozenset()

    @classmethod
    def from_notes(cls, notes: Notes) -> Ledger:
        entries = notes.get("files", [])
        return cls(
            frozenset(
                (taxi_type, date.fromisoformat(month)) for taxi_type, month in entries
            )
        )

    def to_notes(self) -> Notes:
        return {
            "files": [
                (taxi_type, str(month)) for taxi_type, month in sorted(self.files)
            ]
        }

    def including(self, files: Iterable[TripFile]) -> Ledger:
        return Ledger(self.files | {(taxi_type, month) for taxi_type, month in files})

    def until(self, cutoff: date | None) -> Ledger:
        """Return a ledger limited to files before the month of ``cutoff``, if given."""
        cutoff_month = cutoff.replace(day=1) if cutoff else date.max
        return Ledger(
            frozenset(
                (fleet, month) for fleet, month in self.files if month < cutoff_month
            )
        )

    def is_new(self, cutoff: date | None = None) -> Column:
        """Build a filter for trips from files not yet loaded, before the ``cutoff`` month if given.

        The predicate is pushed down to the scan, so previously loaded files are not read again.
        """
        predicate = (
            F.col("file_month") < cutoff.replace(day=1) if cutoff else F.lit(True)
        )
        for taxi_type in TAXI_TYPES:
            loaded_months = [month for fleet, month in self.files if fleet == taxi_type]
            predicate &= (F.col("taxi_type") != taxi_type) | ~in_months(
                "file_month", loaded_months
            )
        return predicate
