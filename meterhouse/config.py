"""Business configuration: fleets, cleaning thresholds and the dashboard filter."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Fleet:
    """A taxi type and the naming conventions for its trip files and columns."""

    taxi_type: str
    label: str
    coverage_area: str
    time_prefix: str

    @property
    def pickup_column(self) -> str:
        return f"{self.time_prefix}_pickup_datetime"

    @property
    def dropoff_column(self) -> str:
        return f"{self.time_prefix}_dropoff_datetime"


# Fleet definitions: key, display name, licensed area and timestamp column prefix.
YELLOW = Fleet("yellow", "Yellow Cab", "Manhattan & all boroughs", "tpep")
GREEN = Fleet("green", "Green Cab", "Outer boroughs & upper Manhattan", "lpep")
FLEETS = (YELLOW, GREEN)
TAXI_TYPES = tuple(fleet.taxi_type for fleet in FLEETS)
ALL_FLEETS = "all"

DEFAULT_SEED = 42


@dataclass(frozen=True)
class CleaningRules:
    """Validation thresholds for trips. All bounds are inclusive except ``period_end``.

    The period and zone range also bound the size of every table keyed by day or zone, regardless
    of trip volume. Operators rely on this when they broadcast or rank those tables.
    """

    period_start: date = date(2025, 1, 1)
    period_end: date = date(2026, 1, 1)
    min_fare: float = 3.0
    max_fare: float = 500.0
    max_distance: float = 100.0
    min_zone: int = 1
    max_zone: int = 263
    min_passengers: int = 1
    max_passengers: int = 6
    min_duration: int = 1
    max_duration: int = 480

    def __post_init__(self) -> None:
        if self.period_end <= self.period_start:
            raise ValueError("period_end must lie after period_start")

    @classmethod
    def for_years(cls, years: Iterable[int]) -> CleaningRules:
        """Return the default rules for the period from the earliest to the latest of ``years``."""
        years = list(years)
        return cls(date(min(years), 1, 1), date(max(years) + 1, 1, 1))

    @property
    def years(self) -> tuple[int, ...]:
        """The calendar years that overlap the period."""
        last_day = self.period_end - timedelta(days=1)
        return tuple(range(self.period_start.year, last_day.year + 1))


DEFAULT_RULES = CleaningRules()


@dataclass(frozen=True)
class Selection:
    """The taxi types and years that a report or model covers. Build one with :meth:`of`."""

    taxi_types: tuple[str, ...] = TAXI_TYPES
    years: tuple[int, ...] = DEFAULT_RULES.years

    def __post_init__(self) -> None:
        unknown_types = sorted(set(self.taxi_types) - set(TAXI_TYPES))
        if unknown_types:
            raise ValueError(
                f"unknown taxi types {unknown_types}; choose from {list(TAXI_TYPES)}"
            )
        if not self.taxi_types or not self.years:
            raise ValueError("a selection needs at least one taxi type and one year")

    @classmethod
    def of(
        cls,
        taxi_types: str | Iterable[str] = ALL_FLEETS,
        years: Iterable[int] = DEFAULT_RULES.years,
    ) -> Selection:
        """Build a selection from case-insensitive keys or labels: 'yellow', 'Green Cab', 'All'."""
        labels = [taxi_types] if isinstance(taxi_types, str) else taxi_types
        keys = {label.strip().lower().removesuffix(" cab") for label in labels}
        known_types = [key for key in TAXI_TYPES if keys & {key, ALL_FLEETS}]
        unknown_types = sorted(keys - {*TAXI_TYPES, ALL_FLEETS})
        return cls(
            (*known_types, *unknown_types), tuple(sorted({int(year) for year in years}))
        )

    @property
    def fleets(self) -> tuple[Fleet, ...]:
        return tuple(fleet for fleet in FLEETS if fleet.taxi_type in self.taxi_types)

    @property
    def name(self) -> str:
        """The selected taxi type, or 'all' if every fleet is selected."""
        if self.fleets == FLEETS:
            return ALL_FLEETS
        return "-".join(fleet.taxi_type for fleet in self.fleets)

    @property
    def breakdown(self) -> tuple[Selection, ...]:
        """This selection, followed by one selection per taxi type if it has several."""
        per_type = (
            Selection((taxi_type,), self.years) for taxi_type in self.taxi_types
        )
        return tuple(dict.fromkeys((self, *per_type)))


DEFAULT_SELECTION = Selection()
