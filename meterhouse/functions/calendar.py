"""Date and wall-clock timestamp arithmetic.

Taxi meters record local time without a time zone. ``date_trunc`` would interpret these timestamps
in the session time zone and shift them around DST transitions. ``to_unix_timestamp`` does not, and
is a plain integer division, so the helpers here are built on it.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.labels import lookup

# Day names indexed by day_of_week: Sunday is 0.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
SUNDAY, SATURDAY = 0, 6


def _to_epoch_units(timestamp_col: str, unit_seconds: int) -> Column:
    return F.floor(F.to_unix_timestamp(timestamp_col) / unit_seconds)


def count_minute_boundaries(start_col: str, end_col: str) -> Column:
    """Count the minute boundaries between two timestamps, e.g. 1 from 10:00:59 to 10:01:01."""
    return _to_epoch_units(end_col, 60) - _to_epoch_units(start_col, 60)


def to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a wall-clock timestamp to microseconds since the Unix epoch."""
    subsecond_micros = F.expr(
        f"bigint(extract(SECOND FROM {timestamp_col}) * 1000000) % 1000000"
    )
    return F.to_unix_timestamp(timestamp_col) * 1_000_000 + subsecond_micros


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )


def date_of(timestamp_col: str) -> Column:
    return F.date_from_unix_date(_to_epoch_units(timestamp_col, 86_400).cast("int"))


def hour_of(timestamp_col: str) -> Column:
    return F.pmod(_to_epoch_units(timestamp_col, 3_600), F.lit(24)).cast("int")


def hour_start(day: str, hour: str) -> Column:
    """Return the wall-clock timestamp at the start of ``hour`` on ``day``."""
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), hour, F.lit(0), F.lit(0)
    )


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def calendar_month_diff(end_col: str, start_col: str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return (
        (F.year(end_col) - F.year(start_col)) * 12
        + F.month(end_col)
        - F.month(start_col)
    )


def day_of_week(day: Column | str) -> Column:
    """Return 0 (Sunday) to 6 (Saturday). The offset is 4 because 1970-01-01 was a Thursday."""
    return F.pmod(F.unix_date(day) + 4, F.lit(7))


def day_name(weekday: Column) -> Column:
    return lookup(weekday, dict(enumerate(DAY_NAMES)))


def is_weekend(weekday: Column) -> Column:
    return weekday.isin(SATURDAY, SUNDAY)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for anything else."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def next_month(day: date) -> date:
    """Return the first day of the month after ``day``."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def list_months_in_range(start: date, end: date) -> list[date]:
    """Return the first day of each month that overlaps the half-open range ``[start, end)``."""
    months = [start.replace(day=1)]
    while next_month(months[-1]) < end:
        months.append(next_month(months[-1]))
    return months


def in_months(day: str, months: Iterable[date]) -> Column:
    """Return whether ``day`` falls in any of ``months``, each given by its first day.

    Consecutive months are merged into date ranges. Unlike ``trunc(day) IN (...)``, range predicates
    are pushed down to the scan, which can then skip whole files.
    """
    starts = set(months)
    ends = {next_month(month) for month in starts}
    predicate = F.lit(False)
    for start, end in zip(sorted(starts - ends), sorted(ends - starts), strict=True):
        predicate |= (F.col(day) >= start) & (F.col(day) < end)
    return predicate
