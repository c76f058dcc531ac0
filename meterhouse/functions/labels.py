"""Helpers for formatting display labels and normalising user-entered labels into keys."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(key_col: Column, mapping: Mapping) -> Column:
    """Look up values in a small mapping, returning null for unmapped keys."""
    return F.coalesce(
        *(F.when(key_col == key, value) for key, value in mapping.items())
    )


def normalise_label(label_col: str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters only.

    ``lower`` would also map Unicode look-alikes such as the Kelvin sign to a valid key.
    """
    return F.translate(
        F.trim(label_col), string.ascii_uppercase, string.ascii_lowercase
    )


def period_label(year_col: str, month_col: str) -> Column:
    """Format a year and month as a label such as '2025-03'."""
    return F.format_string("%04d-%02d", year_col, month_col)


def format_compact_count(count_col: str) -> Column:
    """Format a count compactly, e.g. '37K' or '3.4M', rounding half to even."""
    millions = F.format_string("%.1fM", F.bround(count_col, -5) / 1_000_000)
    thousands = F.format_string("%.0fK", F.bround(count_col, -3) / 1_000)
    return F.when(F.col(count_col) >= 1_000_000, millions).otherwise(thousands)
