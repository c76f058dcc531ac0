"""Numeric column helpers that handle NaN, infinity and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def nan_to_null(col_name: str) -> Column:
    return F.when(~F.isnan(col_name), F.col(col_name))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is zero."""
    return F.coalesce(
        F.try_divide(F.try_multiply(part, F.lit(100.0)), total), F.lit(0.0)
    )


def encode_cyclical(prefix: str, value: Column, period: int) -> list[Column]:
    """Encode a cyclical feature as sine and cosine, so that December is adjacent to January.

    Returns ``<prefix>_sin`` and ``<prefix>_cos``, rounded to 12 decimal places so zeros are exact.
    """
    angle = value * math.tau / period
    return [
        F.round(F.sin(angle), 12).alias(f"{prefix}_sin"),
        F.round(F.cos(angle), 12).alias(f"{prefix}_cos"),
    ]


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
