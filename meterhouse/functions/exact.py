"""Exact decimal sums for monetary amounts and distances.

Floating-point sums depend on row order, so a mean such as 12.345 could round either way. Totals
are therefore decimals from the first aggregation onwards, can be re-aggregated without precision
loss, and are only cast to double when published.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_EXACT_DECIMAL_TYPE = "decimal(37, 18)"
_WORD_RADIX = 2**32


def exact_sum(amount_col: str) -> Column:
    """Sum a double column as a decimal, using each value's printed decimal representation.

    Casting every row to decimal would be several times slower than a plain sum. Instead, each
    amount is split into whole hundredths, summed as high and low integer words, and a remainder in
    units of 1e-12. Amounts with two decimal places have no remainder, so only unusual rows need a
    cast. An amount or sum of 1e19 or more fails the job with an error that names the column.
    """
    overflow_error = f"raise_error('{amount_col} is too large to be summed exactly')"
    cents = f"rint({amount_col} * 100)"
    high_word = f"if(abs({amount_col}) >= 1e19, {overflow_error}, bigint({cents} / {_WORD_RADIX}))"
    low_word = f"bigint({cents} - {high_word} * {_WORD_RADIX}D)"
    total_cents = (
        f"cast(sum({high_word}) AS decimal(19)) * {_WORD_RADIX} + sum({low_word})"
    )
    total_dollars = f"try_cast(({total_cents}) * 0.01 AS {_EXACT_DECIMAL_TYPE})"
    remainder = f"cast({amount_col} AS {_EXACT_DECIMAL_TYPE}) - cast({cents} / 100 AS {_EXACT_DECIMAL_TYPE})"
    scaled_remainder = f"double(cast({remainder} AS decimal(24, 18)) * 1e12BD)"
    remainder_sum = f"sum(if({cents} / 100 = {amount_col}, 0, {scaled_remainder}))"
    return F.expr(
        f"nvl2(sum({low_word}), coalesce({total_dollars}, {overflow_error}), NULL)"
        f" + cast(cast({remainder_sum} AS decimal(24, 6)) * 1e-12BD AS {_EXACT_DECIMAL_TYPE})"
    )


def round_decimals_to_double(df: DataFrame) -> DataFrame:
    """Round every decimal column half up to two decimal places and cast it to double."""
    return _publish(df, lambda name: f"double(round({name}, 2))")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to the nearest double."""
    return _publish(df, lambda name: f"double({name})")


def _publish(df: DataFrame, build_expr: Callable[[str], str]) -> DataFrame:
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.expr(build_expr(name)) for name in decimal_cols})
