"""Strict JSON parsing using Spark's variant type.

``from_json`` is too permissive to validate a feed: it accepts single quotes and NaN, wraps an
object in a single-element array, and coerces numbers to strings. A variant preserves each value's
JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "end of document"


def parse_json_document(json_col: str) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one complete JSON value.

    The parser stops after the first value and ignores trailing content. Wrapping the text in an
    array that ends with a sentinel makes trailing content detectable.
    """

    def extract_single_value(items: Column) -> Column:
        is_valid = (F.size(items) == 2) & (
            F.get(items, 1).try_cast("string") == _END_SENTINEL
        )
        return F.when(is_valid, F.get(items, 0))

    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(f',"{_END_SENTINEL}"]'))
    )
    # Bind the parsed array to a lambda variable so that it is parsed only once.
    return F.transform(F.array(elements(wrapped)), extract_single_value)[0]


def elements(document: Column | str, path: str = "$") -> Column:
    """Return the elements of the JSON array at ``path``, or null if there is no array."""
    return F.try_variant_get(document, path, "array<variant>")


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def is_number_or_null(value: Column) -> Column:
    type_name = F.schema_of_variant(value)
    return F.coalesce(type_name.rlike("^(BIGINT|DECIMAL|DOUBLE|VOID)"), F.lit(True))
