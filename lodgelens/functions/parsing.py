"""Strict parsers for string-encoded values in exports. Malformed input becomes null.

Spark's casts are lenient: they accept ``1d`` and ``nan`` as numbers, ``2025`` as a date and
``yes`` as true. Each parser therefore validates the full string against its format before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    lit,
    regexp_extract,
    replace,
    when,
)

from lodgelens.functions.columns import ColumnOrName, as_column

# Patterns that must match the entire value.
_INTEGER_PATTERN = r"[+-]?\d+"
_FLOAT_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _parse_finite_double(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(rf"\A{pattern}\z") & (F.abs(number) < math.inf), number)


def parse_whole(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer without casting through double, so long ids lose no precision."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_real(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional exponent."""
    return _parse_finite_double(text, _FLOAT_PATTERN)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional exponent, ignoring leading and trailing spaces."""
    return _parse_finite_double(text, f" *{_FLOAT_PATTERN} *")


def parse_money(text: ColumnOrName) -> Column:
    """Parse a currency amount, e.g. ``$1,250.50`` as 1250.5."""
    return parse_decimal(replace(replace(text, lit("$")), lit(",")))


def parse_percentage(text: ColumnOrName) -> Column:
    """Parse a percentage into a fraction, e.g. ``94%`` as 0.94. Rates above 100% are not capped."""
    return parse_decimal(replace(text, lit("%"))) / 100


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _ISO_DATE_PATTERN, "date")


def parse_flag(text: ColumnOrName) -> Column:
    """Parse ``t`` as true and ``f`` as false; any other value is null."""
    text = as_column(text)
    return when(text == "t", True).when(text == "f", False)


def first_number(text: ColumnOrName) -> Column:
    """Parse the first sequence of digits and dots in free text; null if it is not a number."""
    return parse_decimal(regexp_extract(text, "[0-9.]+", 0))


def parse_string_list(text: ColumnOrName, quote: str = '"') -> Column:
    """Parse a JSON array of strings, or a single-quoted list with ``quote="'"``.

    Null input, truncated input and arrays with non-string elements return an empty array.
    """
    item = rf"{quote}(?:[^{quote}\\]++|\\.)*+{quote}\s*+"
    is_list = as_column(text).rlike(
        rf"\A\s*+\[\s*+(?:{item}(?:,\s*+{item})*+)?\]\s*+\z"
    )
    parsed = from_json(when(is_list, as_column(text)), "array<string>")
    return coalesce(parsed, array().cast("array<string>"))
