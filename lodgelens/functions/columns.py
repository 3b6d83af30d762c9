"""Helpers for writing column expressions and for treating NaN as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nanvl, try_divide

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a number as a SQL double expression without precision loss. Supports infinities."""
    return f"double('{float(value)!r}')"


def nan_to_null(column: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null, the library's only missing-value marker."""
    return nanvl(as_column(column).cast("double"), lit(None))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(as_column(part) * 100.0, as_column(total))
