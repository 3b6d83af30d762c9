"""Calendar attributes of a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, dayofweek, get, lit, month, year

from lodgelens.functions.columns import ColumnOrName

# Three-month seasons, with the first starting in December.
_SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def day_of_week(date: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date) - 1


def week_start(date: ColumnOrName) -> Column:
    """Return the Sunday on or before ``date``."""
    return date_sub(date, day_of_week(date))


def season(date: ColumnOrName) -> Column:
    return get(lit(list(_SEASONS)), (month(date) % 12 / 3).cast("int"))


def date_attributes(
    date: ColumnOrName, weekend_days: Sequence[int], festival_months: Sequence[int]
) -> dict[str, Column]:
    """Return the date dimension expressions, keyed by column name."""
    return {
        "year": year(date).cast("bigint"),
        "month": month(date).cast("bigint"),
        "day_of_week": day_of_week(date).cast("bigint"),
        "is_weekend": day_of_week(date).isin(*weekend_days),
        "season": season(date),
        "is_festival_month": month(date).isin(*festival_months),
    }
