"""Flags and labels derived from text and numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    format_string,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    try_subtract,
    when,
)

from lodgelens.functions.columns import ColumnOrName, as_column

# Conventional effect size labels, and the lower bounds for small, medium and large.
_EFFECT_SIZE_LABELS = ("negligible", "small", "medium", "large")
RANK_BISERIAL_THRESHOLDS = (0.1, 0.3, 0.5)
COHENS_D_THRESHOLDS = (0.2, 0.5, 0.8)
ETA_SQUARED_THRESHOLDS = (0.01, 0.06, 0.14)
CRAMERS_V_THRESHOLDS = (0.1, 0.3, 0.5)


def is_close(
    value: ColumnOrName, target: float, rtol: float = 1e-5, atol: float = 1e-8
) -> Column:
    """Check whether ``value`` equals ``target`` within a tolerance. Null returns false."""
    tolerance = atol + rtol * abs(target)
    return coalesce(F.abs(as_column(value) - target) <= tolerance, lit(False))


def has_keyword(text: ColumnOrName, keyword: str) -> Column:
    """Check whether ``text`` contains ``keyword``, ignoring case. Null returns false."""
    return coalesce(lower(text).contains(keyword.lower()), lit(False))


def keyword_bucket(
    text: ColumnOrName, buckets: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first bucket with a case-insensitive keyword match in ``text``, or ``default``."""
    lower_text = lower(text)
    matches = [
        when(lower_text.contains(keyword.lower()), bucket)
        for bucket, keywords in buckets.items()
        for keyword in keywords
    ]
    return coalesce(*matches, lit(default))


def band(value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the bin label for ``value``. ``edges`` must be ascending; bins are left-inclusive."""
    value = as_column(value)
    cases = [
        when(value < edge, label)
        for edge, label in zip(edges, labels[:-1], strict=True)
    ]
    return coalesce(*cases, when(value.isNotNull(), labels[-1]))


def classify_effect_size(effect: ColumnOrName, thresholds: Sequence[float]) -> Column:
    """Label the absolute effect size as negligible, small, medium or large; null if undefined."""
    return band(F.abs(effect), thresholds, _EFFECT_SIZE_LABELS)


def p_display(p_value: ColumnOrName) -> Column:
    """Format a p-value for reports, as ``p < 0.001`` or to four significant digits."""
    formatted = regexp_replace(format_string("p = %.4g", p_value), r"\.?0+$", "")
    p_value = as_column(p_value)
    return when(p_value < 0.001, "p < 0.001").when(p_value.isNotNull(), formatted)


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round ``value`` down to a multiple of the integer ``step``; null on 64-bit overflow."""
    floored = when(F.abs(as_column(value).cast("double")) < 2.0**63, floor(value))
    return try_subtract(floored, pmod(floored, lit(step)))


def floor_to_power_of_two(count: ColumnOrName) -> Column:
    """Round an integer down to a power of two; null for values below 1."""
    power = call_function("shiftleft", lit(1).cast("bigint"), length(F.bin(count)) - 1)
    return when(as_column(count) >= 1, power)
