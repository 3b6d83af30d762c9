"""Dimension tables with dense surrogate keys that do not depend on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, min_by, when

from lodgelens.functions.dates import date_attributes
from lodgelens.operators.ordering import with_row_number
from lodgelens.session import materialize


def first_non_null(attribute: str, order_by: str) -> Column:
    """Return an aggregate for the first non-null value of ``attribute`` in ``order_by`` order."""
    return min_by(attribute, when(isnotnull(attribute), col(order_by)))


def build_lookup_members(df: DataFrame, natural_key: str) -> DataFrame:
    """Deduplicate a lookup table to one row per natural key.

    Duplicate keys are merged so that joining to the dimension cannot fan out fact rows.
    """
    aggregations = [
        F.min(name).alias(name) for name in df.columns if name != natural_key
    ]
    return _aggregate_members(df, natural_key, aggregations)


def build_entity_members(
    df: DataFrame, natural_key: str, attributes: Sequence[str], order_by: str
) -> DataFrame:
    """Aggregate the source rows to one row per entity.

    Each attribute independently takes its first non-null value, so an output row may combine
    several source rows.
    """
    aggregations = [first_non_null(name, order_by).alias(name) for name in attributes]
    return _aggregate_members(df, natural_key, aggregations)


def _aggregate_members(
    df: DataFrame, natural_key: str, aggregations: Sequence[Column]
) -> DataFrame:
    valid_df = df.filter(isnotnull(natural_key))
    return (
        valid_df.groupBy(natural_key).agg(*aggregations)
        if aggregations
        else valid_df.distinct()
    )


def build_dimension(
    members: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Assign surrogate keys starting at 1, in natural key order."""
    return with_row_number(members, [natural_key], surrogate_key)


def upsert_dimension(
    dimension: DataFrame, members: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Upsert ``members`` into a stored dimension (SCD Type 1), preserving existing surrogate keys.

    New members get the next surrogate keys in natural key order. Existing rows that are absent from
    ``members`` are left unchanged.
    """
    existing_keys = dimension.select(natural_key, surrogate_key)
    incoming = materialize(members.join(existing_keys, natural_key, "left"))
    new_members = incoming.filter(isnull(surrogate_key)).drop(surrogate_key)
    max_key = existing_keys.agg(F.max(surrogate_key)).first()[0] or 0
    inserts = build_dimension(new_members, natural_key, surrogate_key)
    return (
        dimension.join(incoming.select(natural_key), natural_key, "left_anti")
        .select(dimension.columns)
        .unionByName(incoming.filter(isnotnull(surrogate_key)))
        .unionByName(inserts.withColumn(surrogate_key, col(surrogate_key) + max_key))
    )


def build_date_dimension(
    df: DataFrame,
    date_col: str,
    weekend_days: Sequence[int],
    festival_months: Sequence[int],
) -> DataFrame:
    """Return one row per distinct date, as ``date_key`` with its calendar attributes."""
    dates = df.select(col(date_col).alias("date_key")).dropna().distinct()
    return dates.withColumns(date_attributes("date_key", weekend_days, festival_months))
