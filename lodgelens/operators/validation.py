"""Checks that report domain rule, key and referential integrity violations without dropping rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from lodgelens.functions.columns import percent, quoted


@dataclass(frozen=True)
class ValidationRule:
    """A single-column rule. A null ``is_broken`` result is a violation if ``null_breaks`` is true."""

    name: str
    column: str
    is_broken: Callable[[Column], Column]
    null_breaks: bool = False


def build_violation_flags(
    df: DataFrame, rules: Iterable[ValidationRule]
) -> dict[str, Column]:
    """Build a non-null violation flag for each rule whose column exists in ``df``."""
    return {
        rule.name: coalesce(rule.is_broken(col(rule.column)), lit(rule.null_breaks))
        for rule in rules
        if rule.column in df.columns
    }


def count_violations(df: DataFrame, rules: Iterable[ValidationRule]) -> DataFrame:
    """Compute ``(rule, n_violations)`` in one scan for each rule whose column exists in ``df``."""
    counts = [
        struct(lit(name), count_if(flag))
        for name, flag in build_violation_flags(df, rules).items()
    ]
    entries = array(*counts).cast("array<struct<rule: string, n_violations: bigint>>")
    return df.agg(entries.alias("entries")).select(inline("entries"))


def count_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row with ``n_rows``, ``n_orphans`` (null or unmatched key) and ``n_orphan_keys``.

    Child rows are pre-aggregated by key so that hot keys do not skew the join.
    """
    key_counts = child_df.groupBy(col(foreign_key).alias("key")).agg(
        count("*").alias("n")
    )
    parent_keys = parent_df.select(col(parent_key).alias("parent")).distinct()
    return key_counts.join(parent_keys, col("key") == col("parent"), "left").selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(n) FILTER (WHERE parent IS NULL), 0) AS n_orphans",
        "count(key) FILTER (WHERE parent IS NULL) AS n_orphan_keys",
    )


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each duplicate key with its ``n_rows`` and any additional aggregates."""
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("n_rows"), *aggregates)
        .filter("n_rows > 1")
    )


def find_attribute_conflicts(
    df: DataFrame, entity_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Find each entity and ``attribute`` with more than one distinct non-null value.

    Returns the distinct count ``n_values``, the entity's ``n_rows`` and the null count ``n_missing``.
    """
    string_casts = (f"string({quoted(name)}) AS {quoted(name)}" for name in attributes)
    unpivoted = (
        df.filter(isnotnull(entity_col))
        .selectExpr(quoted(entity_col), *string_casts)
        .unpivot(entity_col, None, "attribute", "_text")
    )
    frequencies = unpivoted.groupBy(entity_col, "attribute", "_text").agg(
        count("*").alias("_rows")
    )
    return (
        frequencies.groupBy(entity_col, "attribute")
        .agg(
            count("_text").alias("n_values"),
            expr("sum(if(_text IS NULL, _rows, 0))").alias("n_missing"),
            F.sum("_rows").alias("n_rows"),
        )
        .filter("n_values > 1")
    )


def count_nulls_by_segment(
    df: DataFrame, segment: Column, columns: Sequence[str]
) -> DataFrame:
    """Count nulls per column and ``segment``, flagging columns that are all null in every segment."""
    counts = df.groupBy(segment.alias("segment")).agg(
        count("*").alias("n_rows"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    return counts.unpivot(
        ["segment", "n_rows"], None, "column_name", "n_missing"
    ).select(
        "segment",
        "column_name",
        "n_rows",
        "n_missing",
        percent("n_missing", "n_rows").alias("pct_missing"),
        expr("every(n_missing = n_rows) OVER (PARTITION BY column_name)").alias(
            "wholly_empty"
        ),
    )


def count_keys_by_source(sources: Mapping[str, DataFrame], key_col: str) -> DataFrame:
    """Return each non-null key as ``key_col``, with its count in each single-column source."""
    tagged = (
        df.toDF(key_col).withColumn("_source", lit(name))
        for name, df in sources.items()
    )
    counts = (count_if(col("_source") == name).alias(name) for name in sources)
    return (
        reduce(DataFrame.union, tagged)
        .filter(isnotnull(key_col))
        .groupBy(key_col)
        .agg(*counts)
    )
