"""Schema-agnostic data profiling: missing values, cardinality, example values and duplicates.

Null and NaN count as missing; empty strings do not. Long strings are compared by the SHA-256
digest of their full contents to reduce shuffle size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import or_
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from lodgelens.functions.columns import quoted
from lodgelens.operators.joins import fits_broadcast
from lodgelens.operators.validation import find_duplicate_keys
from lodgelens.session import map_concurrently, materialize, create_small_dataframe

_FLOATING_TYPES = ("float", "double")
_INTEGRAL_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint")
_MAX_UNHASHED_BYTES = 64
# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 512
_SAMPLE_ROWS = 1000

# Round with integer arithmetic, because floating point cannot reliably detect exact ties.
_PCT_MISSING_SQL = (
    "if(n_rows = 0, 0, ((20000 * n_missing + n_rows) div (2 * n_rows)) / 100)"
)


def _nan_to_null_sql(name: str, data_type: str) -> str:
    return (
        f"nanvl({quoted(name)}, NULL)" if data_type in _FLOATING_TYPES else quoted(name)
    )


def _with_nan_as_null(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(
            f"{_nan_to_null_sql(name, data_type)} AS {quoted(name)}"
            for name, data_type in df.dtypes
        )
    )


def _equality_key_sql(name: str, data_type: str) -> tuple[str, str]:
    """Return the column's type family and a compact SQL expression for equality comparison."""
    column = _nan_to_null_sql(name, data_type)
    if data_type in _INTEGRAL_TYPES:
        return "whole", f"bigint({column})"
    if data_type == "date":
        return "whole", f"bigint(unix_date({column}))"
    if data_type in _FLOATING_TYPES:
        return "real", f"double({column})"
    text = f"to_json({column})" if "<" in data_type else f"string({column})"
    is_short = f"octet_length({text}) <= {_MAX_UNHASHED_BYTES}"
    return "text", f"if({is_short}, binary({text}), unhex(sha2({text}, 256)))"


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List ``table_name``, ``column_name`` and ``data_type``, with a global ``column_number``."""
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    return create_small_dataframe(
        next(iter(tables.values())).sparkSession,
        (
            {
                "column_number": col_number,
                "table_name": table,
                "column_name": name,
                "data_type": data_type,
            }
            for col_number, (table, name, data_type) in enumerate(columns)
        ),
        "column_number int, table_name string, column_name string, data_type string",
    )


def exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, ``n_rows``, ``n_missing``, ``pct_missing`` and exact ``n_unique``.

    All tables are unpivoted and aggregated together by type family (integer, float or string).
    Each column is scanned once, and partial aggregation deduplicates values before the shuffle.
    """
    dfs_by_type, col_offset = defaultdict(list), 0
    for df in tables.values():
        exprs_by_type = defaultdict(dict)
        for col_number, (name, data_type) in enumerate(df.dtypes, col_offset):
            type_family, expr = _equality_key_sql(name, data_type)
            exprs_by_type[type_family][str(col_number)] = expr
        for type_family, exprs in exprs_by_type.items():
            unpivoted = df.selectExpr(
                f"posexplode(array({', '.join(exprs.values())})) AS (i, value)"
            )
            col_number = f"array({', '.join(exprs)})[i] AS column_number"
            dfs_by_type[type_family].append(unpivoted.selectExpr(col_number, "value"))
        col_offset += len(df.columns)
    value_count_dfs = (
        reduce(DataFrame.union, unpivoted)
        .groupBy("column_number", "value")
        .agg(count("*").alias("n"))
        .selectExpr("column_number", "value IS NULL AS is_missing", "n")
        for unpivoted in dfs_by_type.values()
    )
    per_column = reduce(DataFrame.union, value_count_dfs).groupBy("column_number")
    counts_df = per_column.agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(if(is_missing, n, 0)) AS n_missing"),
        F.expr("count_if(NOT is_missing) AS n_unique"),
    )
    return _join_column_metadata(tables, counts_df).selectExpr(
        "* EXCEPT (n_unique)", f"{_PCT_MISSING_SQL} AS pct_missing", "n_unique"
    )


def approximate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact ``n_rows`` and ``n_missing``, and a HyperLogLog ``approx_unique``.

    Only sketches are shuffled. They are merged in two stages, so no single task receives a sketch
    from every input partition.
    """
    partial_dfs, col_offset = [], 0
    for df in tables.values():
        col_numbers = range(col_offset, col_offset + len(df.columns))
        exprs = (_nan_to_null_sql(name, data_type) for name, data_type in df.dtypes)
        hashes_df = df.selectExpr(
            f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS batch",
            *(
                f"nvl2({expr}, xxhash64({expr}), NULL) AS h{col_number}"
                for col_number, expr in zip(col_numbers, exprs)
            ),
        )
        entries_sql = ", ".join(
            f"struct({col_number} AS column_number, count(*) AS n, count(h{col_number}) AS n_present,"
            f" hll_sketch_agg(h{col_number}, {_SKETCH_BITS}) AS sketch)"
            for col_number in col_numbers
        )
        sketches_df = hashes_df.groupBy("batch").agg(
            F.expr(f"array({entries_sql}) AS entries")
        )
        partial_dfs.append(sketches_df.select(inline("entries")))
        col_offset += len(df.columns)
    per_column = reduce(DataFrame.union, partial_dfs).groupBy("column_number")
    counts_df = per_column.agg(
        F.sum("n").alias("n_rows"),
        F.expr("sum(n - n_present)").alias("n_missing"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_unique"),
    )
    return _join_column_metadata(tables, counts_df)


def _join_column_metadata(
    tables: Mapping[str, DataFrame], counts_df: DataFrame
) -> DataFrame:
    """Join column metadata to the counts, filling in zeros for the columns of empty tables."""
    joined_df = describe_columns(tables).join(counts_df, "column_number", "left")
    return joined_df.fillna(0).drop("column_number")


def collect_first_values(
    df: DataFrame, order_by: str, n: int = 3
) -> dict[str, list[str]]:
    """Collect each column's first ``n`` non-missing values as strings, including duplicates.

    ``order_by`` must be unique. One top-k scan covers dense columns; each sparse one needs another.
    """
    values_df = _with_nan_as_null(df)
    sort_order = asc_nulls_last(quoted(order_by))
    first_rows = values_df.orderBy(sort_order).limit(n * len(df.columns)).collect()

    def collect_column(name: str) -> list[str]:
        rows, column = [row for row in first_rows if row[name] is not None], col(
            quoted(name)
        )
        if len(rows) < n and len(first_rows) == n * len(df.columns):
            rows = (
                values_df.filter(column.isNotNull())
                .orderBy(sort_order)
                .limit(n)
                .select(column)
                .collect()
            )
        return [_format_value(row[name]) for row in rows[:n]]

    return dict(
        zip(df.columns, map_concurrently(df.sparkSession, collect_column, df.columns))
    )


def collect_smallest_values(df: DataFrame, n: int = 3) -> dict[str, list[str]]:
    """Collect each column's ``n`` smallest distinct values as strings.

    A small sample provides initial candidates, then one shared scan looks for smaller values.
    High-cardinality columns may have many smaller values, so each is scanned separately.
    """
    aliases = [f"_{index}" for index in range(len(df.columns))]
    values_df = _with_nan_as_null(df).toDF(*aliases)
    # Adding zero turns -0.0 into 0.0, as grouping does.
    float_cols = [
        name for name, data_type in values_df.dtypes if data_type in _FLOATING_TYPES
    ]
    values_df = values_df.withColumns({name: col(name) + 0.0 for name in float_cols})
    sample_rows = values_df.limit(_SAMPLE_ROWS).collect()
    seen = {name: {row[name] for row in sample_rows} - {None} for name in aliases}

    def is_candidate(name: str) -> Column:
        column = col(name)
        current_smallest = sorted(seen[name])[:n]
        in_range = (
            column < current_smallest[-1]
            if len(current_smallest) == n
            else column.isNotNull()
        )
        return in_range & ~column.isin(current_smallest)

    def collect_candidates(columns: list[str]) -> list[Row]:
        return _select_smallest_distinct(
            values_df.select(columns), list(map(is_candidate, columns)), n
        ).collect()

    low_cardinality_cols = [
        name for name in aliases if len(seen[name]) <= _SAMPLE_ROWS / 2
    ]
    column_batches = filter(
        None,
        [
            low_cardinality_cols,
            *([name] for name in aliases if name not in low_cardinality_cols),
        ],
    )
    for row in chain.from_iterable(
        map_concurrently(df.sparkSession, collect_candidates, column_batches)
    ):
        for name, value in row.asDict().items():
            seen[name].add(value)
    smallest = (sorted(seen[name] - {None})[:n] for name in aliases)
    return {
        column: list(map(_format_value, values))
        for column, values in zip(df.columns, smallest)
    }


def _select_smallest_distinct(
    df: DataFrame, predicates: Sequence[Column], n: int
) -> DataFrame:
    """Select each column's ``n`` smallest distinct values matching its predicate, one per row."""
    filtered_df = df.filter(reduce(or_, predicates))
    if len(df.columns) == 1:
        return filtered_df.distinct().orderBy(df.columns).limit(n)
    flagged_df = filtered_df.select(
        "*", posexplode(array(*predicates)).alias("i", "is_wanted")
    )
    masked_cols = (
        when(col("i") == i, col(name)).alias(name) for i, name in enumerate(df.columns)
    )
    distinct_df = flagged_df.filter("is_wanted").select("i", *masked_cols).distinct()
    rank = row_number().over(Window.partitionBy("i").orderBy(*df.columns))
    return (
        distinct_df.withColumn("rank", rank).filter(col("rank") <= n).select(df.columns)
    )


def _format_value(value: Any) -> str:
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, float):
        return np.format_float_positional(value, trim="0")
    return str(value)


def count_duplicates(df: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """Return a one-row summary of exact duplicate rows, treating nulls as equal.

    Three identical rows count as 2 in ``n_surplus_rows`` and 3 in ``n_member_rows``. Passing a
    natural key as ``key_cols`` adds ``n_repeated_keys`` and ``max_rows_per_key``. Keys are then
    counted first, and if few are duplicated, only their rows are compared in full. With a key,
    ``n_rows`` requires a separate scan, which callers can avoid by dropping that column.
    """
    if not key_cols:
        return _count_duplicate_rows(df)
    key_struct = struct(*map(quoted, key_cols)).alias("_key")
    duplicate_keys_df = materialize(
        find_duplicate_keys(df, key_cols).select(key_struct, "n_rows")
    )
    n_duplicate_keys, max_rows_per_key = duplicate_keys_df.selectExpr(
        "count(*)", "max(n_rows)"
    ).first()
    candidates_df = df if n_duplicate_keys else df.limit(0)
    if n_duplicate_keys and fits_broadcast(duplicate_keys_df):
        candidates_df = df.select("*", key_struct).join(
            broadcast(duplicate_keys_df), "_key", "left_semi"
        )
    max_rows_per_key = max_rows_per_key or int(not df.isEmpty())
    return (
        _count_duplicate_rows(candidates_df.drop("_key"))
        .withColumn("n_rows", df.selectExpr("count(*)").scalar())
        .withColumn("n_repeated_keys", lit(n_duplicate_keys).cast("bigint"))
        .withColumn("max_rows_per_key", lit(max_rows_per_key).cast("bigint"))
    )


def _count_duplicate_rows(df: DataFrame) -> DataFrame:
    exprs = (
        f"{_equality_key_sql(*column)[1]} AS _{index}"
        for index, column in enumerate(df.dtypes)
    )
    compact_df = df.selectExpr(*exprs)
    return (
        compact_df.groupBy(compact_df.columns)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS n_rows",
            "coalesce(sum(count - 1), 0) AS n_surplus_rows",
            "coalesce(sum(if(count > 1, count, 0)), 0) AS n_member_rows",
        )
    )
