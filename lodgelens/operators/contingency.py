"""Cross-tabulation of two categorical columns and the chi-square test of independence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from lodgelens.functions.columns import percent, quoted
from lodgelens.functions.distributions import chi_square_tail
from lodgelens.session import collect_small, materialize


def contingency_table(
    df: DataFrame, row: str, column: str, weight: str | None = None
) -> DataFrame:
    """Return one row per combination of observed levels, including those with a zero count.

    Outputs ``observed``, the ``expected`` count under independence, and ``row_pct``. Rows with a
    null level are dropped, and ``weight`` names the count column for pre-aggregated input.
    As in a pivot, ``row`` may have any cardinality but ``column`` must have low cardinality.
    """
    count = F.sum(weight) if weight else F.count("*")
    pair_counts = (
        df.dropna(subset=[row, column]).groupBy(row, column).agg(count.alias("_n"))
    )
    cells = materialize(pair_counts.filter("_n > 0"))
    column_totals = collect_small(cells.groupBy(column).agg(F.sum("_n")))
    levels = array(*(struct(lit(level), lit(n)) for level, n in column_totals)).cast(
        f"array<struct<{quoted(column)}: {dict(df.dtypes)[column]}, _column_total: double>>"
    )
    row_counts = cells.groupBy(row).agg(
        F.sum("_n").alias("_row_total"),
        map_from_entries(collect_list(struct(column, "_n"))).alias("_counts"),
    )
    observed = coalesce(try_element_at("_counts", column), lit(0))
    return row_counts.select("*", inline(levels)).select(
        row,
        column,
        observed.alias("observed"),
        (expr("_row_total * _column_total") / sum(n for _, n in column_totals)).alias(
            "expected"
        ),
        percent(observed, "_row_total").alias("row_pct"),
    )


def chi_square_test(table: DataFrame, row: str) -> DataFrame:
    """Run the chi-square test of independence on the output of ``contingency_table``.

    Returns one row with ``n``, ``dof``, ``chi2``, ``p_value`` and ``cramers_v``. Yates' correction
    is applied to 2x2 tables. If either variable has only one level, the test is undefined and the
    last three columns are null.
    """
    sums = table.selectExpr(
        "coalesce(sum(observed), 0) AS n",
        "count(*) AS cells",
        f"count(DISTINCT {quoted(row)}) AS height",
        "sum(pow(observed - expected, 2) / expected) AS plain",
        "sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected) AS corrected",
    )
    statistics = (
        sums.selectExpr("*", "cells div nullif(height, 0) AS width")
        .selectExpr("*", "(height - 1) * (width - 1) AS dof")
        .selectExpr(
            "*", "CASE WHEN dof = 1 THEN corrected WHEN dof > 1 THEN plain END AS chi2"
        )
    )
    return statistics.select(
        "n",
        "dof",
        "chi2",
        chi_square_tail("chi2", "dof").alias("p_value"),
        expr("sqrt(try_divide(chi2, n * (least(height, width) - 1)))").alias(
            "cramers_v"
        ),
    )
