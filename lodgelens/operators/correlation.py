"""Spearman's rank correlation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    expr,
    first,
    get,
    lit,
    posexplode,
)

from lodgelens.functions.columns import nan_to_null
from lodgelens.operators.joins import fits_broadcast, lookup_join
from lodgelens.operators.quantiles import VALUE_COL, centred_rank, build_distribution
from lodgelens.session import materialize


def spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(variable_a, variable_b, n, rho)`` for every ordered pair of columns.

    Only the ``n`` rows with no missing values in ``columns`` are used. Ties get their average rank,
    and ``rho`` is null for a constant variable.
    """
    k = len(columns)
    complete_cases = df.select(
        *(nan_to_null(columns[i]).alias(f"x{i}") for i in range(k))
    ).dropna()
    products = (
        f"sum(r{min(pair)} * r{max(pair)})" for pair in product(range(k), repeat=2)
    )
    sums = _with_centred_ranks(complete_cases).selectExpr(
        "count(*) AS n", f"array({', '.join(products)}) AS sums"
    )
    cells = sums.selectExpr("*", "posexplode(sums) AS (cell, own)").selectExpr(
        "*", f"int(cell div {k}) AS a", f"cell % {k} AS b"
    )
    names = lit(list(columns))
    return cells.select(
        get(names, "a").alias("variable_a"),
        get(names, "b").alias("variable_b"),
        "n",
        expr(f"try_divide(own, sqrt(sums[a * {k} + a] * sums[b * {k} + b])) AS rho"),
    )


def _with_centred_ranks(df: DataFrame) -> DataFrame:
    """Add ``r<i>``, the midrank minus the mean rank, for each column ``x<i>``."""
    unpivoted = df.select(posexplode(array(df.columns)).alias("variable", "x"))
    distribution = build_distribution(unpivoted, "x", ["variable"])
    ranks = materialize(
        distribution.select("variable", VALUE_COL, centred_rank().alias("rank"))
    )
    can_broadcast = fits_broadcast(ranks)
    ranked = df
    for index, name in enumerate(df.columns):
        rank_lookup = (
            ranks.filter(col("variable") == index)
            .drop("variable")
            .toDF(name, f"r{index}")
        )
        ranked = (
            ranked.join(broadcast(rank_lookup), name)
            if can_broadcast
            else lookup_join(ranked, rank_lookup, name)
        )
    return ranked


def to_correlation_matrix(correlations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot ``spearman`` output into a matrix ordered by ``columns``, labelled by ``variable``."""
    grouped = correlations.groupBy(col("variable_a").alias("variable"))
    matrix = grouped.pivot("variable_b", list(columns)).agg(first("rho"))
    return matrix.orderBy(array_position(lit(list(columns)), col("variable")))
