"""Exact quantiles and ranks, computed from a distribution: distinct values with cumulative counts.

Spark's built-in ``median`` and ``percentile`` hold all values of a group in one task's memory.
Here, equal values are aggregated before the shuffle and the counts are range-partitioned, so
neither a large group nor a very frequent value causes task skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    grouping,
    least,
    lit,
    percentile_approx,
    when,
)

from lodgelens.functions.columns import nan_to_null, sql_double
from lodgelens.operators.joins import join_group_summary, lookup_join
from lodgelens.operators.ordering import with_running_totals
from lodgelens.session import materialize

VALUE_COL = "_value"
COUNT_COL = "_n"


def count_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct non-missing values (``VALUE_COL``) and counts (``COUNT_COL``)."""
    values_df = df.select(*by, nan_to_null(column).alias(VALUE_COL)).filter(
        f"{VALUE_COL} IS NOT NULL"
    )
    return values_df.groupBy(*by, VALUE_COL).agg(F.count("*").alias(COUNT_COL))


def with_cumulative_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cumulative counts to produce the distribution used by ``quantile`` and ``midrank``."""
    return with_running_totals(counts_df, [VALUE_COL], [COUNT_COL], by)


def build_distribution(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    return with_cumulative_counts(count_values(df, column, by), by)


def quantile(fraction: float, count: str = COUNT_COL) -> Column:
    """Aggregate a distribution to the interpolated value at position ``fraction * (n - 1)``."""
    position = f"({sql_double(fraction)} * ({count}_total - 1))"
    lower = f"min(CASE WHEN {count} > 0 AND {count}_so_far > floor({position}) THEN {VALUE_COL} END)"
    upper = f"min(CASE WHEN {count} > 0 AND {count}_so_far > ceil({position}) THEN {VALUE_COL} END)"
    weight = f"max({position} - floor({position}))"
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def median(count: str = COUNT_COL) -> Column:
    return quantile(0.5, count)


def mean() -> Column:
    """Aggregate value counts or a distribution to the count-weighted mean."""
    return expr(f"try_divide(sum({VALUE_COL} * {COUNT_COL}), sum({COUNT_COL}))")


def midrank() -> Column:
    """Return the average 1-based rank of the tied values in each distribution row."""
    return expr(f"{COUNT_COL}_so_far - ({COUNT_COL} - 1) / 2")


def centred_rank() -> Column:
    """Return each distribution row's midrank minus the mean rank of its group."""
    return midrank() - expr(f"({COUNT_COL}_total + 1) / 2")


def with_midranks(df: DataFrame, column: str) -> DataFrame:
    """Add ``n_tied`` and the global ``midrank``, dropping rows where ``column`` is missing."""
    ranks_df = build_distribution(df, column).select(
        VALUE_COL, col(COUNT_COL).alias("n_tied"), midrank().alias("midrank")
    )
    keyed_df = df.withColumn(VALUE_COL, nan_to_null(column))
    return lookup_join(keyed_df, materialize(ranks_df), VALUE_COL, "inner").drop(
        VALUE_COL
    )


def summarize(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``median`` and ``mean`` of ``column`` for each group."""
    return _summarize_value_counts(count_values(df, column, by), by)


def summarize_with_overall(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Like ``summarize`` by ``group_col``, adding ``overall_median`` from the same scan."""
    counts_df = (
        count_values(df, column, [group_col])
        .groupingSets([[group_col, VALUE_COL], [VALUE_COL]], group_col, VALUE_COL)
        .agg(
            F.sum(COUNT_COL).alias(COUNT_COL),
            (grouping(group_col) == 1).alias("_overall"),
        )
    )
    summaries_df = _summarize_value_counts(counts_df, ["_overall", group_col])
    overall_df = summaries_df.filter("_overall").select(
        col("median").alias("overall_median")
    )
    return join_group_summary(
        summaries_df.filter("NOT _overall").drop("_overall"), overall_df
    )


def _summarize_value_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    n = coalesce(F.sum(COUNT_COL), lit(0))
    groups = with_cumulative_counts(counts_df, by).groupBy(*by)
    return groups.agg(n.alias("n"), median().alias("median"), mean().alias("mean"))


def box_plot_summary(
    df: DataFrame, column: str, by: Sequence[str] = (), iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics: ``n``, quartiles, whiskers and ``n_outliers``.

    Whiskers end at the furthest values within ``iqr_multiplier`` times the IQR from the box, and
    never inside it. Values beyond those fences are outliers.
    """
    distribution_df = build_distribution(df, column, by)
    quartiles_df = _quartiles_and_fences(distribution_df, by, iqr_multiplier)
    is_inlier = col(VALUE_COL).between(col("lower_fence"), col("upper_fence"))
    return (
        join_group_summary(distribution_df, quartiles_df, by)
        .groupBy(*by)
        .agg(
            F.sum(COUNT_COL).alias("n"),
            *(first(name).alias(name) for name in ("q1", "median", "q3")),
            least(F.min(when(is_inlier, col(VALUE_COL))), first("q1")).alias(
                "lower_whisker"
            ),
            greatest(F.max(when(is_inlier, col(VALUE_COL))), first("q3")).alias(
                "upper_whisker"
            ),
            F.sum(when(is_inlier, 0).otherwise(col(COUNT_COL))).alias("n_outliers"),
        )
    )


def find_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    iqr_multiplier: float = 1.5,
    plotted: DataFrame | None = None,
) -> DataFrame:
    """Return rows outside their group's IQR fences, computed from ``plotted`` (default ``df``)."""
    distribution_df = build_distribution(df if plotted is None else plotted, column, by)
    quartiles_df = _quartiles_and_fences(distribution_df, by, iqr_multiplier)
    is_inlier = nan_to_null(column).between(col("lower_fence"), col("upper_fence"))
    return join_group_summary(
        df, quartiles_df.select(*by, "lower_fence", "upper_fence"), by
    ).filter(~is_inlier)


def _quartiles_and_fences(
    distribution_df: DataFrame, by: Sequence[str], iqr_multiplier: float
) -> DataFrame:
    quartiles_df = distribution_df.groupBy(*by).agg(
        quantile(0.25).alias("q1"), median().alias("median"), quantile(0.75).alias("q3")
    )
    q1, q3 = col("q1"), col("q3")
    fence_offset = (q3 - q1) * iqr_multiplier
    return quartiles_df.withColumns(
        {"lower_fence": q1 - fence_offset, "upper_fence": q3 + fence_offset}
    )


def approximate_quartiles(
    df: DataFrame, column: str, by: Sequence[str] = (), rank_error: float = 0.001
) -> DataFrame:
    """Compute exact ``n``, ``min`` and ``max`` plus approximate quartiles in one aggregation."""
    value = nan_to_null(column)
    summary_df = df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.min(value).alias("min"),
        percentile_approx(value, [0.25, 0.5, 0.75], int(1 / rank_error)).alias(
            "_quartiles"
        ),
        F.max(value).alias("max"),
    )
    names = ("q1", "median", "q3")
    quartile_cols = (
        col("_quartiles")[index].alias(name) for index, name in enumerate(names)
    )
    return summary_df.select(*by, "n", "min", *quartile_cols, "max")
