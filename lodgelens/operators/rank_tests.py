"""Rank-based tests and effect sizes, computed from value counts.

Undefined statistics (e.g. for an empty cohort or constant values) are returned as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from lodgelens.functions.columns import nan_to_null
from lodgelens.functions.distributions import chi_square_tail, f_tail, normal_tail
from lodgelens.functions.labels import (
    COHENS_D_THRESHOLDS,
    RANK_BISERIAL_THRESHOLDS,
    classify_effect_size,
    p_display,
)
from lodgelens.operators.joins import join_group_summary
from lodgelens.operators.ordering import with_running_totals
from lodgelens.operators.quantiles import (
    COUNT_COL,
    VALUE_COL,
    centred_rank,
    with_cumulative_counts,
    build_distribution,
    median,
)

# Alternative hypothesis -> (deviation of U from its mean in that direction, number of tails).
_ALTERNATIVES = {
    "greater": ("u_statistic - _pairs / 2", 1),
    "less": ("_pairs / 2 - u_statistic", 1),
    "two-sided": ("abs(u_statistic - _pairs / 2)", 2),
}
# Relative tolerance below which a sum of squares is treated as floating-point error.
_EPSILON = 1e-12


def compare_cohorts(
    df: DataFrame,
    value_col: str,
    in_cohort_a: Column,
    alternative: str = "two-sided",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a Mann-Whitney U test of cohort A (``in_cohort_a`` is true) against cohort B (false).

    Returns one row per group with ``n_a``, ``n_b``, both medians, ``u_statistic`` for cohort A,
    ``p_value``, ``p_display``, ``rank_biserial``, ``r_label``, ``cohens_d`` and ``d_label``.
    ``n_group`` also counts values in neither cohort. The p-value uses the normal approximation
    with tie and continuity corrections. ``alternative`` is "greater", "less" or "two-sided".
    """
    if alternative not in _ALTERNATIVES:
        raise ValueError(f"alternative must be one of {sorted(_ALTERNATIVES)}")
    u_deviation, num_tails = _ALTERNATIVES[alternative]
    sums_df = _cohort_sums(df, value_col, in_cohort_a, by).selectExpr(
        "*", "double(n_a) * n_b AS _pairs", "double(n_a + n_b) AS _size"
    )
    u_variance = "try_divide(_pairs * _rank_squares, _size * (_size - 1))"
    pooled_variance = "try_divide(_squares_a + _squares_b, _size - 2)"
    z_score = expr(f"try_divide({u_deviation} - 0.5, sqrt({u_variance}))")
    stats_df = sums_df.withColumns(
        {
            "_tail": normal_tail(z_score) * num_tails,
            "rank_biserial": expr("try_divide(2 * u_statistic, _pairs) - 1"),
            "cohens_d": expr(f"try_divide(_mean_a - _mean_b, sqrt({pooled_variance}))"),
        }
    )
    p_value = expr("if(_tail > 1, 1D, _tail)")
    return stats_df.select(
        *by,
        "n_group",
        "n_a",
        "n_b",
        "median_a",
        "median_b",
        "u_statistic",
        p_value.alias("p_value"),
        p_display(p_value).alias("p_display"),
        "rank_biserial",
        classify_effect_size("rank_biserial", RANK_BISERIAL_THRESHOLDS).alias(
            "r_label"
        ),
        "cohens_d",
        classify_effect_size("cohens_d", COHENS_D_THRESHOLDS).alias("d_label"),
    )


def _cohort_sums(
    df: DataFrame, value_col: str, in_cohort_a: Column, by: Sequence[str]
) -> DataFrame:
    values_df = df.select(
        *by, nan_to_null(value_col).alias(VALUE_COL), in_cohort_a.alias("_in_a")
    )
    counts_df = (
        values_df.filter(f"{VALUE_COL} IS NOT NULL")
        .groupBy(*by, VALUE_COL)
        .agg(
            expr(f"count(*) AS {COUNT_COL}"),
            expr("count_if(_in_a) AS _a"),
            expr("count_if(NOT _in_a) AS _b"),
        )
        .selectExpr("*", f"_a * {VALUE_COL} AS _a_sum", f"_b * {VALUE_COL} AS _b_sum")
    )
    centred_rank_sql = "_a_so_far + _b_so_far - (_a + _b + _a_total + _b_total) / 2"
    aggregates = [
        expr(f"coalesce(sum({COUNT_COL}), 0) AS n_group"),
        expr("coalesce(sum(_a * (_b_so_far - _b / 2)), 0) AS u_statistic"),
        # The midrank variance includes the tie correction and avoids cubes that could overflow.
        expr(f"sum((_a + _b) * pow({centred_rank_sql}, 2)) AS _rank_squares"),
    ]
    for cohort in ("_a", "_b"):
        mean_sql = f"try_divide({cohort}_sum_total, {cohort}_total)"
        sum_squares_sql = f"sum(if({cohort} = {cohort}_total, 0, {cohort} * pow({VALUE_COL} - {mean_sql}, 2)))"
        aggregates += [
            expr(f"coalesce(sum({cohort}), 0) AS n{cohort}"),
            median(cohort).alias(f"median{cohort}"),
            expr(f"first({mean_sql}) AS _mean{cohort}"),
            expr(f"{sum_squares_sql} AS _squares{cohort}"),
        ]
    cumulative_df = with_running_totals(
        counts_df, [VALUE_COL], ["_a", "_b", "_a_sum", "_b_sum"], by
    )
    return cumulative_df.groupBy(*by).agg(*aggregates)


def compare_groups(
    df: DataFrame, value_col: str, group_col: str, min_size: int = 1
) -> DataFrame:
    """Run a Kruskal-Wallis test and Levene's test for equal variances.

    Only non-null groups with at least ``min_size`` values are tested. Returns one row with the
    group counts ``n_tested`` and ``n_excluded``, the sample size ``n``, the median-centred
    ``levene_stat`` and ``levene_p``, the tie-corrected ``h_statistic``, its ``p_value`` and the
    unclamped ``eta_squared``.
    """
    group_sums_df = _group_sums(
        df.filter(isnotnull(group_col)), value_col, group_col, min_size
    )
    sums_df = group_sums_df.selectExpr(
        "count(_size) AS n_tested",
        "count_if(_size IS NULL) AS n_excluded",
        "coalesce(sum(_size), 0) AS n",
        "sum(pow(_ranks, 2) / _size) AS rank_between",
        "sum(_rank_squares) AS rank_total",
        "greatest(sum(pow(_gaps, 2) / _size) - pow(sum(_gaps), 2) / sum(_size), 0) AS gap_between",
        "sum(_gap_squares - pow(_gaps, 2) / _size) AS gap_within",
        "sum(_gap_squares) AS gap_total",
    ).selectExpr(
        "*", "if(n_tested > 1, n_tested - 1, NULL) AS df1", "n - n_tested AS df2"
    )
    levene_sql = "(gap_between / df1) / (gap_within / df2)"
    stats_df = sums_df.selectExpr(
        "*",
        f"CASE WHEN gap_within > {_EPSILON} * gap_total THEN {levene_sql} END AS levene_stat",
        "CASE WHEN df1 > 0 THEN (n - 1) * try_divide(rank_between, rank_total) END AS h_statistic",
    )
    return stats_df.select(
        "n_tested",
        "n_excluded",
        "n",
        "levene_stat",
        f_tail("levene_stat", "df1", "df2").alias("levene_p"),
        "h_statistic",
        chi_square_tail("h_statistic", "df1").alias("p_value"),
        expr("try_divide(h_statistic - df1, df2)").alias("eta_squared"),
    )


def _group_sums(
    df: DataFrame, value_col: str, group_col: str, min_size: int
) -> DataFrame:
    """Aggregate each group's centred pooled ranks and absolute deviations from its median.

    All sums are null for groups with fewer than ``min_size`` values.
    """
    eligible_count = when(col(f"{COUNT_COL}_total") >= min_size, col(COUNT_COL))
    distribution_df = build_distribution(df, value_col, [group_col]).withColumn(
        "_tested", eligible_count
    )
    medians_df = distribution_df.groupBy(group_col).agg(median().alias("_median"))
    pooled_df = with_cumulative_counts(
        distribution_df.groupBy(VALUE_COL).agg(F.sum("_tested").alias(COUNT_COL))
    )
    ranks_df = pooled_df.select(VALUE_COL, centred_rank().alias("_rank"))
    return (
        join_group_summary(distribution_df, medians_df, [group_col])
        .join(ranks_df, VALUE_COL)
        .groupBy(group_col)
        .agg(
            expr("sum(_tested) AS _size"),
            expr("sum(_tested * _rank) AS _ranks"),
            expr("sum(_tested * pow(_rank, 2)) AS _rank_squares"),
            expr(f"sum(_tested * abs({VALUE_COL} - _median)) AS _gaps"),
            expr(f"sum(_tested * pow({VALUE_COL} - _median, 2)) AS _gap_squares"),
        )
    )
