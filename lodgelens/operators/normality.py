"""The Shapiro-Wilk test on a bounded random sample of each group.

Follows P. Royston, "Approximating the Shapiro-Wilk W-test for non-normality", Statistics and
Computing 2 (1992). The approximation is valid for sample sizes from 3 to 5,000.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, when, xxhash64

from lodgelens.functions.columns import nan_to_null
from lodgelens.functions.distributions import normal_quantile, normal_tail
from lodgelens.operators.joins import lookup_join
from lodgelens.session import materialize

# Royston's polynomials, lowest power first. In 1/sqrt(n): corrections of the two outermost weights.
_OUTERMOST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# In n, for 4 to 11 values: bound, mean and log standard deviation of the transformed statistic.
_SMALL_N_BOUND_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_SD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
# In ln(n), for 12 values or more: mean and log standard deviation of ln(1 - W).
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_SD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def sample_per_group(
    df: DataFrame, group_col: str, row_id: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per non-null group, adding the group size as ``n_total``.

    Selects the rows with the lowest seeded hashes, so the sample is uniform and independent of
    row order. Hashes far above the expected cutoff are filtered out before the shuffle, leaving
    slightly more than ``sample_size`` rows per group. The safety margin is ten standard deviations.
    """
    group_sizes_df = materialize(df.groupBy(group_col).agg(count("*").alias("n_total")))
    uniform_hash = xxhash64(lit(seed), group_col, row_id) / 2.0**64 + 0.5
    oversample_size = sample_size + 10 * math.sqrt(sample_size) + 50
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(uniform_hash, row_id)
    )
    return (
        lookup_join(df, group_sizes_df, group_col, "inner")
        .filter(uniform_hash * col("n_total") <= oversample_size)
        .withColumn("_drawn", row_number)
        .filter(col("_drawn") <= sample_size)
        .drop("_drawn")
    )


def shapiro_wilk(
    df: DataFrame,
    value_col: str,
    group_col: str,
    row_id: str,
    max_n: int = 5000,
    seed: int = 42,
    alpha: float = 0.05,
) -> DataFrame:
    """Test each group for normality on at most ``max_n`` of its values.

    Returns ``n_total``, ``n_tested``, ``capped``, ``shapiro_w``, ``p_value`` and ``looks_normal``.
    The last three are null if the sample is constant or has fewer than three values.
    """
    values_df = df.select(group_col, row_id, nan_to_null(value_col).alias("x")).filter(
        "x IS NOT NULL"
    )
    ranked_df = sample_per_group(values_df, group_col, row_id, max_n, seed).withColumns(
        {
            "n": least("n_total", lit(max_n)),
            "i": F.row_number().over(Window.partitionBy(group_col).orderBy("x")),
        }
    )
    scored_df = ranked_df.withColumns(
        {
            "score": normal_quantile(expr("(i - 0.375D) / (n + 0.25D)")),
            # 1 or 2 for the outermost pairs, whose weights are corrected; otherwise null.
            "pair": expr(
                "if(least(i, n + 1 - i) <= if(n > 5, 2, 1), least(i, n + 1 - i), NULL)"
            ),
        }
    )
    sums_df = scored_df.groupBy(group_col, "n_total", "n").agg(
        expr("sqrt(sum(score * score)) AS norm"),
        expr("max(score) AS score_1"),
        expr("max(score) FILTER (WHERE pair = 2) AS score_2"),
        expr("sum(sign(score) * x) FILTER (WHERE pair = 1) AS range_1"),
        expr("sum(sign(score) * x) FILTER (WHERE pair = 2) AS range_2"),
        expr("sum(score * score) FILTER (WHERE pair IS NULL) AS inner_squares"),
        expr("sum(score * x) FILTER (WHERE pair IS NULL) AS inner_products"),
        expr("if(min(x) < max(x), var_pop(x) * count(*), NULL) AS squares"),
    )
    results_df = _with_shapiro_w(sums_df).withColumn(
        "p_value", shapiro_p_value("shapiro_w", "n")
    )
    return results_df.select(
        group_col,
        "n_total",
        col("n").alias("n_tested"),
        expr("n_total > n").alias("capped"),
        "shapiro_w",
        "p_value",
        (col("p_value") > alpha).alias("looks_normal"),
    )


def _with_shapiro_w(sums_df: DataFrame) -> DataFrame:
    weights_df = sums_df.selectExpr(
        "*",
        f"try_divide(score_1, norm) + {_polynomial_sql(_OUTERMOST_WEIGHT_COEFFS, '1 / sqrt(n)')} AS a_1",
        f"try_divide(score_2, norm) + {_polynomial_sql(_SECOND_WEIGHT_COEFFS, '1 / sqrt(n)')} AS a_2",
    ).fillna(0.0, ["a_2", "range_2"])
    inner_scale = "sqrt((1 - 2 * a_1 * a_1 - 2 * a_2 * a_2) / inner_squares)"
    weighted_sum = f"""
        CASE WHEN n = 3 THEN range_1 / sqrt(2)
             ELSE a_1 * range_1 + a_2 * range_2 + {inner_scale} * inner_products END"""
    statistic = (
        f"if(n >= 3 AND squares > 0, least(pow({weighted_sum}, 2) / squares, 1), NULL)"
    )
    return weights_df.withColumn("shapiro_w", expr(statistic))


def shapiro_p_value(w: str, n: str) -> Column:
    """Compute the p-value from the W statistic in column ``w`` and sample size in column ``n``."""
    log_one_minus_w = f"ln(if({w} >= 1, 1e-300, 1 - {w}))"
    small_n_z = f"""
        (-ln({_polynomial_sql(_SMALL_N_BOUND_COEFFS, n)} - {log_one_minus_w}) - {_polynomial_sql(_SMALL_N_MEAN_COEFFS, n)})
        / exp({_polynomial_sql(_SMALL_N_LOG_SD_COEFFS, n)})"""
    log_n = f"ln({n})"
    large_n_z = f"""
        ({log_one_minus_w} - {_polynomial_sql(_LARGE_N_MEAN_COEFFS, log_n)})
        / exp({_polynomial_sql(_LARGE_N_LOG_SD_COEFFS, log_n)})"""
    z = expr(f"CASE WHEN {n} >= 12 THEN {large_n_z} WHEN {n} >= 4 THEN {small_n_z} END")
    exact_p_value = expr(f"if({w} <= 0.75, 0, 6 / pi() * (asin(sqrt({w})) - pi() / 3))")
    return when(col(n) == 3, exact_p_value).otherwise(normal_tail(z))


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    terms = (
        f"{coeff!r}D * pow({x}, {power})" for power, coeff in enumerate(coefficients)
    )
    return f"({' + '.join(terms)})"
