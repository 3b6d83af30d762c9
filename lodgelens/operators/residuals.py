"""Normality and autocorrelation diagnostics for regression residuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, max_by, min_by

from lodgelens.functions.distributions import chi_square_tail
from lodgelens.operators.ordering import PARTITION_ID_COL, with_range_partition_id

# Z-scores for skewness and kurtosis, from D'Agostino, Belanger and D'Agostino, "A suggestion
# for using powerful and informative tests of normality", The American Statistician 44 (1990).
# Each expression may reference earlier aliases. The test requires at least eight observations.
_OMNIBUS_STEPS = (
    "if(n_obs >= 8, double(n_obs), NULL) AS n",
    "skew * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS standard_skew",
    """3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
       / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS kurtosis_of_skew""",
    "sqrt(2 * (kurtosis_of_skew - 1)) - 1 AS w_squared",
    """try_divide(asinh(standard_skew * sqrt((w_squared - 1) / 2)), sqrt(ln(w_squared) / 2))
       AS z_skew""",
    """(kurtosis - 3 * (n - 1) / (n + 1))
       / sqrt(24 * n * (n - 2) * (n - 3) / (pow(n + 1, 2) * (n + 3) * (n + 5)))
       AS standard_kurtosis""",
    """6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
       * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS skew_of_kurtosis""",
    """6 + 8 / skew_of_kurtosis * (2 / skew_of_kurtosis + sqrt(1 + 4 / pow(skew_of_kurtosis, 2)))
       AS a""",
    """(1 - 2 / (9 * a) - cbrt(try_divide(1 - 2 / a, 1 + standard_kurtosis * sqrt(2 / (a - 4)))))
       / sqrt(2 / (9 * a)) AS z_kurtosis""",
    "pow(z_skew, 2) + pow(z_kurtosis, 2) AS omnibus",
)


def residual_diagnostics(df: DataFrame, residual: Column, order_by: str) -> DataFrame:
    """Return one row of diagnostics for the zero-mean residuals of a model with an intercept.

    Includes ``n_obs``, population ``skew`` and ``kurtosis`` (3 for a normal distribution), the
    ``jarque_bera`` and ``omnibus`` statistics with their p-values, and ``durbin_watson`` over rows
    sorted by ``order_by``, which must be unique.
    """
    # The collected list has one entry per shuffle partition.
    sums_df = _partition_sums(df, residual, order_by).selectExpr(
        "coalesce(sum(size), 0) AS n_obs",
        *(f"sum(power_{power}) / sum(size) AS m{power}" for power in (2, 3, 4)),
        "coalesce(sum(steps), 0) AS steps_within",
        f"array_sort(collect_list(struct({PARTITION_ID_COL}, first, last))) AS ends",
    )
    boundary_diffs = (
        "transform(ends, (own, i) -> coalesce(own.first - get(ends, i - 1).last, 0))"
    )
    sum_squared_diffs = f"aggregate({boundary_diffs}, steps_within, (total, step) -> total + step * step)"
    moments_df = sums_df.selectExpr(
        "n_obs",
        "try_divide(m3, pow(m2, 1.5)) AS skew",
        "try_divide(m4, m2 * m2) AS kurtosis",
        f"try_divide({sum_squared_diffs}, n_obs * m2) AS durbin_watson",
    )
    stats_df = moments_df.selectExpr(
        "*",
        "n_obs / 6 * (pow(skew, 2) + pow(kurtosis - 3, 2) / 4) AS jarque_bera",
        *_OMNIBUS_STEPS,
    )
    return stats_df.select(
        "n_obs",
        "skew",
        "kurtosis",
        "jarque_bera",
        chi_square_tail("jarque_bera", lit(2)).alias("jarque_bera_p"),
        "omnibus",
        chi_square_tail("omnibus", lit(2)).alias("omnibus_p"),
        "durbin_watson",
    )


def _partition_sums(df: DataFrame, residual: Column, order_by: str) -> DataFrame:
    """Aggregate power sums, squared lag differences and boundary residuals per range partition."""
    residuals_df = with_range_partition_id(
        df.select(col(order_by).alias("key"), residual.alias("e")), ["key"]
    )
    lag_diff = col("e") - lag("e").over(
        Window.partitionBy(PARTITION_ID_COL).orderBy("key")
    )
    return (
        residuals_df.withColumn("step", F.pow(lag_diff, 2))
        .groupBy(PARTITION_ID_COL)
        .agg(
            count("*").alias("size"),
            *(F.sum(F.pow("e", power)).alias(f"power_{power}") for power in (2, 3, 4)),
            F.sum("step").alias("steps"),
            min_by("e", "key").alias("first"),
            max_by("e", "key").alias("last"),
        )
    )
