"""Ordinary least squares (OLS) with classical inference, computed from a single aggregation.

Spark aggregates the rows into cross-product sums. The resulting normal equations have
one equation per term, regardless of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from lodgelens.functions.columns import quoted, sql_double
from lodgelens.functions.distributions import f_tail, t_critical, t_two_sided_tail
from lodgelens.session import collect_small, create_small_dataframe

INTERCEPT = "const"

# Relative tolerance below which a variance is treated as floating-point error.
_EPSILON = 1e-12
# Leverage within this tolerance of 1 means the row is fitted exactly by a dedicated term.
_COLLINEARITY_TOLERANCE = 1e-9


def get_category_levels(
    df: DataFrame, category_col: str, max_levels: int = 1000
) -> list:
    """Return the non-null levels in ascending order. The first is the dummy coding baseline."""
    levels_df = df.select(category_col).dropna().distinct()
    return sorted(level for (level,) in collect_small(levels_df, max_levels))


def encode_dummy(category_col: str, level: object) -> Column:
    """Return an indicator that is 1 for ``level`` and 0 otherwise, including for nulls."""
    return col(category_col).eqNullSafe(level).cast("double")


@dataclass(frozen=True)
class Term:
    """A predictor: a numeric column or the dummy variable for one ``level`` of a category."""

    name: str
    source: str
    level: object = None

    def column(self) -> Column:
        if self.level is None:
            return col(self.source).cast("double")
        return encode_dummy(self.source, self.level)


def fit_least_squares(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    categories: Mapping[str, str] | None = None,
    max_levels: int = 1000,
) -> LinearFit:
    """Regress ``target`` on an intercept, numeric predictors and dummies, using complete cases.

    ``categories`` maps each categorical column to the prefix of its dummy terms, one per level
    except the first. Moments are grouped by level, so the levels are discovered in the same pass.
    Raises an error if there are more than ``max_levels`` level combinations.
    """
    categories = categories or {}
    numeric_cols = [target, *predictors]
    complete_df = df.dropna(subset=[*numeric_cols, *categories])
    # Shift by an arbitrary row so sums stay numerically stable and constants become exactly zero.
    offsets = np.array(
        complete_df.select(*map(quoted, numeric_cols)).first()
        or [0] * len(numeric_cols),
        float,
    )
    factors = [
        "1D",
        *(
            f"({quoted(name)} - {sql_double(offset)})"
            for name, offset in zip(numeric_cols, offsets)
        ),
    ]
    sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )
    moments_df = complete_df.groupBy(*categories).agg(
        expr(f"array({sums_sql})").alias("_sums")
    )
    group_moments = sorted(collect_small(moments_df.filter("_sums[0] > 0"), max_levels))
    dummies = [
        Term(f"{prefix}_{level}", category_col, level)
        for category_col, prefix in categories.items()
        for level in sorted({group[category_col] for group in group_moments})[1:]
    ]
    products = _cross_products(group_moments, len(factors), dummies)
    n, totals = int(products[0, 0]), products[0, 1:]
    means = np.pad(offsets, (0, len(dummies))) + totals / max(n, 1)
    scatter = products[1:, 1:] - np.outer(totals, totals) / max(n, 1)
    terms = [*(Term(name, name) for name in predictors), *dummies]
    return LinearFit(complete_df, target, terms, n, means, scatter)


def _cross_products(
    group_moments: Sequence[Row], num_factors: int, dummies: Sequence[Term]
) -> np.ndarray:
    """Combine per-group sums into the cross-product matrix of the factors and dummies."""
    products = np.zeros((num_factors + len(dummies), num_factors + len(dummies)))
    for group in group_moments:
        group_products = np.zeros((num_factors, num_factors))
        group_products[np.triu_indices(num_factors)] = group["_sums"]
        # Within a group, each dummy is either 0 or equal to the first factor (the constant 1).
        expansion = np.eye(len(products), num_factors)
        expansion[num_factors:, 0] = [
            group[term.source] == term.level for term in dummies
        ]
        products += (
            expansion @ (group_products + np.triu(group_products, 1).T) @ expansion.T
        )
    return products


class LinearFit:
    """A fitted OLS model. Undefined statistics are null in its result tables.

    Terms that are constant or collinear with earlier terms cannot be estimated. They are excluded
    from the fit and the degrees of freedom, and their statistics are null.
    """

    def __init__(
        self,
        rows: DataFrame,
        target: str,
        terms: Sequence[Term],
        n: int,
        means: np.ndarray,
        scatter: np.ndarray,
    ) -> None:
        """``means`` and ``scatter`` (centred cross-products) list the target, then the terms."""
        self.rows = rows
        self.target = target
        self.terms = list(terms)
        self.n = n
        estimable_indices = _find_independent_terms(scatter, n)
        self._estimable = [self.terms[index - 1] for index in estimable_indices]
        self._means = means[estimable_indices]
        self._scatter = scatter[np.ix_(estimable_indices, estimable_indices)]
        scale = np.sqrt(np.outer(self._scatter.diagonal(), self._scatter.diagonal()))
        self._inverse = np.linalg.inv(self._scatter / scale) / scale
        self._slopes = self._inverse @ scatter[estimable_indices, 0]
        self.target_mean = float(means[0]) if n else math.nan
        self.df_model = len(estimable_indices)
        self.df_residual = max(n - len(estimable_indices) - 1, 0)
        self._total_squares = float(scatter[0, 0])
        rss = self._total_squares - float(self._slopes @ scatter[estimable_indices, 0])
        self._residual_squares = rss if rss > _EPSILON * self._total_squares else 0.0

    @cached_property
    def _error_variance(self) -> float:
        return _safe_divide(self._residual_squares, self.df_residual)

    def coefficients(self, confidence: float = 0.95) -> DataFrame:
        """Return the coefficient table, with one row per ``term``.

        Includes ``estimate``, ``std_error``, ``t_value``, ``p_value``, the confidence interval and
        ``vif``. The variance inflation factor comes from regressing the term on all other terms
        and the intercept.
        """
        origin_leverage = (
            _safe_divide(1, self.n) + self._means @ self._inverse @ self._means
        )
        stats_by_term = {
            INTERCEPT: _filter_finite(
                estimate=self.target_mean - self._slopes @ self._means,
                std_error=math.sqrt(self._error_variance * origin_leverage),
            )
        }
        for index, term in enumerate(self._estimable):
            stats_by_term[term.name] = _filter_finite(
                estimate=self._slopes[index],
                std_error=math.sqrt(self._error_variance * self._inverse[index, index]),
                vif=self._inverse[index, index] * self._scatter[index, index],
            )
        term_names = [INTERCEPT, *(term.name for term in self.terms)]
        coefficients_df = create_small_dataframe(
            self.rows.sparkSession,
            ({"term": name, **stats_by_term.get(name, {})} for name in term_names),
            "term string, estimate double, std_error double, vif double",
        )
        dof = lit(self.df_residual)
        t_value = try_divide("estimate", "std_error")
        return coefficients_df.withColumn(
            "margin", t_critical(confidence, dof) * col("std_error")
        ).select(
            "term",
            "estimate",
            "std_error",
            t_value.alias("t_value"),
            t_two_sided_tail(t_value, dof).alias("p_value"),
            expr("estimate - margin").alias("ci_lower"),
            expr("estimate + margin").alias("ci_upper"),
            "vif",
        )

    def summary(self) -> DataFrame:
        """Return a one-row model summary.

        Includes sample size, degrees of freedom, R-squared, the overall F-test, log-likelihood,
        AIC and BIC.
        """
        n, num_params = self.n, self.df_model + 1
        rss = self._residual_squares
        tss = self._total_squares
        log_likelihood = -n / 2 * (_safe_log(2 * math.pi * _safe_divide(rss, n)) + 1)
        row = {
            "n_obs": n,
            "df_model": self.df_model,
            "df_residual": self.df_residual,
        } | _filter_finite(
            r_squared=1 - _safe_divide(rss, tss),
            adj_r_squared=1 - _safe_divide(self._error_variance * (n - 1), tss),
            f_statistic=_safe_divide(
                _safe_divide(tss - rss, self.df_model), self._error_variance
            ),
            log_likelihood=log_likelihood,
            aic=2 * num_params - 2 * log_likelihood,
            bic=num_params * _safe_log(n) - 2 * log_likelihood,
        )
        return create_small_dataframe(
            self.rows.sparkSession,
            [row],
            "n_obs bigint, df_model bigint, df_residual bigint, r_squared double,"
            " adj_r_squared double, f_statistic double, f_p_value double,"
            " log_likelihood double, aic double, bic double",
        ).withColumn("f_p_value", f_tail("f_statistic", "df_model", "df_residual"))

    def contributions(self) -> dict[str, Column]:
        """Return each term's contribution to the prediction, relative to the target mean."""
        contribution_by_term = {
            term.name: (term.column() - float(mean)) * float(slope)
            for term, mean, slope in zip(self._estimable, self._means, self._slopes)
        }
        return {
            term.name: contribution_by_term.get(term.name, lit(0.0))
            for term in self.terms
        }

    def prediction(self) -> Column:
        return sum(self.contributions().values(), lit(self.target_mean))

    def residual(self) -> Column:
        """Return actual minus fitted, or exactly zero for a perfect fit to avoid rounding error."""
        return (
            col(self.target) - self.prediction() if self._residual_squares else lit(0.0)
        )

    def influence(self) -> DataFrame:
        """Return the training rows with ``fitted``, ``residual``, ``leverage`` and influence measures.

        ``studentized_residual`` and ``cooks_distance`` are null when a row has a leverage of 1 or
        the fit is perfect. The residual is zero in both cases.
        """
        leverage_df = self._with_leverage()
        leverage = col("_leverage")
        is_defined = (1 - leverage > _COLLINEARITY_TOLERANCE) & lit(
            self._residual_squares > 0
        )
        residual = when(is_defined, self.residual())
        studentized = try_divide(residual, sqrt(self._error_variance * (1 - leverage)))
        measures = {
            "fitted": col(self.target) - coalesce(residual, lit(0.0)),
            "residual": coalesce(residual, lit(0.0)),
            "leverage": leverage,
            "studentized_residual": studentized,
            "cooks_distance": try_divide(
                F.pow(studentized, 2) * leverage, (self.df_model + 1) * (1 - leverage)
            ),
        }
        return leverage_df.withColumns(measures).drop("_leverage")

    def _with_leverage(self) -> DataFrame:
        """Add ``_leverage``: 1/n plus the squared norm of each row's centred, whitened terms."""
        centred = array(
            *(t.column() - float(m) for t, m in zip(self._estimable, self._means))
        )
        scale = np.sqrt(self._scatter.diagonal())
        cholesky_factor = np.linalg.cholesky(self._scatter / np.outer(scale, scale))
        whitened_terms = (
            " + ".join(
                f"{sql_double(weights[j])} * _centred[{j}]" for j in range(i + 1)
            )
            for i, weights in enumerate(np.linalg.inv(cholesky_factor) / scale)
        )
        summands = [
            sql_double(1 / max(self.n, 1)),
            *(f"pow({x}, 2)" for x in whitened_terms),
        ]
        leverage = expr(f"least({' + '.join(summands)}, 1)").alias("_leverage")
        return (
            self.rows.withColumn("_centred", centred)
            .select("*", leverage)
            .drop("_centred")
        )

    def condition_number(self) -> float | None:
        """Return the condition number of the unscaled design matrix, including the intercept."""
        if self.n == 0 or len(self._estimable) < len(self.terms):
            return None
        # This triangular factor has the design matrix's singular values; X'X would square them.
        r_factor = np.zeros((self.df_model + 1, self.df_model + 1))
        r_factor[0] = math.sqrt(self.n) * np.append(1, self._means)
        r_factor[1:, 1:] = np.linalg.cholesky(self._scatter).T
        return float(np.linalg.cond(r_factor))


def _find_independent_terms(scatter: np.ndarray, n: int) -> list[int]:
    """Return the indices of terms that are neither constant nor collinear with earlier terms."""
    residual_scatter, indices = scatter.copy(), []
    for index in range(1, len(scatter)):
        if (
            residual_scatter[index, index] > _EPSILON * scatter[index, index]
            and len(indices) < n - 1
        ):
            indices.append(index)
            residual_scatter -= (
                np.outer(residual_scatter[index], residual_scatter[index])
                / residual_scatter[index, index]
            )
    return indices


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator > 0 else math.nan


def _safe_log(value: float) -> float:
    return math.log(value) if value > 0 else math.nan


def _filter_finite(**values: float) -> dict[str, float]:
    return {
        name: float(value) for name, value in values.items() if math.isfinite(value)
    }
