"""Tail probabilities and quantiles of the normal, chi-square, F and t distributions.

Spark SQL has no built-in special functions, but it bundles Apache Commons Math, whose static
methods can be called via ``reflect``. Upper tails are computed directly rather than as 1 - CDF,
so they retain precision down to 1e-300. Null arguments return null.

``reflect`` cannot be used inside an aggregate function: aggregate first, then apply these.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, log1p, reflect, sequence, tan, when

from lodgelens.functions.columns import ColumnOrName, as_column

_MIN_TAIL_PROBABILITY = 1e-300
# Above this many residual degrees of freedom the beta form of the F tail loses precision, so use
# the Bartlett-corrected chi-square approximation. At the threshold they agree to about 7 digits.
_LIMITING_DF = 1e8
_BISECTION_STEPS = 52


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    doubles = [arg.cast("double") for arg in args]
    call = reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *doubles
    )
    return when(reduce(and_, (arg.isNotNull() for arg in doubles)), call.cast("double"))


def _tail(probability: Column) -> Column:
    return when(probability < _MIN_TAIL_PROBABILITY, 0.0).otherwise(probability)


def _positive_or_null(df: ColumnOrName) -> Column:
    return when(as_column(df) > 0, as_column(df))


def normal_tail(z: ColumnOrName) -> Column:
    """Return P(Z > z) for the standard normal distribution."""
    return _tail(_call_special_function("Erf", "erfc", as_column(z) / math.sqrt(2)) / 2)


def normal_quantile(probability: ColumnOrName) -> Column:
    """Return z such that P(Z <= z) equals ``probability`` (the inverse normal CDF)."""
    return _call_special_function(
        "Erf", "erfInv", as_column(probability) * 2 - 1
    ) * math.sqrt(2)


def chi_square_tail(statistic: ColumnOrName, df: ColumnOrName) -> Column:
    """Return P(X > statistic) for the chi-square distribution with ``df`` degrees of freedom."""
    shape = _positive_or_null(df) / 2
    lower_limit = as_column(statistic) / 2
    return _tail(
        _call_special_function("Gamma", "regularizedGammaQ", shape, lower_limit)
    )


def f_tail(
    statistic: ColumnOrName, df_between: ColumnOrName, df_within: ColumnOrName
) -> Column:
    """Return P(X > statistic) for the F distribution."""
    dfn = _positive_or_null(df_between)
    dfd = _positive_or_null(df_within)
    scaled = dfn * as_column(statistic)
    exact_tail = _call_special_function(
        "Beta", "regularizedBeta", dfd / (dfd + scaled), dfd / 2, dfn / 2
    )
    approx_tail = chi_square_tail((dfd + dfn / 2 - 1) * log1p(scaled / dfd), dfn)
    return when(dfd > _LIMITING_DF, approx_tail).otherwise(_tail(exact_tail))


def t_two_sided_tail(t: ColumnOrName, df: ColumnOrName) -> Column:
    """Return P(|T| > |t|) for Student's t distribution."""
    return f_tail(F.pow(t, 2), lit(1), df)


def t_critical(confidence: float, df: ColumnOrName) -> Column:
    """Return t such that P(|T| <= t) equals ``confidence``, using bisection on arctan(t)."""

    def bisect_step(angle: Column, step: Column) -> Column:
        mid = angle + (math.pi / 2) / F.pow(2.0, step)
        return when(t_two_sided_tail(tan(mid), df) >= 1 - confidence, mid).otherwise(
            angle
        )

    angle = aggregate(sequence(lit(1), lit(_BISECTION_STEPS)), lit(0.0), bisect_step)
    return when(as_column(df) > 0, tan(angle))
