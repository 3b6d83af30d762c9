"""Tests for least squares and its diagnostics, checked against NumPy on the full design matrix."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from lodgelens.operators.regression import fit_least_squares
from lodgelens.operators.residuals import residual_diagnostics
from lodgelens.plans import price_regression as jobs
from lodgelens.plans.price_regression_sql import (
    REGRESSION_DESIGN_MATRIX,
    SPEARMAN_MATRIX,
)
from lodgelens.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import close, create_df, query_duckdb

TERMS = [
    "const",
    *jobs.PREDICTORS,
    "room_Hotel room",
    "room_Private room",
    "room_Shared room",
]


def build_design_matrix(market):
    """Return the ids, design matrix and target in ascending id order."""
    table = query_duckdb(market, REGRESSION_DESIGN_MATRIX).sort_by("id").to_pydict()
    design = np.column_stack(
        [*(table[term] for term in TERMS[:7]), table["room_dummies"]]
    )
    return table["id"], design, np.array(table["log_price"])


def compute_vifs(design):
    fits = (
        brute_force.least_squares(np.delete(design, j, 1), design[:, j])
        for j in range(1, 10)
    )
    return [1 / (1 - fit[3]) for fit in fits]


def test_least_squares_matches_worked_example(spark):
    df = create_df(spark, "x int, y int", zip(range(1, 6), [2, 4, 5, 4, 5]))
    fit = fit_least_squares(df, "y", ["x"])
    intercept, slope = fit.coefficients().collect()
    assert (intercept.estimate, slope.estimate) == close((2.2, 0.6))
    assert (slope.std_error, slope.p_value) == close((0.282843, 0.124027), 1e-5)
    assert fit.summary().first()[:5] == close((5, 1, 3, 0.6, 7 / 15))
    diagnostics = residual_diagnostics(fit.rows, fit.residual(), "x").first()
    assert (diagnostics.durbin_watson, diagnostics.omnibus) == (close(121 / 60), None)


def test_collinear_and_constant_terms_are_not_estimated(spark):
    rows = [(x, 2 * x + 1, 0.1, y) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])]
    df = create_df(spark, "x int, twice int, flat double, y int", rows)
    fit = fit_least_squares(df, "y", ["x", "twice", "flat"])
    assert [row.estimate for row in fit.coefficients().collect()] == close(
        [2.2, 0.6, None, None]
    )
    assert fit.condition_number() is None


@pytest.mark.parametrize(
    "rows", [[], [(1, 2)], [(1, 2), (2, 4), (3, 6)], [(1, 2), (2, 2), (3, 2)]]
)
def test_p_values_and_diagnostics_are_null_without_residual_variance(spark, rows):
    fit = fit_least_squares(create_df(spark, "x int, y int", rows), "y", ["x"])
    summary = fit.summary().first()
    assert (summary.n_obs, summary.f_p_value, summary.aic) == (len(rows), None, None)
    assert [row.p_value for row in fit.coefficients().collect()] == [None, None]
    assert residual_diagnostics(fit.rows, fit.residual(), "x").first() == (
        len(rows),
        *[None] * 7,
    )


def test_fit_is_numerically_stable_with_large_offsets(spark):
    df = spark.range(1000).selectExpr("id + 1e9 AS x", "3 * id + id % 2 AS y")
    slope = fit_least_squares(df, "y", ["x"]).coefficients().collect()[1].estimate
    assert slope == close(
        np.polyfit(range(1000), [3 * i + i % 2 for i in range(1000)], 1)[0]
    )


def test_omnibus_on_published_sample(spark):
    # The weights of eleven men, from Shapiro and Wilk (1965); their mean is 172.
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    row = residual_diagnostics(
        create_df(spark, "x int", weights), col("x") - 172.0, "x"
    ).first()
    assert (row.omnibus, row.omnibus_p) == close(
        (13.034263121192582, 0.0014779023013100172)
    )


def test_coefficients(spark, market):
    _, design, target = build_design_matrix(market)
    estimates, std_errors, _, _ = brute_force.least_squares(design, target)
    rows = jobs.ols_coefficients(spark, market).collect()
    dof = len(target) - 10
    assert [row.term for row in rows] == TERMS
    for row, estimate, std_error in zip(rows, estimates, std_errors):
        t = estimate / std_error
        assert row[1:5] == close(
            (estimate, std_error, t, brute_force.f_tail(t**2, 1, dof)), 1e-7
        )
        assert row.ci_lower + row.ci_upper == close(2 * estimate, 1e-7)
        t_critical = (row.ci_upper - estimate) / std_error
        assert brute_force.f_tail(t_critical**2, 1, dof) == close(0.05, 1e-7)


def test_fit_summary(spark, market):
    _, design, target = build_design_matrix(market)
    _, _, residuals, r2 = brute_force.least_squares(design, target)
    n = len(target)
    f = r2 / 9 / ((1 - r2) / (n - 10))
    log_likelihood = -n / 2 * (math.log(2 * math.pi) + math.log(residuals.var()) + 1)
    fit = (
        n,
        9,
        n - 10,
        r2,
        1 - (1 - r2) * (n - 1) / (n - 10),
        f,
        brute_force.f_tail(f, 9, n - 10),
    )
    criteria = (
        log_likelihood,
        20 - 2 * log_likelihood,
        10 * math.log(n) - 2 * log_likelihood,
    )
    assert jobs.ols_fit_summary(spark, market).first() == close(fit + criteria, 1e-8)


def test_residual_diagnostics(spark, market):
    _, design, target = build_design_matrix(market)
    e = brute_force.least_squares(design, target)[2]
    skew = np.mean(e**3) / e.var() ** 1.5
    kurtosis = np.mean(e**4) / e.var() ** 2
    jarque_bera = len(e) / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    row = jobs.ols_residual_diagnostics(spark, market).first()
    assert row[:5] == close(
        (len(e), skew, kurtosis, jarque_bera, math.exp(-jarque_bera / 2)), 1e-8
    )
    assert row.durbin_watson == close(np.sum(np.diff(e) ** 2) / np.sum(e**2))
    assert row.condition_number == close(np.linalg.cond(design))


def test_variance_inflation_is_fitted_with_intercept(spark, market):
    expected = compute_vifs(build_design_matrix(market)[1])
    rows = jobs.ols_variance_inflation(spark, market).collect()
    assert rows == [
        (term, close(vif), vif > 5) for term, vif in zip(TERMS[1:], expected)
    ]


def test_contributions_sum_to_prediction(spark, market):
    ids, design, target = build_design_matrix(market)
    estimates = brute_force.least_squares(design, target)[0]
    actual = jobs.linear_price_contributions(spark, market).toArrow().to_pandas()
    wide = actual.pivot(index="id", columns="term", values="contribution")
    assert list(wide.index) == ids
    expected = (design - design.mean(axis=0)) * estimates
    np.testing.assert_allclose(wide[TERMS[1:]], expected[:, 1:], atol=1e-10)
    np.testing.assert_allclose(
        actual.groupby("id").prediction.first(), design @ estimates
    )
    np.testing.assert_allclose(actual.base_value, target.mean())


def test_regression_report_and_output_files(spark, market, settings):
    _, design, target = build_design_matrix(market)
    estimates, _, _, r2 = brute_force.least_squares(design, target)
    rows = jobs.regression_report(spark, market, settings).collect()
    assert [row.coefficient for row in rows] == close(list(estimates), 1e-7)
    assert [row.vif for row in rows] == close([None, *compute_vifs(design)])
    assert (rows[0].high_vif, rows[0].n_obs, rows[0].r_squared) == (
        None,
        len(target),
        close(r2),
    )

    warehouse = Warehouse(spark, settings.output_dir)
    assert [
        term["term"] for term in warehouse.read_json(jobs.REGRESSION_REPORT)["terms"]
    ] == TERMS
    records = warehouse.read_csv(jobs.CORRELATION_REPORT).toArrow().to_pylist()
    matrix = {record.pop("variable"): record for record in records}
    assert list(matrix) == list(matrix["price"]) == ["price", *jobs.TRAITS]
    for pair in query_duckdb(market, SPEARMAN_MATRIX).to_pylist():
        assert float(matrix[pair["variable_a"]][pair["variable_b"]]) == close(
            pair["rho"]
        )
    intervals = warehouse.read_csv(jobs.INTERVALS_REPORT).toArrow().to_pylist()
    assert len(intervals) == 4
    for record in intervals:
        assert all(
            float(text) == round(float(text), 2) for text in list(record.values())[1:]
        )


def test_regression_report_handles_empty_market(spark, empty_market):
    rows = jobs.regression_report(spark, empty_market).collect()
    assert [(row.coefficient, row.n_obs) for row in rows] == [(None, 0)] * 7


def test_influence_matches_hat_matrix_reference(spark, market):
    design = jobs.regression_design_matrix(spark, market).orderBy("id").collect()
    target = np.array([row.log_price for row in design])
    basis, _ = np.linalg.qr([[*row[2:-1], *row.room_dummies] for row in design])
    (n, q), leverage, fitted = (
        basis.shape,
        (basis**2).sum(axis=1),
        basis @ (basis.T @ target),
    )
    residual = target - fitted
    studentized = residual / np.sqrt(residual @ residual / (n - q) * (1 - leverage))
    cooks_distance = studentized**2 * leverage / (q * (1 - leverage))
    actual = [
        row[1:] for row in sorted(jobs.ols_listing_influence(spark, market).collect())
    ]
    expected = np.column_stack(
        [fitted, residual, leverage, studentized, cooks_distance]
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-10)


def test_influence_measures_are_null_when_leverage_is_one(spark):
    rows = [(1.0, 5.0, "a"), (2.0, 5.0, "a"), (6.0, 5.0, "a"), (9.0, 5.0, "b")]
    df = create_df(spark, "y double, constant double, kind string", rows)
    fit = fit_least_squares(df, "y", ["constant"], {"kind": "kind"})
    first, *_, singleton = (list(row[3:]) for row in sorted(fit.influence().collect()))
    assert first == close([3, -2, 1 / 3, -2 / (7 * 2 / 3) ** 0.5, 3 / 14])
    assert singleton == close([9, 0, 1, None, None])
    exact_fit = fit_least_squares(df.limit(1), "y", ["constant"])
    assert exact_fit.influence().first()[3:] == (1, 0, 1, None, None)
    assert fit_least_squares(df.limit(0), "y", ["constant"]).influence().collect() == []
