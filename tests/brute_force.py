"""Brute-force NumPy reference implementations of standard statistical methods."""

import math
from statistics import NormalDist

import numpy as np


def normal_tail(z):
    return math.erfc(z / math.sqrt(2)) / 2


def _integrate_tail(start, log_density):
    """Integrate a density from ``start`` to infinity using the trapezoid rule on a log scale."""
    log_offsets = np.linspace(-40, 60, 20001)
    return float(
        np.trapezoid(
            np.exp(log_density(start + np.exp(log_offsets)) + log_offsets), log_offsets
        )
    )


def chi_square_tail(statistic, dof):
    log_norm = math.lgamma(dof / 2) + dof / 2 * math.log(2)
    return _integrate_tail(
        statistic, lambda x: (dof / 2 - 1) * np.log(x) - x / 2 - log_norm
    )


def f_tail(statistic, dof1, dof2):
    a, b = dof1 / 2, dof2 / 2
    log_norm = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(a / b)
    )
    tail = _integrate_tail(
        statistic,
        lambda x: log_norm + (a - 1) * np.log(x) - (a + b) * np.log1p(a * x / b),
    )
    return tail if tail >= 1e-300 else 0.0


def midranks(values):
    column = np.asarray(values)[:, None]
    return (column > values).sum(axis=1) + ((column == values).sum(axis=1) + 1) / 2


def _tie_term(values):
    counts = np.unique(values, return_counts=True)[1]
    return float((counts**3 - counts).sum())


def mann_whitney(a, b, alternative):
    a, b = np.asarray(a, float), np.asarray(b, float)
    n_pairs, n = len(a) * len(b), len(a) + len(b)
    u = (a[:, None] > b).sum() + (a[:, None] == b).sum() / 2
    sd = math.sqrt(n_pairs / 12 * (n + 1 - _tie_term(np.append(a, b)) / (n * (n - 1))))
    statistic = {"greater": u, "less": n_pairs - u, "two-sided": max(u, n_pairs - u)}[
        alternative
    ]
    p_value = normal_tail((statistic - n_pairs / 2 - 0.5) / sd) * (
        1 + (alternative == "two-sided")
    )
    pooled_sd = math.sqrt((len(a) * a.var() + len(b) * b.var()) / (n - 2))
    return {
        "n_a": len(a),
        "n_b": len(b),
        "median_a": np.median(a),
        "median_b": np.median(b),
        "u_statistic": u,
        "p_value": min(p_value, 1.0),
        "rank_biserial": 2 * u / n_pairs - 1,
        "cohens_d": (a.mean() - b.mean()) / pooled_sd,
    }


def kruskal_and_levene(groups):
    groups = [np.asarray(group, float) for group in groups]
    pooled, k = np.concatenate(groups), len(groups)
    n = len(pooled)
    ranks = np.split(midranks(pooled), np.cumsum([len(group) for group in groups])[:-1])
    h = 12 / (n * (n + 1)) * sum(r.sum() ** 2 / len(r) for r in ranks) - 3 * (n + 1)
    h /= 1 - _tie_term(pooled) / (n**3 - n)
    abs_deviations = [abs(group - np.median(group)) for group in groups]
    ss_between = sum(
        len(dev) * (dev.mean() - np.concatenate(abs_deviations).mean()) ** 2
        for dev in abs_deviations
    )
    levene = (
        ss_between
        / (k - 1)
        / (sum(len(dev) * dev.var() for dev in abs_deviations) / (n - k))
    )
    return {
        "n_tested": k,
        "n": n,
        "levene_stat": levene,
        "levene_p": f_tail(levene, k - 1, n - k),
        "h_statistic": h,
        "p_value": chi_square_tail(h, k - 1),
        "eta_squared": (h - k + 1) / (n - k),
    }


def chi_square(observed):
    observed = np.asarray(observed, float)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    abs_deviations = np.maximum(abs(observed - expected) - (0.5 if dof == 1 else 0), 0)
    chi2 = (abs_deviations**2 / expected).sum()
    cramers_v = math.sqrt(chi2 / observed.sum() / (min(observed.shape) - 1))
    return {"chi2": chi2, "p_value": chi_square_tail(chi2, dof), "cramers_v": cramers_v}


def shapiro_w(values):
    """Compute the Shapiro-Wilk W statistic with Royston's weights. Requires at least four values."""
    n = len(values)
    scores = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    corrections = [
        [-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0],
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0],
    ][: 2 if n > 5 else 1]
    k = len(corrections)
    tail_weights = scores[::-1][:k] / np.linalg.norm(scores) + [
        np.polyval(c, n**-0.5) for c in corrections
    ]
    inner_weights = (
        scores[k:-k]
        / np.linalg.norm(scores[k:-k])
        * math.sqrt(1 - 2 * tail_weights @ tail_weights)
    )
    return (
        np.corrcoef(
            np.concatenate([-tail_weights, inner_weights, tail_weights[::-1]]),
            np.sort(values),
        )[0, 1]
        ** 2
    )


def least_squares(design, target):
    """Return coefficients, standard errors, residuals and R-squared; ``design`` needs an intercept."""
    coefficients = np.linalg.lstsq(design, target)[0]
    residuals = target - design @ coefficients
    variance = residuals @ residuals / (design.shape[0] - design.shape[1])
    std_errors = np.sqrt(variance * np.linalg.inv(design.T @ design).diagonal())
    return coefficients, std_errors, residuals, 1 - residuals.var() / target.var()
