"""Compare statistical inference operators with worked examples and brute-force results."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lodgelens.operators.contingency import chi_square_test, contingency_table
from lodgelens.operators.correlation import spearman
from lodgelens.operators.intervals import (
    bootstrap_median_intervals,
    mean_confidence_intervals,
)
from lodgelens.operators.normality import (
    sample_per_group,
    shapiro_p_value,
    shapiro_wilk,
)
from lodgelens.operators.rank_tests import compare_cohorts, compare_groups
from tests import brute_force
from tests.support import close, create_df

A, B, C = [3, 4, 4, 6, 9], [1, 2, 3, 4], [5, 7, 8]


def create_samples_df(spark, **groups):
    values = [(name, x) for name, group in groups.items() for x in group]
    return create_df(
        spark, "id int, g string, x double", [(i, *row) for i, row in enumerate(values)]
    )


def cohorts(spark, a, b, alternative="two-sided"):
    is_cohort_a = when(col("g") != "neither", col("g") == "a")
    df = create_samples_df(spark, a=[*a, None, math.nan], b=b, neither=[0, 4, 100])
    return compare_cohorts(df, "x", is_cohort_a, alternative).first()


def assert_fields_close(row, expected):
    assert {name: row[name] for name in expected} == close(expected)


def test_compare_cohorts_matches_worked_example(spark):
    row = cohorts(spark, A, B, "greater")
    assert (row.u_statistic, row.rank_biserial, row.p_display) == (
        17.5,
        0.75,
        "p = 0.03993",
    )
    assert (row.cohens_d, row.d_label) == (close(1.354847, 1e-6), "large")


@pytest.mark.parametrize("alternative", ["greater", "less", "two-sided"])
def test_compare_cohorts_matches_brute_force(spark, as_if_large, alternative):
    rng = np.random.default_rng(4)
    a = rng.integers(0, 40, 150) + 1e6
    b = rng.integers(5, 45, 90) + 1e6
    assert_fields_close(
        cohorts(spark, a, b, alternative), brute_force.mann_whitney(a, b, alternative)
    )


def test_equal_cohorts_have_a_p_value_of_one(spark):
    assert cohorts(spark, A, A).p_value == 1.0


@pytest.mark.parametrize(("a", "b"), [(A, []), ([], []), ([4.9] * 7, [4.9] * 3)])
def test_compare_cohorts_returns_nulls_when_undefined(spark, a, b):
    row = cohorts(spark, a, b)
    assert (row.n_a, row.n_b) == (len(a), len(b))
    assert (row.p_value, row.p_display, row.cohens_d, row.d_label) == (None,) * 4


def test_compare_groups_matches_worked_example(spark, either_size):
    row = compare_groups(
        create_samples_df(spark, a=A, b=B, c=C, tiny=[0, 4]), "x", "g", min_size=3
    ).first()
    assert row == close(
        (3, 1, 12, 0.233911, 0.796097, 6.172983, 0.045662, 0.463665), 1e-5
    )
    assert_fields_close(row, brute_force.kruskal_and_levene([A, B, C]))


@pytest.mark.parametrize("groups", [{}, {"a": A}, {"a": [0.1] * 3, "b": [0.1] * 4}])
def test_compare_groups_returns_nulls_when_undefined(spark, groups):
    row = compare_groups(create_samples_df(spark, **groups), "x", "g").first()
    assert row == (
        len(groups),
        0,
        sum(map(len, groups.values())),
        None,
        None,
        None,
        None,
        None,
    )


def build_contingency_table(spark, counts):
    cells = [
        (i, j, n)
        for i, row_counts in enumerate(counts)
        for j, n in enumerate(row_counts)
    ]
    return contingency_table(
        create_df(spark, "i int, j int, n bigint", cells), "i", "j", "n"
    )


@pytest.mark.parametrize(
    "counts",
    [
        [[10, 20], [30, 40]],
        [[5, 0, 2], [1, 9, 0], [3, 3, 3]],
        [[10**12, 10**12], [10**12, 10**11]],
    ],
)
def test_chi_square_matches_brute_force(spark, counts):
    contingency_df = build_contingency_table(spark, counts)
    assert contingency_df.count() == np.size(counts)
    assert_fields_close(
        chi_square_test(contingency_df, "i").first(), brute_force.chi_square(counts)
    )


def test_chi_square_matches_worked_example(spark):
    row = chi_square_test(
        build_contingency_table(spark, [[290086, 228194], [693978, 589382]]), "i"
    ).first()
    assert row[2:] == close(
        (535.2558883138138, 2.030076304738939e-118, 0.017236406151752162)
    )


def test_chi_square_returns_nulls_for_single_category(spark):
    assert chi_square_test(
        build_contingency_table(spark, [[4, 0], [6, 0]]), "i"
    ).first() == (10, 0, *[None] * 3)


def test_shapiro_wilk(spark):
    rng = np.random.default_rng(5)
    groups = {f"n{n}": rng.lognormal(size=n) for n in (4, 5, 6, 11, 12, 300)}
    # The weights of eleven men, from Shapiro and Wilk (1965).
    groups["men"] = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    degenerate_groups = {"two": [1, 2], "one": [1], "flat": [2] * 9}
    df = create_samples_df(
        spark, **groups, **degenerate_groups, three=[1, 2, 4], line=[1, 2, 3]
    )
    rows = {row.g: row for row in shapiro_wilk(df, "x", "g", "id").collect()}
    for name, values in groups.items():
        assert rows[name].shapiro_w == close(brute_force.shapiro_w(values))
    assert rows["men"][4:] == (close(0.78881, 1e-4), close(0.0067038, 1e-4), False)
    assert rows["three"][4:] == (close(27 / 28), close(0.6368868, 1e-6), True)
    assert rows["line"][4:] == (close(1.0), close(1.0, 1e-6), True)
    assert [rows[name][4:] for name in degenerate_groups] == [(None, None, None)] * 3


def test_shapiro_p_value_in_extreme_tail(spark):
    cases = [(0.10541460181754714, 3535), (0.7971921608337805, 2169)]
    actual = (
        create_df(spark, "w double, n bigint", cases)
        .select(shapiro_p_value("w", "n"))
        .collect()
    )
    assert [row[0] for row in actual] == close(
        [2.823455149294738e-84, 6.411804407873534e-46], 1e-6
    )


def test_sampling_is_exact_size_uniform_and_order_independent(spark, either_size):
    df = spark.range(20_000).selectExpr("id", "if(id < 30, 'small', 'large') AS g")
    sampled_rows = sample_per_group(df, "g", "id", 500, seed=1).collect()
    large_group_ids = [row.id for row in sampled_rows if row.g == "large"]
    assert (len(set(large_group_ids)), len(sampled_rows)) == (500, 530)
    assert np.histogram(large_group_ids, 4, (0, 20_000))[0].min() > 90
    assert set(
        sample_per_group(df.repartition(3), "g", "id", 500, seed=1).collect()
    ) == set(sampled_rows)


def test_mean_confidence_intervals(spark):
    rows = sorted(
        mean_confidence_intervals(
            create_samples_df(spark, a=A, b=[2]), "x", ["g"]
        ).collect()
    )
    assert rows[0][1:] == close((5, 5.2, 2.235568, 8.164432), 1e-6)
    assert rows[1] == ("b", 1, 2.0, None, None)


def test_bootstrap_intervals_match_exhaustive_resampling(spark, either_size):
    groups = {
        "even": [1, 2, 4, 8],
        "odd": [1, 2, 4, 8, 16],
        "tied": [1, 1, 1, 5, 5, 9],
        "one": [3],
    }
    intervals_df = bootstrap_median_intervals(
        create_samples_df(spark, **groups), "x", "g", 0.8, resamples=20_000
    )
    rows = intervals_df.collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.g]
        medians = np.median(list(product(values, repeat=len(values))), axis=1)
        assert row[1:] == (
            len(values),
            np.median(values),
            *np.quantile(medians, [0.1, 0.9]),
        )


def test_bootstrap_is_deterministic_for_a_given_seed(spark):
    df = create_samples_df(spark, a=np.random.default_rng(6).normal(size=400))

    def compute_intervals(samples_df, seed):
        return bootstrap_median_intervals(samples_df, "x", "g", seed=seed).collect()

    assert (
        compute_intervals(df, 1)
        == compute_intervals(df.repartition(5), 1)
        != compute_intervals(df, 2)
    )


def test_spearman_returns_null_for_constant_column(spark):
    rows = [(1, 9, 5), (2, 7, 5), (2, 8, 5), (7, 1, 5), (None, 0, 6)]
    pairs = spearman(
        create_df(spark, "a int, b int, flat int", rows), ["a", "b", "flat"]
    ).collect()
    rho = {(row.variable_a, row.variable_b): row.rho for row in pairs}
    assert rho["a", "b"] == rho["b", "a"] == close(-math.sqrt(0.9))
    assert (rho["a", "a"], rho["a", "flat"], rho["flat", "flat"]) == (1.0, None, None)
    assert {row.n for row in pairs} == {4}
