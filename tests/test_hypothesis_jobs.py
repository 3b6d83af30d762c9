"""Compare the hypothesis test and confidence interval jobs with brute-force reference results."""

import math
from dataclasses import replace

import numpy as np
import pytest

from lodgelens.plans import hypotheses, prices
from lodgelens.plans.market_sql import WITH_LISTINGS
from lodgelens.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import close, query_duckdb

COHORTS = {
    "entire_price": "SELECT price FROM priced WHERE room_type = 'Entire home/apt'",
    "private_price": "SELECT price FROM priced WHERE room_type = 'Private room'",
    "superhost_rating": "SELECT rating FROM cleaned WHERE host_is_superhost",
    "regular_rating": "SELECT rating FROM cleaned WHERE NOT host_is_superhost",
    "many_reviews_price": "SELECT price FROM priced WHERE number_of_reviews > 10",
    "few_reviews_price": "SELECT price FROM priced WHERE number_of_reviews <= 10",
}


def query_rows(market, sql):
    return [
        tuple(row.values())
        for row in query_duckdb(market, WITH_LISTINGS + sql).to_pylist()
    ]


def cohort(market, name):
    return [
        value for (value,) in query_rows(market, COHORTS[name]) if value is not None
    ]


def expected_results(market):
    def run_mann_whitney(cohort_a, cohort_b, alternative):
        return brute_force.mann_whitney(
            cohort(market, cohort_a), cohort(market, cohort_b), alternative
        )

    area_prices = query_rows(
        market, "SELECT list(price) FROM located GROUP BY neighbourhood_name"
    )
    eligible_groups = [values for (values,) in area_prices if len(values) >= 10]
    weekday, weekend = query_rows(
        market,
        """SELECT count(*) FILTER (WHERE available), count(*) FILTER (WHERE NOT available)
           FROM listing_calendar GROUP BY isodow(date) >= 6 ORDER BY isodow(date) >= 6""",
    )
    return {
        "H1": run_mann_whitney("entire_price", "private_price", "greater"),
        "H2": run_mann_whitney("superhost_rating", "regular_rating", "greater"),
        "H3": run_mann_whitney("many_reviews_price", "few_reviews_price", "two-sided"),
        "H4": brute_force.kruskal_and_levene(eligible_groups)
        | {"n_excluded": len(area_prices) - len(eligible_groups)},
        "H5": brute_force.chi_square([weekday, weekend])
        | {
            "n_weekend": sum(weekend),
            "n_weekday": sum(weekday),
            "pct_available_weekend": 100 * weekend[0] / sum(weekend),
            "pct_available_weekday": 100 * weekday[0] / sum(weekday),
        },
    }


def assert_numbers_match(row, expected):
    numeric_fields = {
        name: value
        for name, value in row.asDict().items()
        if not isinstance(value, str)
    }
    assert numeric_fields == close(
        {name: expected[name] for name in numeric_fields}, 1e-8
    )


@pytest.mark.parametrize(
    ("hypothesis", "job"),
    [
        ("H1", hypotheses.room_type_price_test),
        ("H2", hypotheses.superhost_rating_test),
        ("H3", hypotheses.review_count_price_test),
        ("H4", hypotheses.neighbourhood_price_test),
        ("H5", hypotheses.weekend_availability_test),
    ],
)
def test_hypothesis_job_matches_brute_force(spark, market, hypothesis, job):
    (row,) = job(spark, market).collect()
    assert_numbers_match(row, expected_results(market)[hypothesis])


def test_suite_on_star_schema_matches_brute_force(spark, market, settings):
    rows = hypotheses.hypothesis_suite(spark, market, settings).collect()
    report = Warehouse(spark, settings.output_dir).read_json(
        hypotheses.HYPOTHESIS_REPORT
    )
    expected_by_hypothesis = expected_results(market)
    summary_fields = [
        ("u_statistic", "rank_biserial", ["n_a", "n_b"]),
        ("u_statistic", "cohens_d", ["n_a", "n_b"]),
        ("u_statistic", "rank_biserial", ["n_a", "n_b"]),
        ("h_statistic", "eta_squared", ["n"]),
        ("chi2", "cramers_v", ["n_weekend", "n_weekday"]),
    ]
    for row, entry, (statistic_key, effect_key, size_keys) in zip(
        rows, report, summary_fields, strict=True
    ):
        expected = expected_by_hypothesis[row.hypothesis]
        n = sum(expected[key] for key in size_keys)
        assert row[1:] == close(
            (n, expected[statistic_key], expected["p_value"], expected[effect_key]),
            1e-8,
        )
        assert {name: entry[name] for name in expected} == close(expected, 1e-8)
    checked_cohorts = [
        check["cohort"] for entry in report[:3] for check in entry["normality_checks"]
    ]
    assert checked_cohorts == list(COHORTS)


def test_suite_returns_nulls_for_empty_market(spark, empty_market):
    rows = hypotheses.hypothesis_suite(spark, empty_market).collect()
    assert [(row.n, row.p_value, row.effect_size) for row in rows] == [
        (0, None, None)
    ] * 5


def test_room_premium_by_neighbourhood(spark, market):
    area_prices = query_rows(
        market,
        """SELECT neighbourhood_name, list(price) FILTER (WHERE room_type = 'Entire home/apt'),
               list(price) FILTER (WHERE room_type = 'Private room')
           FROM located GROUP BY ALL HAVING count(*) >= 10""",
    )
    expected = {
        area: brute_force.mann_whitney(a, b, "greater")
        for area, a, b in area_prices
        if a and b
    }
    rows = hypotheses.room_premium_by_neighbourhood(spark, market).collect()
    assert sorted(row.neighbourhood_name for row in rows) == sorted(expected)
    for row in rows:
        assert_numbers_match(row, expected[row.neighbourhood_name])


def test_normality_checks_per_cohort(spark, market):
    rows = hypotheses.normality_checks(spark, market).collect()
    assert sorted(row.cohort for row in rows) == sorted(COHORTS)
    for row in rows:
        values = cohort(market, row.cohort)
        assert row[1:5] == (
            len(values),
            len(values),
            False,
            close(brute_force.shapiro_w(values)),
        )


def test_large_cohorts_are_sampled_for_normality(spark, sample_market, settings):
    capped_settings = replace(settings, normality_sample_size=200)
    rows = hypotheses.normality_checks(spark, sample_market, capped_settings).collect()
    actual = [(row.n_tested, row.capped, row.looks_normal) for row in rows]
    assert actual == [(200, True, False)] * 6


def prices_by_room_type(market):
    sql = "SELECT room_type, list(price) FROM priced WHERE room_type IS NOT NULL GROUP BY ALL"
    return {
        room_type: np.array(values) for room_type, values in query_rows(market, sql)
    }


def test_mean_price_intervals(spark, market):
    expected = prices_by_room_type(market)
    for row in prices.mean_price_intervals(spark, market).collect():
        values = expected.pop(row.room_type)
        assert (row.n, row.mean_price) == (len(values), close(values.mean()))
        assert row.ci_lower + row.ci_upper == close(2 * row.mean_price)
        t = (row.ci_upper - row.mean_price) / values.std(ddof=1) * math.sqrt(row.n)
        assert brute_force.f_tail(t**2, 1, row.n - 1) == close(0.05)
    assert not expected


def test_bootstrap_intervals_are_within_theoretical_bounds(spark, market):
    expected = prices_by_room_type(market)
    for row in prices.median_price_bootstrap(spark, market).collect():
        values = expected.pop(row.room_type)
        assert (row.n, row.median_price) == (len(values), np.median(values))
        assert values.min() <= row.ci_lower <= row.ci_upper <= values.max()
        if row.n >= 30:
            min_offset = 0.7 / math.sqrt(row.n) - 2 / row.n
            max_offset = 1.3 / math.sqrt(row.n) + 2 / row.n
            bounds = np.quantile(
                values,
                [
                    0.5 - max_offset,
                    0.5 - min_offset,
                    0.5 + min_offset,
                    0.5 + max_offset,
                ],
            )
            assert (
                bounds[0]
                <= row.ci_lower
                <= bounds[1]
                <= bounds[2]
                <= row.ci_upper
                <= bounds[3]
            )
    assert not expected
