"""Tests for the parsing, label, date and distribution column expressions."""

import datetime as dt

import pytest
from pyspark.sql.functions import col, lit, size, struct

from lodgelens.functions import dates, distributions, labels, parsing
from lodgelens.plans.listing_rules import property_category
from tests import brute_force
from tests.support import close, evaluate_expression, create_df


def assert_maps(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, data_type, cases)))
        == cases
    )


def expected_null_cases(*invalid_inputs):
    return dict.fromkeys([None, "", *invalid_inputs])


def test_parse_money(spark):
    valid_cases = {
        "$1,250.50": 1250.5,
        "-$5.00": -5.0,
        " $120.00 ": 120.0,
        "85": 85.0,
        "$.5": 0.5,
    }
    valid_cases |= {"1e3": 1000.0, "$2.5E-1": 0.25, "0" * 300 + "5": 5.0}
    invalid_cases = expected_null_cases(
        "£80", "nan", "inf", "1d", "1e", "1e999", "$", "1 2", "5\n", "9" * 400
    )
    assert_maps(spark, parsing.parse_money("x"), valid_cases | invalid_cases)


def test_percentages_are_not_clamped(spark):
    valid_cases = {"94%": 0.94, "150%": 1.5, " 97.5% ": 0.975, "88": 0.88}
    assert_maps(
        spark,
        parsing.parse_percentage("x"),
        valid_cases | expected_null_cases("N/A", "%", "high"),
    )


def test_parse_iso_date_requires_valid_yyyy_mm_dd(spark):
    invalid_cases = expected_null_cases(
        "2025-02-30", "2025", "2025-1-5", "0000-01-01", "2024-02-29 10:00"
    )
    assert_maps(
        spark,
        parsing.parse_iso_date("x"),
        {"2024-02-29": dt.date(2024, 2, 29)} | invalid_cases,
    )


def test_parse_flag(spark):
    cases = {"t": True, "f": False} | expected_null_cases("T", "true", "yes", "0", " t")
    assert_maps(spark, parsing.parse_flag("x"), cases)


def test_integer_parsing_preserves_precision(spark):
    valid_cases = {"1300002014421504577": 1300002014421504577, "-3": -3}
    assert_maps(
        spark,
        parsing.parse_whole("x"),
        valid_cases | expected_null_cases("3+", "2.5", " 1", "9" * 20),
    )


def test_parse_real(spark):
    cases = {"1e-05": 1e-5, "-31.5": -31.5} | expected_null_cases("47,41", "NaN", "1f")
    assert_maps(spark, parsing.parse_real("x"), cases)


def test_first_number_parses_only_first_sequence_of_digits_and_dots(spark):
    valid_cases = {"1.5 shared baths": 1.5, "baths: 3": 3.0}
    cases = valid_cases | expected_null_cases("Half bath", "approx. 2 baths", "1.2.3")
    assert_maps(spark, parsing.first_number("x"), cases)


def test_parse_string_list(spark):
    valid_cases = {
        '["a", " A ", "a"]': ["a", " A ", "a"],
        r'["\u00e9\"", "]"]': ['é"', "]"],
    }
    empty_or_invalid = [
        "[]",
        '["a", "b',
        "[1]",
        '["a", null]',
        '[["a"]]',
        "['a']",
        '["a"] x',
        '"a"',
    ]
    cases = valid_cases | {text: [] for text in expected_null_cases(*empty_or_invalid)}
    assert_maps(spark, parsing.parse_string_list("x"), cases)
    assert_maps(
        spark,
        parsing.parse_string_list("x", "'"),
        {"['a', 'b']": ["a", "b"], "None": []},
    )


def test_long_lists_are_not_truncated(spark):
    text = "[" + ", ".join(['"a\\"b"'] * 100_000) + "]"
    assert evaluate_expression(
        spark, size(parsing.parse_string_list("x")), "string", [text]
    ) == [100_000]


def test_is_close_matches_sentinel_within_tolerance(spark):
    cases = {9999.0: True, 9999.09: True, 9998.91: True, 9999.1: False, None: False}
    assert_maps(spark, labels.is_close("x", 9999), cases, "double")


def test_has_keyword(spark):
    cases = {"Shared half-bath": True, "1 bath": False, None: False}
    assert_maps(spark, labels.has_keyword("x", "shared"), cases)


def test_property_category_uses_first_matching_rule(spark):
    cases = {
        "Private room in bed and breakfast": "Hotel/B&B",
        "PRIVATE ROOM in entire barn": "Private room",
        "Shared room": "Shared room",
        "Entire loft": "Entire place",
        "Private  room": "Other",
        None: "Other",
    }
    assert_maps(spark, property_category(col("x")), cases)


def test_classify_effect_size(spark):
    cases = {
        0.09: "negligible",
        -0.1: "small",
        0.3: "medium",
        -0.72: "large",
        None: None,
    }
    assert_maps(
        spark,
        labels.classify_effect_size("x", labels.RANK_BISERIAL_THRESHOLDS),
        cases,
        "double",
    )


def test_p_value_formatting(spark):
    cases = {
        p: f"p = {p:.4g}"
        for p in (1.0, 0.99996, 0.5, 0.039928, 0.01, 0.001, 0.00123456)
    }
    assert_maps(
        spark,
        labels.p_display("x"),
        cases | {0.00099: "p < 0.001", None: None},
        "double",
    )


def test_floor_to_multiple_and_power_of_two(spark):
    multiples = {-45.0: -50, 0.0: 0, 149.99999999999997: 100, 150.0: 150}
    assert_maps(spark, labels.floor_to_multiple("x", 50), multiples, "double")
    powers = {0: None, 1: 1, 7: 4, 8: 8, 2**60 - 1: 2**59}
    assert_maps(spark, labels.floor_to_power_of_two("x"), powers, "bigint")


def test_date_attributes(spark):
    attributes = struct(*dates.date_attributes("x", (0, 6), (8,)).values())
    cases = {
        dt.date(2025, 9, 21): (2025, 9, 0, True, "Autumn", False),
        dt.date(2026, 8, 7): (2026, 8, 5, False, "Summer", True),
        dt.date(2025, 12, 6): (2025, 12, 6, True, "Winter", False),
        dt.date(2026, 3, 2): (2026, 3, 1, False, "Spring", False),
    }
    assert_maps(spark, attributes, cases, "date")


@pytest.mark.parametrize(
    ("tail", "arguments", "expected"),
    [
        (distributions.normal_tail, (30,), brute_force.normal_tail(30)),
        (distributions.normal_tail, (-1,), brute_force.normal_tail(-1)),
        (distributions.normal_tail, (37.2,), 0.0),
        (
            distributions.chi_square_tail,
            (749.7402279653911, 88),
            1.3946038887919045e-105,
        ),
        (distributions.chi_square_tail, (535.2558883138138, 1), 2.030076304738939e-118),
        (distributions.chi_square_tail, (0, 1), 1.0),
        (distributions.chi_square_tail, (1e15, 2), 0.0),
        (distributions.f_tail, (0.8504305361413829, 88, 4696), 0.8384506120410053),
        (distributions.f_tail, (1e12, 9, 1e7), 0.0),
        (distributions.t_two_sided_tail, (1, 1), 0.5),
        (distributions.t_two_sided_tail, (-2, 1e12), 2 * brute_force.normal_tail(2)),
    ],
)
def test_tail_probabilities(spark, tail, arguments, expected):
    assert spark.range(1).select(tail(*map(lit, arguments))).first()[0] == close(
        expected
    )


def test_tail_probabilities_are_null_for_undefined_statistics(spark):
    cases_df = create_df(
        spark, "x double, df bigint", [(None, 3), (1.0, None), (1.0, 0)]
    )
    tails = distributions.chi_square_tail("x", "df"), distributions.f_tail(
        "x", "df", "df"
    )
    assert cases_df.select(*tails).collect() == [(None, None)] * 3


def test_t_critical_values(spark):
    actual = evaluate_expression(
        spark, distributions.t_critical(0.95, "x"), "bigint", [0, 1, 4, 100, 10**12]
    )
    assert actual[0] is None
    assert actual[1:] == close(
        [12.7062047362, 2.7764451052, 1.9839715185, 1.9599639845]
    )


@pytest.mark.parametrize(
    ("statistic", "between"), [(900.0, 1), (4.0, 1), (60.0, 9), (1.5, 500)]
)
def test_f_tail_is_continuous_at_large_degrees_of_freedom(spark, statistic, between):
    tail = distributions.f_tail(lit(statistic), lit(between), "x")
    below, above = evaluate_expression(spark, tail, "bigint", [10**8, 10**8 + 1])
    assert above == close(below, rel=1e-6)


def test_floor_to_multiple_returns_null_on_overflow(spark):
    values = [-1e20, -(2.0**63), 1e300, -0.5, 75.0]
    actual = evaluate_expression(
        spark, labels.floor_to_multiple("x", 50), "double", values
    )
    assert actual == [None, None, None, -50, 50]
