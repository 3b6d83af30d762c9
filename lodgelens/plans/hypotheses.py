"""Five hypothesis tests for a market, each reported with an effect size.

Prices are skewed and ratings cluster near the maximum, so all value comparisons use rank tests.
Normality and equal-variance checks are reported but do not affect test selection. P-values are
not adjusted for multiple testing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, struct, when

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.columns import percent
from lodgelens.functions.labels import (
    CRAMERS_V_THRESHOLDS,
    ETA_SQUARED_THRESHOLDS,
    classify_effect_size,
)
from lodgelens.operators.contingency import chi_square_test, contingency_table
from lodgelens.operators.joins import join_group_summary
from lodgelens.operators.normality import shapiro_wilk
from lodgelens.operators.rank_tests import compare_cohorts, compare_groups
from lodgelens.plans.areas import compute_area_medians
from lodgelens.plans.listing_rules import ENTIRE_HOME, PRIVATE_ROOM
from lodgelens.plans.market import AREA, Market
from lodgelens.plans.star_schema import ensure_star_market
from lodgelens.session import collect_small, run_concurrently, create_small_dataframe

HYPOTHESIS_REPORT = "hypothesis_results.json"
TESTED_AREAS = "hypothesis_area_medians"


@dataclass(frozen=True)
class _CohortComparison:
    """A test of whether ``value`` differs between two listing cohorts defined by ``split_by``."""

    statement: str
    value: str
    split_by: str
    in_a: Column
    cohorts: tuple[str, str]
    alternative: str
    headline_effect: str

    def test(self, market: Market, *by: str) -> DataFrame:
        if self.value == "price":
            df = market.prices(self.split_by, *by)
        else:
            df = market.facts(self.value, self.split_by, *by)
        return compare_cohorts(df, self.value, self.in_a, self.alternative, by)

    def membership(self) -> Column:
        """Return a struct of the listing's ``cohort`` (null if in neither) and ``value``."""
        cohort = when(self.in_a, self.cohorts[0]).when(~self.in_a, self.cohorts[1])
        return struct(cohort.alias("cohort"), col(self.value).alias("value"))


def _build_room_type_comparison() -> _CohortComparison:
    room_type = col("room_type")
    return _CohortComparison(
        statement="Entire homes cost more than private rooms",
        value="price",
        split_by="room_type",
        in_a=when(room_type.isin(ENTIRE_HOME, PRIVATE_ROOM), room_type == ENTIRE_HOME),
        cohorts=("entire_price", "private_price"),
        alternative="greater",
        headline_effect="rank_biserial",
    )


def _build_superhost_comparison() -> _CohortComparison:
    return _CohortComparison(
        statement="Superhosts' listings are rated higher than others",
        value="review_scores_rating",
        split_by="host_is_superhost",
        in_a=col("host_is_superhost"),
        cohorts=("superhost_rating", "regular_rating"),
        alternative="greater",
        headline_effect="cohens_d",
    )


def _build_review_count_comparison(settings: Settings) -> _CohortComparison:
    threshold = settings.many_reviews_above
    return _CohortComparison(
        statement=f"Listings with over {threshold} reviews are priced differently from the rest",
        value="price",
        split_by="number_of_reviews",
        in_a=col("number_of_reviews") > threshold,
        cohorts=("many_reviews_price", "few_reviews_price"),
        alternative="two-sided",
        headline_effect="rank_biserial",
    )


def _build_comparisons(settings: Settings) -> list[_CohortComparison]:
    return [
        _build_room_type_comparison(),
        _build_superhost_comparison(),
        _build_review_count_comparison(settings),
    ]


def room_type_price_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether entire homes (a) cost more than private rooms (b)."""
    return (
        _build_room_type_comparison()
        .test(Market(spark, data_dir, settings))
        .drop("n_group")
    )


def superhost_rating_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether superhosts' listings (a) are rated higher than those of regular hosts (b)."""
    result = _build_superhost_comparison().test(Market(spark, data_dir, settings))
    return result.drop("n_group", "p_display", "rank_biserial", "r_label")


def review_count_price_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether listings with many reviews (a) are priced differently from the rest (b)."""
    return (
        _build_review_count_comparison(settings)
        .test(Market(spark, data_dir, settings))
        .drop("n_group")
    )


def room_premium_by_neighbourhood(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether entire homes cost more than private rooms within each area.

    Only areas that meet ``min_group_size`` and contain both room types are included.
    """
    results = _build_room_type_comparison().test(
        Market(spark, data_dir, settings), AREA
    )
    eligible = results.filter(col("n_group") >= settings.min_group_size).filter(
        "least(n_a, n_b) > 0"
    )
    return eligible.select(
        AREA,
        "n_a",
        "n_b",
        "median_a",
        "median_b",
        "u_statistic",
        "rank_biserial",
        "p_value",
    )


def _run_area_price_test(market: Market) -> DataFrame:
    return compare_groups(
        market.prices(AREA), "price", AREA, market.settings.min_group_size
    )


def neighbourhood_price_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether prices differ across areas meeting ``min_group_size``; check equal variances."""
    return _run_area_price_test(Market(spark, data_dir, settings))


def _build_weekend_contingency(market: Market) -> DataFrame:
    counts = market.days().selectExpr(
        "is_weekend", "stack(2, true, n_available, false, n_taken) AS (available, n)"
    )
    return contingency_table(counts, "is_weekend", "available", weight="n")


def weekend_contingency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return observed and expected night counts by weekend flag and non-null availability."""
    return _build_weekend_contingency(Market(spark, data_dir, settings))


def _run_weekend_test(market: Market) -> DataFrame:
    def count_nights(condition: str) -> Column:
        return expr(f"coalesce(sum(observed) FILTER (WHERE {condition}), 0)")

    contingency = _build_weekend_contingency(market)
    n_weekend = count_nights("is_weekend")
    n_weekday = count_nights("NOT is_weekend")
    rates = contingency.select(
        n_weekend.alias("n_weekend"),
        n_weekday.alias("n_weekday"),
        percent(count_nights("is_weekend AND available"), n_weekend).alias(
            "pct_available_weekend"
        ),
        percent(count_nights("NOT is_weekend AND available"), n_weekday).alias(
            "pct_available_weekday"
        ),
    )
    return join_group_summary(
        rates, chi_square_test(contingency, "is_weekend").drop("n", "dof")
    )


def weekend_availability_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether availability differs on weekends. Calendar prices are too sparse to test."""
    return _run_weekend_test(Market(spark, data_dir, settings))


def _run_normality_tests(market: Market) -> DataFrame:
    settings = market.settings
    comparisons = _build_comparisons(market.settings)
    required_cols = {
        name
        for comparison in comparisons
        for name in (comparison.value, comparison.split_by)
    } - {"price"}
    memberships = inline(
        array(*(comparison.membership() for comparison in comparisons))
    )
    cohort_values = market.prices_or_null("listing_id", *sorted(required_cols)).select(
        "listing_id", memberships
    )
    checks = shapiro_wilk(
        cohort_values,
        "value",
        "cohort",
        "listing_id",
        settings.normality_sample_size,
        settings.seed,
    )
    cohort_rows = (
        {"cohort": name} for comparison in comparisons for name in comparison.cohorts
    )
    all_cohorts = create_small_dataframe(
        market.spark, cohort_rows, "cohort string"
    ).join(checks, "cohort", "left")
    return all_cohorts.fillna({"n_total": 0, "n_tested": 0, "capped": False})


def normality_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a Shapiro-Wilk test on a seeded, size-capped sample of each of the six cohorts."""
    return _run_normality_tests(Market(spark, data_dir, settings))


def _build_comparison_entry(
    market: Market, comparison: _CohortComparison
) -> dict[str, Any]:
    result = comparison.test(market).drop("n_group").first()
    return {
        "statement": comparison.statement,
        "test": f"Mann-Whitney U, {comparison.alternative}",
        "n": result.n_a + result.n_b,
        "statistic": result.u_statistic,
        "effect_size": result[comparison.headline_effect],
        "effect_measure": comparison.headline_effect,
        "cohorts": comparison.cohorts,
        **result.asDict(),
    }


def _build_area_entry(market: Market) -> dict[str, Any]:
    label = classify_effect_size(
        expr("if(eta_squared < 0, 0, eta_squared)"), ETA_SQUARED_THRESHOLDS
    )
    result, _ = run_concurrently(
        market.spark,
        lambda: _run_area_price_test(market).withColumn("eta_label", label).first(),
        lambda: market.warehouse.write(
            TESTED_AREAS,
            compute_area_medians(market).filter("reliable").drop("reliable"),
        ),
    )
    return {
        "statement": "Prices differ across areas",
        "test": "Kruskal-Wallis H",
        "statistic": result.h_statistic,
        "effect_size": result.eta_squared,
        "effect_measure": "eta_squared",
        **result.asDict(),
        "areas_table": TESTED_AREAS,
    }


def _build_weekend_entry(market: Market) -> dict[str, Any]:
    label = classify_effect_size("cramers_v", CRAMERS_V_THRESHOLDS)
    result = _run_weekend_test(market).withColumn("v_label", label).first()
    return {
        "statement": "Availability depends on the night being a weekend",
        "test": "Chi-square test of independence, with Yates' correction",
        "n": result.n_weekend + result.n_weekday,
        "statistic": result.chi2,
        "effect_size": result.cramers_v,
        "effect_measure": "cramers_v",
        **result.asDict(),
    }


def publish_hypotheses(market: Market) -> list[dict[str, Any]]:
    """Run the five tests and their assumption checks concurrently, and overwrite the JSON report.

    The size and median of each tested area are written to a table referenced in the report.
    """
    checks_by_cohort, *entries = run_concurrently(
        market.spark,
        lambda: {
            row.cohort: row.asDict()
            for row in collect_small(_run_normality_tests(market))
        },
        *(
            partial(_build_comparison_entry, market, comparison)
            for comparison in _build_comparisons(market.settings)
        ),
        partial(_build_area_entry, market),
        partial(_build_weekend_entry, market),
    )
    report = [
        {"hypothesis": f"H{number}", **entry} for number, entry in enumerate(entries, 1)
    ]
    for entry in report:
        if "cohorts" in entry:
            entry["normality_checks"] = [
                checks_by_cohort[cohort] for cohort in entry["cohorts"]
            ]
    market.warehouse.write_json(HYPOTHESIS_REPORT, report)
    return report


def hypothesis_suite(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the five tests on the star schema, publish the report and return one row per test."""
    report = publish_hypotheses(ensure_star_market(Market(spark, data_dir, settings)))
    schema = "hypothesis string, n bigint, statistic double, p_value double, effect_size double"
    return create_small_dataframe(spark, report, schema)
