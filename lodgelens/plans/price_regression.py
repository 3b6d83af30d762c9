"""Price drivers: Spearman correlations and an OLS regression of log price on listing features.

The regression uses listings with a positive valid price and no missing predictors. Room type is
dummy-encoded, with the first type in code-point order as the reference level.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.columns import nan_to_null
from lodgelens.operators import regression
from lodgelens.operators.correlation import to_correlation_matrix, spearman
from lodgelens.operators.residuals import residual_diagnostics
from lodgelens.operators.summaries import build_filter_funnel
from lodgelens.plans.market import Market
from lodgelens.plans.prices import compute_mean_price_ci, compute_median_price_ci
from lodgelens.plans.star_schema import ensure_fact_market
from lodgelens.session import run_concurrently, create_small_dataframe

INTERVALS_REPORT = "ci_by_room_type.csv"
CORRELATION_REPORT = "correlation_matrix.csv"
REGRESSION_REPORT = "regression_results.json"

TRAITS = (
    "accommodates",
    "bedrooms",
    "bathrooms",
    "minimum_nights",
    "review_scores_rating",
)
PREDICTORS = (*TRAITS, "host_is_superhost")


def _select_complete_cases(market: Market) -> DataFrame:
    listings = (
        market.prices("listing_id", "room_type", *PREDICTORS)
        .filter("price > 0")
        .dropna()
    )
    casts = (f"double({name}) AS {name}" for name in PREDICTORS)
    return listings.selectExpr(
        "listing_id AS id", "ln(price) AS log_price", *casts, "room_type"
    )


def _fit_ols(market: Market) -> regression.LinearFit:
    df = _select_complete_cases(market)
    max_levels = market.settings.max_category_levels
    return regression.fit_least_squares(
        df, "log_price", PREDICTORS, {"room_type": "room"}, max_levels
    )


def _build_coefficient_table(
    fit: regression.LinearFit, settings: Settings
) -> DataFrame:
    high_vif = col("vif") > settings.high_vif_above
    return fit.coefficients(settings.confidence).withColumn("high_vif", high_vif)


def _compute_diagnostics(fit: regression.LinearFit) -> DataFrame:
    diagnostics = residual_diagnostics(fit.rows, fit.residual(), order_by="id")
    return diagnostics.withColumn(
        "condition_number", lit(fit.condition_number()).cast("double")
    )


def _compute_correlations(market: Market) -> DataFrame:
    return spearman(market.prices(*TRAITS), ["price", *TRAITS])


def spearman_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute pairwise Spearman correlations of price and five features over complete cases."""
    return _compute_correlations(Market(spark, data_dir, settings))


def regression_sample_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the listings dropped by each regression sample filter, in the order applied."""
    columns = ("price", "price_is_sentinel", "room_type", *PREDICTORS)
    filters = {
        "readable_price": isnotnull("price"),
        "not_the_placeholder": ~col("price_is_sentinel"),
        "positive_price": col("price") > 0,
        **{f"has_{name}": nan_to_null(name).isNotNull() for name in PREDICTORS},
        "has_room_type": isnotnull("room_type"),
    }
    return build_filter_funnel(
        Market(spark, data_dir, settings).facts(*columns), filters
    )


def regression_design_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return log price and the design matrix: intercept, predictors and room type dummies."""
    df = _select_complete_cases(Market(spark, data_dir, settings))
    levels = regression.get_category_levels(
        df, "room_type", settings.max_category_levels
    )
    dummies = array(
        *(regression.encode_dummy("room_type", level) for level in levels[1:])
    )
    return df.select(
        "id",
        "log_price",
        lit(1.0).alias(regression.INTERCEPT),
        *PREDICTORS,
        dummies.cast("array<double>").alias("room_dummies"),
    )


def ols_coefficients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each coefficient with its standard error, t-test and confidence interval."""
    return (
        _fit_ols(Market(spark, data_dir, settings))
        .coefficients(settings.confidence)
        .drop("vif")
    )


def ols_fit_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return goodness-of-fit statistics: R-squared, the overall F-test and information criteria."""
    return _fit_ols(Market(spark, data_dir, settings)).summary()


def ols_residual_diagnostics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report residual normality, autocorrelation in id order and the condition number."""
    return _compute_diagnostics(_fit_ols(Market(spark, data_dir, settings)))


def ols_variance_inflation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the variance inflation factor (VIF) of each predictor and flag high values."""
    terms = _build_coefficient_table(
        _fit_ols(Market(spark, data_dir, settings)), settings
    )
    return terms.filter(col("term") != regression.INTERCEPT).select(
        "term", "vif", "high_vif"
    )


def linear_price_contributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each fitted log price into the mean log price plus one contribution per term."""
    fit = _fit_ols(Market(spark, data_dir, settings))
    contributions = (
        struct(lit(term).alias("term"), contribution.alias("contribution"))
        for term, contribution in fit.contributions().items()
    )
    predictions = fit.rows.withColumns(
        {"base_value": lit(fit.target_mean), "prediction": fit.prediction()}
    )
    return predictions.select(
        "id", inline(array(*contributions)), "base_value", "prediction"
    )


def ols_listing_influence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return influence measures for each listing: leverage, residual and Cook's distance."""
    fit = _fit_ols(Market(spark, data_dir, settings))
    return fit.influence().drop(*(name for name in fit.rows.columns if name != "id"))


def _build_interval_table(market: Market) -> DataFrame:
    means = compute_mean_price_ci(market).withColumnsRenamed(
        {"ci_lower": "ci_mean_lower", "ci_upper": "ci_mean_upper"}
    )
    medians = compute_median_price_ci(market).withColumnsRenamed(
        {
            "ci_lower": "ci_median_lower_bootstrap",
            "ci_upper": "ci_median_upper_bootstrap",
        }
    )
    table = means.join(medians.drop("n"), "room_type")
    rounded = {
        name: F.round(name, 2)
        for name, data_type in table.dtypes
        if data_type == "double"
    }
    return table.withColumns(rounded).orderBy("room_type")


def _collect_regression_results(market: Market) -> dict[str, Any]:
    fit = _fit_ols(market)
    terms = _build_coefficient_table(fit, market.settings).withColumnRenamed(
        "estimate", "coefficient"
    )
    return {
        "fit": fit.summary().first().asDict(),
        "terms": [row.asDict() for row in terms.collect()],
        "residuals": _compute_diagnostics(fit).first().asDict(),
    }


def publish_regression(market: Market) -> dict[str, Any]:
    """Overwrite the interval, correlation and regression reports; return the regression results."""
    warehouse = market.warehouse
    results, _, _ = run_concurrently(
        market.spark,
        lambda: _collect_regression_results(market),
        lambda: warehouse.write_csv(INTERVALS_REPORT, _build_interval_table(market)),
        lambda: warehouse.write_csv(
            CORRELATION_REPORT,
            to_correlation_matrix(_compute_correlations(market), ["price", *TRAITS]),
        ),
    )
    warehouse.write_json(REGRESSION_REPORT, results)
    return results


def regression_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish price intervals, rank correlations and the regression; return one row per term.

    Reads the stored listing fact table, materialising its measures first if it is missing or stale.
    """
    results = publish_regression(ensure_fact_market(Market(spark, data_dir, settings)))
    return create_small_dataframe(
        spark,
        (results["fit"] | term for term in results["terms"]),
        "term string, coefficient double, p_value double, vif double, high_vif boolean,"
        " n_obs bigint, r_squared double, adj_r_squared double",
    )
