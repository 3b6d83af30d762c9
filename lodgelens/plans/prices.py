"""Distribution statistics for nightly prices.

A price is valid if it parses and is not the sentinel value. Chart queries also exclude prices at
or above ``Settings.chart_price_cap``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, try_divide, when

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.labels import floor_to_multiple, floor_to_power_of_two
from lodgelens.operators import quantiles
from lodgelens.operators.intervals import (
    bootstrap_median_intervals,
    mean_confidence_intervals,
)
from lodgelens.operators.ordering import with_row_number
from lodgelens.operators.summaries import (
    compute_histogram,
    summarise_skewness,
    value_counts,
)
from lodgelens.plans.market import Market

_HISTOGRAM_BINS = {"price": 60, "portfolio_size": 50, "rating": 40}
_DENSITY_PRICE_STEP = 50


def price_by_room_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank room types by median price and include the overall market median."""
    prices = Market(spark, data_dir, settings).chart_prices("room_type")
    summary = quantiles.summarize_with_overall(prices, "price", "room_type")
    room_types = summary.filter("room_type IS NOT NULL")
    return with_row_number(
        room_types, [desc("median"), "room_type"], "position"
    ).selectExpr(
        "room_type",
        "n AS n_listings",
        "median AS median_price",
        "mean AS mean_price",
        "int(position) AS position",
        "overall_median",
    )


def price_boxes(market: Market) -> DataFrame:
    """Compute box plot statistics by room type for prices below the chart cap."""
    prices = market.chart_prices("room_type").filter("room_type IS NOT NULL")
    return quantiles.box_plot_summary(prices, "price", ["room_type"])


def price_box_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return price quartiles, whiskers and outlier counts by room type."""
    return price_boxes(Market(spark, data_dir, settings))


def price_outlier_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return listings whose valid price is outside the IQR fences for their room type.

    Prices at or above the chart cap do not affect the fences but are still checked against them.
    Price per guest helps distinguish data errors from, say, a dormitory listed as a shared room.
    """
    market = Market(spark, data_dir, settings)
    prices = market.prices("id", "room_type", "accommodates").filter(
        "room_type IS NOT NULL"
    )
    chart_prices = market.chart_prices("room_type")
    price_per_guest = try_divide("price", "accommodates").alias("price_per_guest")
    return quantiles.find_outliers(
        prices, "price", ["room_type"], plotted=chart_prices
    ).select("id", "room_type", "price", "lower_fence", "upper_fence", price_per_guest)


def price_skew_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise price spread and raw versus log skewness, which motivates modelling log price."""
    prices = Market(spark, data_dir, settings).prices("room_type")
    summary = summarise_skewness(prices, "price", "room_type", overall_label="(all)")
    statistics = ("mean", "std", "skew", "skew_log")
    return summary.withColumnsRenamed({name: f"{name}_price" for name in statistics})


def price_midranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all valid prices in the market, assigning ties their average rank."""
    ranked = quantiles.with_midranks(
        Market(spark, data_dir, settings).prices("id"), "price"
    )
    return ranked.select("id", "price", "n_tied", "midrank")


def histograms(market: Market) -> DataFrame:
    """Return the price, portfolio size and rating histograms in one table keyed by ``measure``."""
    measures = {
        "price": market.chart_prices(),
        "portfolio_size": market.portfolios().select("n_listings"),
        "rating": market.facts("review_scores_rating"),
    }
    tagged = (
        df.toDF("value").withColumn("measure", lit(name))
        for name, df in measures.items()
    )
    bins = coalesce(
        *(when(col("measure") == name, n) for name, n in _HISTOGRAM_BINS.items())
    )
    return compute_histogram(
        reduce(DataFrame.union, tagged), "value", bins, ["measure"]
    )


def distribution_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute equal-width histograms of nightly price, listings per host and rating."""
    return histograms(Market(spark, data_dir, settings))


def review_price_grid(market: Market) -> DataFrame:
    """Count rated listings by power-of-two review count bin and fixed-width price bin."""
    listings = market.chart_prices("number_of_reviews", "review_scores_rating")
    reviewed = listings.dropna(subset="review_scores_rating").filter(
        "number_of_reviews >= 1"
    )
    binned = reviewed.select(
        floor_to_power_of_two("number_of_reviews").alias("reviews_from"),
        floor_to_multiple("price", _DENSITY_PRICE_STEP).alias("price_from"),
    )
    return value_counts(binned, binned.columns, "n_listings")


def reviews_price_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a 2D histogram of rated listings by review count (log scale) and price."""
    return review_price_grid(Market(spark, data_dir, settings))


def compute_mean_price_ci(market: Market) -> DataFrame:
    """Compute the mean price and its confidence interval for each room type."""
    prices = market.prices("room_type").filter("room_type IS NOT NULL")
    intervals = mean_confidence_intervals(
        prices, "price", ["room_type"], market.settings.confidence
    )
    return intervals.withColumnRenamed("mean", "mean_price")


def mean_price_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a Student's t confidence interval for the mean price of each room type."""
    return compute_mean_price_ci(Market(spark, data_dir, settings))


def compute_median_price_ci(market: Market) -> DataFrame:
    """Compute the median price and its bootstrap confidence interval for each room type."""
    intervals = bootstrap_median_intervals(
        market.prices("room_type"),
        "price",
        "room_type",
        confidence=market.settings.confidence,
        resamples=market.settings.bootstrap_resamples,
        seed=market.settings.seed,
    )
    return intervals.withColumnRenamed("median", "median_price")


def median_price_bootstrap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a seeded bootstrap confidence interval for the median price of each room type."""
    return compute_median_price_ci(Market(spark, data_dir, settings))
