"""Price, capacity, revenue and parking statistics by area.

Unless a job says otherwise, areas are matched to the lookup table by exact name. An area needs at
least ``Settings.min_group_size`` listings to be reliable; below that, one outlier can skew a ranking.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.columns import nan_to_null
from lodgelens.functions.labels import has_keyword
from lodgelens.operators import quantiles
from lodgelens.operators.correlation import spearman
from lodgelens.operators.joins import join_group_summary
from lodgelens.operators.ordering import top_and_bottom_k, top_k
from lodgelens.operators.quantiles import COUNT_COL, VALUE_COL
from lodgelens.operators.summaries import (
    compute_flag_share,
    mask_small_groups,
    compare_means_to_overall,
)
from lodgelens.plans.market import AREA, Market
from lodgelens.session import materialize

logger = logging.getLogger(__name__)

_TOP_AREAS = 5


def compute_area_medians(market: Market) -> DataFrame:
    """Return ``n_listings``, ``reliable`` and ``median_price`` (if reliable) per area with a valid price."""
    summary = quantiles.summarize(market.prices(AREA), "price", [AREA])
    medians = summary.selectExpr(AREA, "n AS n_listings", "median AS median_price")
    return mask_small_groups(
        medians, "n_listings", "median_price", market.settings.min_group_size
    )


def neighbourhood_median_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each priced area's listing count and median price, masking small areas' medians."""
    return compute_area_medians(Market(spark, data_dir, settings))


def dearest_areas(medians: DataFrame) -> DataFrame:
    """Return the most expensive reliable areas from ``compute_area_medians``, breaking ties by name."""
    reliable_areas = medians.filter("reliable").drop("reliable")
    return top_k(reliable_areas, [desc("median_price"), AREA], _TOP_AREAS)


def top_neighbourhoods_by_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top five areas by median price, among those meeting the minimum group size."""
    return dearest_areas(compute_area_medians(Market(spark, data_dir, settings)))


def price_map(market: Market, medians: DataFrame) -> DataFrame:
    """Left join boundaries to the ``compute_area_medians`` output, with nulls where unmatched."""
    boundaries = market.snapshot.boundaries()
    stat_cols = ("n_listings", "reliable", "median_price")
    return boundaries.join(medians, col("neighbourhood") == col(AREA), "left").select(
        "file_name", "position", "neighbourhood", *stat_cols, "geometry"
    )


def count_areas(medians: DataFrame) -> DataFrame:
    """Return one row counting total and unreliable areas in the ``compute_area_medians`` output."""
    return medians.selectExpr(
        "count(*) AS n_areas", "count_if(NOT reliable) AS n_unreliable_areas"
    )


def neighbourhood_price_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every boundary with its area's listing count and median price, joined by name."""
    market = Market(spark, data_dir, settings)
    medians = materialize(compute_area_medians(market))
    logger.info(
        "Of %d priced areas, %d are hidden as unreliable", *count_areas(medians).first()
    )
    return price_map(market, medians)


def neighbourhood_price_quartiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each reliable area's price range and approximate quartiles in a single pass."""
    prices = Market(spark, data_dir, settings).prices(AREA)
    quartiles = quantiles.approximate_quartiles(prices, "price", [AREA])
    reliable_areas = quartiles.filter(col("n") >= settings.min_group_size)
    return reliable_areas.withColumnsRenamed({"min": "min_price", "max": "max_price"})


def neighbourhood_capacity_vs_overall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each reliable area's mean guest capacity to that of all listings, regardless of area."""
    market = Market(spark, data_dir, settings)
    means = compare_means_to_overall(
        market.facts(AREA, "accommodates"), "accommodates", AREA
    )
    reliable_areas = market.in_known_areas(means).filter(
        col("n") >= settings.min_group_size
    )
    return reliable_areas.withColumnsRenamed(
        {"n": "n_listings", "mean": "mean_accommodates"}
    )


def neighbourhood_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute market size per area from the export's annual estimates for validly priced listings.

    Revenue cannot be summed from the calendar because almost all of its prices are missing.
    """
    revenue_col = "estimated_revenue_l365d"
    nights_col = "estimated_occupancy_l365d"
    listings = Market(spark, data_dir, settings).prices(AREA, revenue_col, nights_col)
    # Listings with missing revenue are kept, grouped under a null value with a count of zero.
    frequencies = listings.groupBy(AREA, nan_to_null(revenue_col).alias(VALUE_COL)).agg(
        count(nan_to_null(revenue_col)).alias(COUNT_COL),
        count("*").alias("n_listings"),
        count(nan_to_null(nights_col)).alias("n_estimates"),
        F.sum(nan_to_null(nights_col)).alias("nights"),
    )
    by_area = quantiles.with_cumulative_counts(frequencies, [AREA]).groupBy(AREA)
    area_stats = by_area.agg(
        F.sum("n_listings").alias("n_listings"),
        expr("try_divide(sum(nights), sum(n_estimates)) AS mean_nights"),
        F.sum(col(VALUE_COL) * col(COUNT_COL)).alias("total_revenue"),
        quantiles.median().alias("median_revenue"),
    )
    masked = mask_small_groups(
        area_stats, "n_listings", "median_revenue", settings.min_group_size
    )
    return masked.drop("reliable")


def parking_shares(market: Market) -> DataFrame:
    """Compute the share of raw listings that mention parking, grouped by raw area name."""
    listings_with_area = market.listings.filter("neighbourhood_cleansed IS NOT NULL")
    shares = compute_flag_share(
        listings_with_area,
        has_keyword("amenities", "parking"),
        ["neighbourhood_cleansed"],
    )
    return shares.withColumnsRenamed({"n": "n_listings", "share": "parking_share"})


def parking_by_neighbourhood(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the share of listings whose amenities mention parking for each raw area name."""
    return parking_shares(Market(spark, data_dir, settings))


def parking_extreme_neighbourhoods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the bottom five and top five area names by parking share."""
    shares = materialize(parking_shares(Market(spark, data_dir, settings)))
    return top_and_bottom_k(
        shares, ["parking_share", "neighbourhood_cleansed"], _TOP_AREAS
    )


def parking_vs_area_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each reliable area's parking share and median price, with their Spearman ``rho``.

    A clear correlation means that parking is a proxy for location in the price models.
    """
    market = Market(spark, data_dir, settings)
    medians = (
        compute_area_medians(market).filter("reliable").select(AREA, "median_price")
    )
    shares = parking_shares(market).withColumnRenamed("neighbourhood_cleansed", AREA)
    areas = materialize(shares.join(medians, AREA))
    correlations = spearman(areas, ["parking_share", "median_price"])
    return join_group_summary(
        areas, correlations.filter("variable_a < variable_b").select("rho")
    )
