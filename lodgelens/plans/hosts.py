"""Host concentration, host segmentation and guest rating metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.columns import nan_to_null
from lodgelens.functions.parsing import parse_string_list
from lodgelens.operators import summaries
from lodgelens.operators.dimensions import first_non_null
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ordering import top_k
from lodgelens.operators.quantiles import (
    COUNT_COL,
    VALUE_COL,
    box_plot_summary,
    with_cumulative_counts,
    median,
)
from lodgelens.plans.market import Market
from lodgelens.session import materialize
from lodgelens.sources.schemas import LISTINGS

SCORE_COLUMNS = tuple(
    name for name in LISTINGS.columns if name.startswith("review_scores_")
)

_RATING = "review_scores_rating"
_TOP_HOSTS = 10


def portfolio_curve(market: Market) -> DataFrame:
    """Rank hosts by portfolio size and add cumulative listing counts."""
    curve = summaries.compute_cumulative_share(
        market.portfolios(), "host_id", "n_listings"
    )
    return curve.withColumnRenamed("cum_size", "cum_listings")


def host_portfolio_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all hosts by descending portfolio size, with their cumulative share of listings."""
    return portfolio_curve(Market(spark, data_dir, settings))


def compute_supply_concentration(market: Market) -> DataFrame:
    """Return a one-row summary of single-listing hosts and the top 10% of hosts by size."""
    return summaries.compute_concentration(
        market.portfolios(), "n_listings", top_percent=10
    ).selectExpr(
        "n_owners AS n_hosts",
        "n_single AS n_single_hosts",
        "pct_single AS pct_single_hosts",
        "n_top AS n_top_hosts",
        "top_share_pct",
    )


def host_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure supply concentration: single-listing hosts and the top decile's listing share."""
    return compute_supply_concentration(Market(spark, data_dir, settings))


def top_hosts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten hosts by listing count, with the first non-null name by listing ID."""
    listings_with_host = Market(spark, data_dir, settings).listings.filter(
        "host_id IS NOT NULL"
    )
    hosts = listings_with_host.groupBy("host_id").agg(
        first_non_null("host_name", "id").alias("host_name"),
        count("*").alias("n_listings"),
    )
    return top_k(hosts, [desc("n_listings"), "host_id"], _TOP_HOSTS)


def host_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return host and listing counts, median price and mean rating per host segment.

    A host is ``casual`` with one listing, ``multi_unit`` if two listings share their coordinates,
    and ``multi_site`` otherwise.
    """
    market = Market(spark, data_dir, settings)
    multi_listing_hosts = materialize(_segment_multi_listing_hosts(market.listings))
    listings_with_host = market.prices_or_null("id", "host_id", _RATING).filter(
        "host_id IS NOT NULL"
    )
    listings = lookup_join(listings_with_host, multi_listing_hosts, "host_id").fillna(
        "casual", "segment"
    )
    # Keep unpriced listings (null value, zero count) so they contribute to the other metrics.
    price_counts = listings.groupBy("segment", col("price").alias(VALUE_COL)).agg(
        count("price").alias(COUNT_COL),
        expr("count_if(id = coalesce(first_listing, id)) AS n_hosts"),
        count("*").alias("n_listings"),
        count(nan_to_null(_RATING)).alias("n_rated"),
        F.sum(nan_to_null(_RATING)).alias("rating_sum"),
    )
    by_segment = with_cumulative_counts(price_counts, ["segment"]).groupBy("segment")
    return by_segment.agg(
        F.sum("n_hosts").alias("n_hosts"),
        F.sum("n_listings").alias("n_listings"),
        median().alias("median_price"),
        expr("try_divide(sum(rating_sum), sum(n_rated)) AS mean_rating"),
    )


def _segment_multi_listing_hosts(listings: DataFrame) -> DataFrame:
    """Return ``segment`` and ``first_listing`` for each host with multiple listings."""
    coordinates = (nan_to_null(name).alias(name) for name in ("latitude", "longitude"))
    sites = (
        listings.filter("host_id IS NOT NULL")
        .groupBy("host_id", *coordinates)
        .agg(count("*").alias("n"), F.min("id").alias("first_listing"))
    )
    has_shared_site = "any(n > 1 AND latitude IS NOT NULL AND longitude IS NOT NULL)"
    hosts = sites.groupBy("host_id").agg(
        F.sum("n").alias("n"),
        F.min("first_listing").alias("first_listing"),
        expr(f"if({has_shared_site}, 'multi_unit', 'multi_site') AS segment"),
    )
    return hosts.filter("n > 1").drop("n")


def host_verification_methods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the share of listings whose host has been verified by each method."""
    methods = parse_string_list("host_verifications", quote="'")
    prevalence = summaries.compute_item_prevalence(
        Market(spark, data_dir, settings).listings, methods
    )
    return prevalence.withColumnsRenamed({"item": "method", "n": "n_listings"})


def compute_rating_shares(market: Market) -> DataFrame:
    """Return one row with the percentage of rated listings matching each threshold condition."""
    rating = col(_RATING)
    thresholds = {
        "pct_at_least_4_8": rating >= 4.8,
        "pct_at_least_4_5": rating >= 4.5,
        "pct_below_4_0": rating < 4.0,
    }
    shares = summaries.compute_threshold_shares(
        market.facts(_RATING), _RATING, thresholds
    )
    return shares.withColumnRenamed("n", "n_rated")


def rating_threshold_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure rating inflation as the share of rated listings scoring >= 4.8, >= 4.5 and < 4.0."""
    return compute_rating_shares(Market(spark, data_dir, settings))


def review_score_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return box plot statistics to compare the spread of the overall rating and sub-scores."""
    scores = Market(spark, data_dir, settings).facts(*SCORE_COLUMNS)
    return box_plot_summary(
        scores.unpivot([], None, "score", "value"), "value", ["score"]
    )


def rating_by_superhost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the mean rating per host status (superhost, regular, unknown) to the overall mean."""
    facts = Market(spark, data_dir, settings).facts("host_is_superhost", _RATING)
    is_superhost = col("host_is_superhost")
    status = (
        when(is_superhost, "superhost")
        .when(~is_superhost, "regular")
        .otherwise("unknown")
    )
    with_status = facts.withColumn("host_status", status)
    means = summaries.compare_means_to_overall(with_status, _RATING, "host_status")
    return means.withColumnsRenamed({"n": "n_rated", "mean": "mean_rating"})
