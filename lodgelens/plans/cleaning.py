"""Jobs that clean the listings and audit the results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.columns import nan_to_null
from lodgelens.operators.cleaning import audit_nulls
from lodgelens.operators.joins import join_group_summary
from lodgelens.operators.summaries import value_counts
from lodgelens.plans import listing_rules as rules
from lodgelens.plans.market import Market
from lodgelens.session import materialize

logger = logging.getLogger(__name__)

CLEAN_LISTINGS = "listings_clean"

_RETYPED_COLUMNS = (*rules.DATE_COLUMNS, *rules.RATE_COLUMNS, *rules.FLAG_COLUMNS)
_CLEANED_COLUMNS = (
    "price_clean",
    "price_is_sentinel",
    *_RETYPED_COLUMNS,
    "bathrooms_filled",
    "bathroom_is_shared",
    "property_category",
    "has_reviews",
    "license_disclosed",
)


def store_clean_listings(market: Market) -> DataFrame:
    """Overwrite the ``listings_clean`` table, log cleaning metrics and return its rows."""
    cleaned_df = market.warehouse.write(
        CLEAN_LISTINGS, rules.apply_cleaning_steps(market.listings, market.settings)
    )
    counts = cleaned_df.agg(
        count("*"),
        count_if("price_is_sentinel"),
        count("bathrooms_filled") - count(nan_to_null("bathrooms")),
    )
    logger.info(
        "%d listings in, %d out, with %d placeholder prices and %d bathroom counts read from text",
        market.listings.count(),
        *counts.first(),
    )
    return cleaned_df


def clean_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the typed, standardised listings and return ``id`` with the cleaned columns."""
    cleaned_df = store_clean_listings(Market(spark, data_dir, settings))
    return cleaned_df.select(
        "id", *(name for name in _CLEANED_COLUMNS if name in cleaned_df.columns)
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report null counts per column before and after cleaning, plus the sentinel price count."""
    steps = rules.build_cleaning_steps(settings)
    audit = audit_nulls(
        Market(spark, data_dir, settings).listings,
        [
            steps[name]
            for name in ("price_clean", *_RETYPED_COLUMNS, "bathrooms_filled")
        ],
        flags={"price": steps["price_is_sentinel"].column()},
    )
    return audit.withColumnRenamed("n_flagged", "n_sentinel")


def property_type_buckets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each raw property type with its category and count, to show what maps to Other."""
    listings = Market(spark, data_dir, settings).listings
    property_types = listings.select("property_type").fillna("(none)")
    type_counts = materialize(
        value_counts(property_types, ["property_type"], "n_listings")
    ).select(
        "property_type",
        rules.property_category(col("property_type")).alias("property_category"),
        "n_listings",
    )
    totals = type_counts.groupBy("property_category").agg(
        F.sum("n_listings").alias("category_listings")
    )
    return join_group_summary(type_counts, totals, ["property_category"])
