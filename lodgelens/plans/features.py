"""Amenity parsing and feature engineering for the price models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.parsing import parse_string_list
from lodgelens.operators.regression import encode_dummy
from lodgelens.operators.summaries import (
    compute_item_prevalence,
    select_high_variance_items,
)
from lodgelens.plans.listing_rules import HOTEL_ROOM, PRIVATE_ROOM, SHARED_ROOM
from lodgelens.plans.market import FactMarket, Market
from lodgelens.plans.price_regression import PREDICTORS

# Maps each amenity flag to the substring that sets it, matched case-insensitively.
AMENITY_KEYWORDS = {
    "has_parking": "parking",
    "has_private_entrance": "private entrance",
    "has_dishwasher": "dishwasher",
    "has_bathtub": "bathtub",
    "has_workspace": "workspace",
    "has_self_check_in": "self check-in",
    "has_balcony": "balcony",
    "has_garden": "garden",
    "has_elevator": "elevator",
    "has_pets": "pets",
}
ROOM_DUMMIES = {
    "room_hotel": HOTEL_ROOM,
    "room_private": PRIVATE_ROOM,
    "room_shared": SHARED_ROOM,
}
INTERACTIONS = {
    "accommodates_x_bathrooms": ("accommodates", "bathrooms"),
    "private_room_x_entrance": ("room_private", "has_private_entrance"),
}
FEATURES = (
    *PREDICTORS,
    *ROOM_DUMMIES,
    *AMENITY_KEYWORDS,
    "amenity_count",
    *INTERACTIONS,
)

# Very common or very rare amenities have too little variance to help predict price.
_PREVALENCE_BAND = (0.2, 0.6)


def _add_amenity_features(listings: DataFrame) -> DataFrame:
    """Add ``amenity_list``, ``amenity_count`` and the keyword flags."""
    # Keywords contain no newlines, so a match cannot span two concatenated entries.
    parsed = listings.withColumn(
        "amenity_list", parse_string_list("amenities")
    ).selectExpr(
        "*",
        "size(amenity_list) AS amenity_count",
        r"lower(array_join(amenity_list, '\n')) AS _entries",
    )
    flag_exprs = (
        f"contains(_entries, '{keyword}') AS {name}"
        for name, keyword in AMENITY_KEYWORDS.items()
    )
    return parsed.selectExpr("* EXCEPT (amenities, _entries)", *flag_exprs)


def build_listing_features(market: Market, *raw_cols: str) -> DataFrame:
    """Return ``id``, ``room_type``, valid ``price`` and ``FEATURES`` per listing, keeping nulls.

    ``in_training`` flags listings with a positive price and non-null bedrooms and bathrooms. Reads
    from ``fact_listing`` if it is up to date. ``raw_cols`` are passed through unchanged.
    """
    if market.has_current("fact_listing"):
        fact = market.warehouse.read("fact_listing").withColumnRenamed(
            "listing_id", "id"
        )
        raw_listings = market.listings.select("id", "amenities", *raw_cols)
        market = FactMarket(market, fact.join(raw_listings, "id"))
    facts = market.prices_or_null(
        "id", "room_type", "amenities", *PREDICTORS, *raw_cols
    )
    room_dummies = {
        name: encode_dummy("room_type", level) for name, level in ROOM_DUMMIES.items()
    }
    cast_exprs = (
        f"nanvl(double({name}), NULL) AS {name}"
        for name in FEATURES
        if name not in INTERACTIONS
    )
    return (
        _add_amenity_features(facts)
        .withColumns(room_dummies)
        .selectExpr("id", "room_type", "price", *cast_exprs, *raw_cols)
        .selectExpr(
            "*",
            *(f"{a} * {b} AS {name}" for name, (a, b) in INTERACTIONS.items()),
            "(price > 0 AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL) IS TRUE AS in_training",
        )
    )


def build_training_set(market: Market, *raw_cols: str) -> DataFrame:
    """Return the training listings with the target column ``log_price``."""
    training_df = (
        build_listing_features(market, *raw_cols)
        .filter("in_training")
        .drop("in_training")
    )
    return training_df.withColumn("log_price", log("price"))


def amenity_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each listing's amenity list, count and ten flags. Unparseable text counts as empty."""
    return _add_amenity_features(
        Market(spark, data_dir, settings).facts("id", "amenities")
    )


def amenity_prevalence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each amenity's prevalence and flag ten high-variance candidate features."""
    listings = Market(spark, data_dir, settings).listings
    prevalence = compute_item_prevalence(listings, parse_string_list("amenities"))
    flagged = select_high_variance_items(
        prevalence, *_PREVALENCE_BAND, k=len(AMENITY_KEYWORDS)
    )
    return flagged.withColumnsRenamed({"item": "amenity", "n": "n_listings"})


def price_feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the log-price target and the 22 features for each listing in the training set."""
    return build_training_set(Market(spark, data_dir, settings)).select(
        "id", "log_price", *FEATURES
    )
