"""Cleaning steps, validation rules and warehouse column definitions for listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull

from lodgelens.config import Limits, Settings
from lodgelens.functions.columns import nan_to_null
from lodgelens.functions.labels import has_keyword, is_close, keyword_bucket
from lodgelens.functions.parsing import (
    first_number,
    parse_flag,
    parse_iso_date,
    parse_money,
    parse_percentage,
)
from lodgelens.operators.cleaning import (
    Derivation,
    apply_derivations,
    in_place_derivations,
)
from lodgelens.operators.validation import ValidationRule

# Columns exported as strings, grouped by the type they are parsed into.
DATE_COLUMNS = (
    "host_since",
    "first_review",
    "last_review",
    "last_scraped",
    "calendar_last_scraped",
)
RATE_COLUMNS = ("host_response_rate", "host_acceptance_rate")
FLAG_COLUMNS = (
    "host_is_superhost",
    "host_has_profile_pic",
    "host_identity_verified",
    "has_availability",
    "instant_bookable",
)
# Columns that are empty or contain no meaningful values.
UNUSABLE_COLUMNS = ("neighbourhood", "neighbourhood_group_cleansed", "calendar_updated")

# Keywords for each property category. The first matching category takes precedence.
PROPERTY_CATEGORIES = {
    "Hotel/B&B": ("hotel", "bnb", "bed and breakfast"),
    "Private room": ("private room",),
    "Shared room": ("shared room",),
    "Entire place": ("entire",),
}

# Values of room_type in the source data.
ENTIRE_HOME = "Entire home/apt"
HOTEL_ROOM = "Hotel room"
PRIVATE_ROOM = "Private room"
SHARED_ROOM = "Shared room"

HOST_ATTRIBUTES = (
    "host_name",
    "host_since",
    "host_location",
    "host_response_time",
    "host_response_rate",
    "host_acceptance_rate",
    "host_is_superhost",
    "host_listings_count",
    "host_identity_verified",
)

# Columns of the listing fact table that follow its three keys. FACT_SOURCES maps renamed columns
# to their cleaned source columns.
FACT_MEASURES = (
    "room_type",
    "property_category",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "bathroom_is_shared",
    "price",
    "price_is_sentinel",
    "minimum_nights",
    "maximum_nights",
    "availability_365",
    "number_of_reviews",
    "number_of_reviews_ltm",
    "review_scores_rating",
    "review_scores_cleanliness",
    "review_scores_location",
    "review_scores_value",
    "estimated_occupancy_l365d",
    "estimated_revenue_l365d",
    "host_is_superhost",
    "instant_bookable",
    "has_reviews",
    "license_disclosed",
    "first_review",
    "last_review",
    "host_since",
)
FACT_SOURCES = {
    "listing_id": "id",
    "neighbourhood_name": "neighbourhood_cleansed",
    "bathrooms": "bathrooms_filled",
    "price": "price_clean",
}


def property_category(property_type: Column) -> Column:
    return keyword_bucket(property_type, PROPERTY_CATEGORIES, default="Other")


def _fill_bathrooms(number: Column, text: Column) -> Column:
    return coalesce(nan_to_null(number), first_number(text))


def build_cleaning_steps(settings: Settings) -> dict[str, Derivation]:
    """Return the derivation of each column that cleaning adds or replaces, keyed by name."""

    def is_sentinel(price: Column) -> Column:
        return is_close(parse_money(price), settings.sentinel_price)

    steps = [
        *in_place_derivations(parse_iso_date, DATE_COLUMNS),
        *in_place_derivations(parse_percentage, RATE_COLUMNS),
        *in_place_derivations(parse_flag, FLAG_COLUMNS),
        Derivation("price_clean", ("price",), parse_money),
        Derivation("price_is_sentinel", ("price",), is_sentinel),
        Derivation(
            "bathrooms_filled", ("bathrooms", "bathrooms_text"), _fill_bathrooms
        ),
        Derivation(
            "bathroom_is_shared",
            ("bathrooms_text",),
            lambda c: has_keyword(c, "shared"),
        ),
        Derivation("property_category", ("property_type",), property_category),
        Derivation(
            "has_reviews", ("first_review",), lambda c: parse_iso_date(c).isNotNull()
        ),
        Derivation("license_disclosed", ("license",), isnotnull),
    ]
    return {step.name: step for step in steps}


def apply_cleaning_steps(listings_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse and standardise listings and add derived flags, without dropping or shuffling rows."""
    return apply_derivations(listings_df, build_cleaning_steps(settings).values()).drop(
        *UNUSABLE_COLUMNS
    )


def build_validation_rules(limits: Limits) -> list[ValidationRule]:
    """Build the domain validation rules for raw listings. Only coordinates must be non-null."""

    def out_of_range(bounds: tuple[float, float]):
        return lambda degrees: ~degrees.between(*bounds)

    rules = [
        ValidationRule(
            "negative_price",
            "price",
            lambda price: parse_money(price) < limits.price_min,
        ),
        ValidationRule(
            "invalid_latitude",
            "latitude",
            out_of_range(limits.latitude_range),
            null_breaks=True,
        ),
        ValidationRule(
            "invalid_longitude",
            "longitude",
            out_of_range(limits.longitude_range),
            null_breaks=True,
        ),
        ValidationRule(
            "min_nights_below_floor",
            "minimum_nights",
            lambda n: n < limits.min_nights_floor,
        ),
    ]
    if limits.price_max is not None:
        max_price = limits.price_max
        rules.append(
            ValidationRule(
                "price_above_ceiling", "price", lambda p: parse_money(p) > max_price
            )
        )
    return rules
