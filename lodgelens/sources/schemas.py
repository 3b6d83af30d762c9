"""Schemas for a crawl's four datasets: columns in file order, with their Spark types."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Strings that represent null in the listing and neighbourhood exports.
MISSING_TOKENS = ("N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None")


@dataclass(frozen=True)
class Dataset:
    """Schema and CSV parsing options for a source dataset.

    Attributes:
        name: Base name of the dataset's CSV files.
        table: Name of the stored table.
        key: Columns expected to uniquely identify a row.
        columns: Column names in file order, with their types.
        missing_tokens: Strings treated as null, in addition to empty fields.
        multi_line: Whether quoted fields may contain line breaks.
    """

    name: str
    table: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    missing_tokens: tuple[str, ...] = ()
    multi_line: bool = True

    @property
    def raw_table(self) -> str:
        """Name of the warehouse table that holds the ingested exports."""
        return f"{self.name}_raw"

    @property
    def merged_table(self) -> str:
        """Name of the warehouse table that holds the dataset merged with later crawls."""
        return f"{self.name}_merged"


LISTINGS = Dataset(
    name="listings",
    table="listings",
    key=("id",),
    missing_tokens=MISSING_TOKENS,
    columns={
        "id": "bigint",
        "listing_url": "string",
        "scrape_id": "bigint",
        "last_scraped": "string",
        "source": "string",
        "name": "string",
        "description": "string",
        "neighborhood_overview": "string",
        "picture_url": "string",
        "host_id": "bigint",
        "host_url": "string",
        "host_name": "string",
        "host_since": "string",
        "host_location": "string",
        "host_about": "string",
        "host_response_time": "string",
        "host_response_rate": "string",
        "host_acceptance_rate": "string",
        "host_is_superhost": "string",
        "host_thumbnail_url": "string",
        "host_picture_url": "string",
        "host_neighbourhood": "string",
        "host_listings_count": "bigint",
        "host_total_listings_count": "bigint",
        "host_verifications": "string",
        "host_has_profile_pic": "string",
        "host_identity_verified": "string",
        "neighbourhood": "string",
        "neighbourhood_cleansed": "string",
        "neighbourhood_group_cleansed": "string",
        "latitude": "double",
        "longitude": "double",
        "property_type": "string",
        "room_type": "string",
        "accommodates": "bigint",
        "bathrooms": "double",
        "bathrooms_text": "string",
        "bedrooms": "bigint",
        "beds": "bigint",
        "amenities": "string",
        "price": "string",
        "minimum_nights": "bigint",
        "maximum_nights": "bigint",
        "minimum_minimum_nights": "bigint",
        "maximum_minimum_nights": "bigint",
        "minimum_maximum_nights": "bigint",
        "maximum_maximum_nights": "bigint",
        "minimum_nights_avg_ntm": "double",
        "maximum_nights_avg_ntm": "double",
        "calendar_updated": "string",
        "has_availability": "string",
        "availability_30": "bigint",
        "availability_60": "bigint",
        "availability_90": "bigint",
        "availability_365": "bigint",
        "calendar_last_scraped": "string",
        "number_of_reviews": "bigint",
        "number_of_reviews_ltm": "bigint",
        "number_of_reviews_l30d": "bigint",
        "availability_eoy": "bigint",
        "number_of_reviews_ly": "bigint",
        "estimated_occupancy_l365d": "bigint",
        "estimated_revenue_l365d": "double",
        "first_review": "string",
        "last_review": "string",
        "review_scores_rating": "double",
        "review_scores_accuracy": "double",
        "review_scores_cleanliness": "double",
        "review_scores_checkin": "double",
        "review_scores_communication": "double",
        "review_scores_location": "double",
        "review_scores_value": "double",
        "license": "string",
        "instant_bookable": "string",
        "calculated_host_listings_count": "bigint",
        "calculated_host_listings_count_entire_homes": "bigint",
        "calculated_host_listings_count_private_rooms": "bigint",
        "calculated_host_listings_count_shared_rooms": "bigint",
        "reviews_per_month": "double",
    },
)

CALENDAR = Dataset(
    name="calendar",
    table="listing_calendar",
    key=("listing_id", "date"),
    multi_line=False,
    columns={
        "listing_id": "bigint",
        "date": "date",
        "available": "boolean",
        "price": "string",
        "adjusted_price": "string",
        "minimum_nights": "bigint",
        "maximum_nights": "bigint",
    },
)

REVIEWS = Dataset(
    name="reviews",
    table="reviews",
    key=("id",),
    columns={
        "listing_id": "bigint",
        "id": "bigint",
        "date": "date",
        "reviewer_id": "bigint",
        "reviewer_name": "string",
        "comments": "string",
    },
)

NEIGHBOURHOODS = Dataset(
    name="neighbourhoods",
    table="neighbourhoods",
    key=("neighbourhood",),
    missing_tokens=MISSING_TOKENS,
    columns={
        "neighbourhood_group": "string",
        "neighbourhood": "string",
    },
)

DATASETS = (LISTINGS, CALENDAR, REVIEWS, NEIGHBOURHOODS)
