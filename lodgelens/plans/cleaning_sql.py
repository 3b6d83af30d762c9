"""DuckDB reference queries for the ``cleaning`` jobs."""

from lodgelens.plans.listing_rules import DATE_COLUMNS, FLAG_COLUMNS, RATE_COLUMNS
from lodgelens.plans.market_sql import WITH_LISTINGS, count_where

CLEAN_LISTINGS = f"""{WITH_LISTINGS}
SELECT id, price_clean, price_is_sentinel, host_since, first_review, last_review, last_scraped,
    calendar_last_scraped, host_response_rate, host_acceptance_rate, host_is_superhost,
    host_has_profile_pic, host_identity_verified, has_availability, instant_bookable,
    bathrooms_filled, bathroom_is_shared, property_category, has_reviews, license_disclosed
FROM cleaned
"""

CLEANING_AUDIT = WITH_LISTINGS + "\nUNION ALL\n".join(
    f"""
    SELECT '{raw_col}' AS column_name, (SELECT count(*) - count({raw_col}) FROM listings) AS n_null_before,
        count(*) - count({clean_col}) AS n_null_after, {count_where(is_sentinel)} AS n_sentinel
    FROM cleaned"""
    for raw_col, clean_col, is_sentinel in (
        ("price", "price_clean", "price_is_sentinel"),
        ("bathrooms", "bathrooms_filled", "false"),
        *(
            (name, name, "false")
            for name in (*DATE_COLUMNS, *RATE_COLUMNS, *FLAG_COLUMNS)
        ),
    )
)

PROPERTY_TYPE_BUCKETS = f"""{WITH_LISTINGS}
SELECT *, (sum(n_listings) OVER (PARTITION BY property_category))::BIGINT AS category_listings
FROM (
    SELECT coalesce(property_type, '(none)') AS property_type, property_category,
        count(*) AS n_listings
    FROM cleaned GROUP BY ALL
)
"""
