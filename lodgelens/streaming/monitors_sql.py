"""DuckDB reference queries for the ``monitors`` tables after all input has been processed."""

from lodgelens.plans.market_sql import WITH_LISTINGS, count_where, percent_where

DAILY_AVAILABILITY = f"""
SELECT date AS date_key, {count_where("available")} AS n_available, count(*) AS n_total,
    {percent_where("available")} AS pct_available
FROM listing_calendar GROUP BY date
"""

CHECKED_LISTINGS = f"""{WITH_LISTINGS}
SELECT id, price_clean, price_is_sentinel, (price_clean < 0) IS TRUE AS negative_price,
    (abs(latitude) <= 90) IS NOT TRUE AS invalid_latitude,
    (abs(longitude) <= 180) IS NOT TRUE AS invalid_longitude,
    (minimum_nights < 1) IS TRUE AS min_nights_below_floor
FROM cleaned
"""

REVIEW_ACTIVITY = """
SELECT listing_id, count(DISTINCT id) AS n_reviews, min(date) AS first_review,
    max(date) AS last_review
FROM reviews GROUP BY listing_id
"""
