"""DuckDB equivalents of the ``star_schema`` queries."""

from lodgelens.plans.listing_rules import HOST_ATTRIBUTES
from lodgelens.plans.market_sql import WITH_LISTINGS, season

_FIRST_VALUES = ", ".join(
    f"first({name} ORDER BY id) FILTER (WHERE {name} IS NOT NULL) AS {name}"
    for name in HOST_ATTRIBUTES
)

DIM_NEIGHBOURHOOD = """
SELECT row_number() OVER (ORDER BY neighbourhood) AS neighbourhood_key,
    neighbourhood AS neighbourhood_name, neighbourhood_group
FROM (SELECT DISTINCT * FROM neighbourhoods)
"""

DIM_HOST = f"""{WITH_LISTINGS}
SELECT row_number() OVER (ORDER BY host_id) AS host_key, host_id, {_FIRST_VALUES}
FROM cleaned WHERE host_id IS NOT NULL GROUP BY host_id
"""

DIM_DATE = f"""
SELECT DISTINCT date AS date_key, year(date) AS year, month(date) AS month,
    dayofweek(date) AS day_of_week, isodow(date) >= 6 AS is_weekend, {season("date")} AS season,
    month(date) = 8 AS is_festival_month
FROM listing_calendar
"""

FACT_LISTING = f"""{WITH_LISTINGS},
hosts AS (SELECT host_id, row_number() OVER (ORDER BY host_id) AS host_key FROM portfolios)
SELECT id AS listing_id, host_key, neighbourhood_key, room_type, property_category, accommodates,
    bedrooms, bathrooms_filled AS bathrooms, bathroom_is_shared, price_clean AS price,
    price_is_sentinel, minimum_nights, maximum_nights, availability_365, number_of_reviews,
    number_of_reviews_ltm, review_scores_rating, review_scores_cleanliness, review_scores_location,
    review_scores_value, estimated_occupancy_l365d, estimated_revenue_l365d, host_is_superhost,
    instant_bookable, has_reviews, license_disclosed, first_review, last_review, host_since
FROM cleaned
LEFT JOIN hosts USING (host_id)
LEFT JOIN ({DIM_NEIGHBOURHOOD}) USING (neighbourhood_name)
"""

STAR_SCHEMA_SIZES = f"""
SELECT 'fact_listing' AS table_name, count(*) AS n_rows, 29 AS n_columns,
    count(*) - count(host_key) AS unmatched_hosts,
    count(*) - count(neighbourhood_key) AS unmatched_neighbourhoods
FROM ({FACT_LISTING})
UNION ALL SELECT 'dim_neighbourhood', count(DISTINCT neighbourhood), 3, NULL, NULL
    FROM neighbourhoods
UNION ALL SELECT 'dim_host', count(DISTINCT host_id), 11, NULL, NULL FROM listings
UNION ALL SELECT 'dim_date', count(DISTINCT date), 7, NULL, NULL FROM listing_calendar
"""
