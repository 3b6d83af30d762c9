"""DuckDB reference queries for the ``areas`` jobs that can be expressed in SQL."""

from lodgelens.plans.market_sql import (
    BOUNDARY_FEATURES,
    WITH_LISTINGS,
    count_where,
    nan_to_null,
)

PARKING_BY_NEIGHBOURHOOD = f"""
SELECT neighbourhood_cleansed, count(*) AS n_listings,
    {count_where("amenities ILIKE '%parking%'")} / count(*) AS parking_share
FROM listings WHERE neighbourhood_cleansed IS NOT NULL GROUP BY ALL
"""

NEIGHBOURHOOD_MEDIAN_PRICES = f"""{WITH_LISTINGS}
SELECT neighbourhood_name, count(*) AS n_listings,
    CASE WHEN count(*) >= 10 THEN median(price) END AS median_price, count(*) >= 10 AS reliable
FROM located GROUP BY neighbourhood_name
"""

TOP_NEIGHBOURHOODS_BY_PRICE = f"""
SELECT (row_number() OVER (ORDER BY median_price DESC, neighbourhood_name))::INTEGER AS position,
    neighbourhood_name, n_listings, median_price
FROM ({NEIGHBOURHOOD_MEDIAN_PRICES}) WHERE reliable QUALIFY position <= 5
"""

NEIGHBOURHOOD_PRICE_MAP = f"""
SELECT file_name, position, neighbourhood, n_listings, reliable, median_price, geometry
FROM {BOUNDARY_FEATURES}
LEFT JOIN ({NEIGHBOURHOOD_MEDIAN_PRICES}) ON neighbourhood = neighbourhood_name
"""

NEIGHBOURHOOD_CAPACITY_VS_OVERALL = """
SELECT neighbourhood_cleansed AS neighbourhood_name, count(accommodates) AS n_listings,
    avg(accommodates) AS mean_accommodates, overall_mean,
    avg(accommodates) - overall_mean AS difference
FROM (SELECT *, avg(accommodates) OVER () AS overall_mean FROM listings)
WHERE neighbourhood_cleansed IN (SELECT neighbourhood FROM neighbourhoods)
GROUP BY neighbourhood_cleansed, overall_mean HAVING count(accommodates) >= 10
"""

NEIGHBOURHOOD_REVENUE = f"""{WITH_LISTINGS}
SELECT neighbourhood_name, count(*) AS n_listings, avg(estimated_occupancy_l365d) AS mean_nights,
    sum(revenue) AS total_revenue,
    CASE WHEN count(*) >= 10 THEN median(revenue) END AS median_revenue
FROM (SELECT *, {nan_to_null("estimated_revenue_l365d")} AS revenue FROM located)
GROUP BY neighbourhood_name
"""

PARKING_EXTREME_NEIGHBOURHOODS = f"""
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY parking_share, neighbourhood_cleansed) AS lowest,
        count(*) OVER () + 1 - lowest AS highest
    FROM ({PARKING_BY_NEIGHBOURHOOD})
)
SELECT side, place::INTEGER AS position, neighbourhood_cleansed, n_listings, parking_share
FROM (UNPIVOT ordered ON lowest, highest INTO NAME side VALUE place) WHERE place <= 5
"""

PARKING_VS_AREA_PRICE = f"""
WITH ranked AS (
    SELECT neighbourhood_name, shares.n_listings, parking_share, median_price,
        rank() OVER by_share + count(*) OVER by_share AS share_rank,
        rank() OVER by_price + count(*) OVER by_price AS price_rank
    FROM ({PARKING_BY_NEIGHBOURHOOD}) AS shares
    JOIN ({NEIGHBOURHOOD_MEDIAN_PRICES}) ON neighbourhood_cleansed = neighbourhood_name
    WHERE reliable
    WINDOW by_share AS (ORDER BY parking_share), by_price AS (ORDER BY median_price)
)
SELECT neighbourhood_name, n_listings, parking_share, median_price,
    (SELECT nullif(corr(share_rank, price_rank), 'NaN') FROM ranked) AS rho
FROM ranked
"""
