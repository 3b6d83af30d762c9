"""DuckDB SQL for the headline metrics in ``overview``."""

from lodgelens.plans.market_sql import BOUNDARY_FEATURES, WITH_LISTINGS, percent_where

MARKET_OVERVIEW_REPORT = f"""{WITH_LISTINGS},
areas AS (SELECT count(*) AS n FROM located GROUP BY neighbourhood_name)
SELECT (SELECT median(price) FROM priced WHERE price < 1000) AS median_price,
    (SELECT count(*) FROM portfolios) AS n_hosts,
    (SELECT {percent_where("n_listings = 1")} FROM portfolios) AS pct_single_hosts,
    (SELECT count(*) FROM areas) AS n_areas,
    (SELECT count(*) FROM areas WHERE n < 10) AS n_unreliable_areas,
    (SELECT count(*) FROM {BOUNDARY_FEATURES}) AS n_boundaries,
    (SELECT {percent_where("available")} FROM listing_calendar) AS pct_available,
    (SELECT {percent_where("rating >= 4.5")} FROM cleaned WHERE rating IS NOT NULL) AS pct_rated_4_5
"""
