"""DuckDB SQL equivalents of the ``demand`` queries."""

from lodgelens.plans.market_sql import LISTING_AREAS, WITH_LISTINGS, percent_where

MONTHLY_REVIEW_DEMAND = f"""
SELECT neighbourhood_name, date_trunc('month', date)::DATE AS month_start, count(*) AS n_reviews,
    count(DISTINCT listing_id) AS n_listings, count(DISTINCT reviewer_id) AS n_reviewers
FROM (SELECT DISTINCT * FROM reviews) JOIN {LISTING_AREAS} USING (listing_id) GROUP BY ALL
"""

LISTING_DEMAND_SUMMARY = f"""{WITH_LISTINGS},
nights AS (
    SELECT listing_id AS id, count(*) AS n_rows, count(DISTINCT date) AS dates,
        {percent_where("available")} AS pct_available
    FROM listing_calendar GROUP BY listing_id
),
stays AS (
    SELECT listing_id AS id, count(*) AS n_stays, max(date) AS latest_review
    FROM (SELECT DISTINCT * FROM reviews) GROUP BY listing_id
)
SELECT id, valid_price AS price, coalesce(n_rows, 0) AS n_calendar_rows,
    coalesce(dates, 0) AS n_dates, pct_available, coalesce(n_stays, 0) AS n_reviews, latest_review
FROM cleaned LEFT JOIN nights USING (id) LEFT JOIN stays USING (id)
"""
