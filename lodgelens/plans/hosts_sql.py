"""DuckDB SQL equivalents of the ``hosts`` queries."""

from lodgelens.plans.market_sql import (
    WITH_LISTINGS,
    box_summary,
    count_where,
    percent_where,
)

HOST_PORTFOLIO_CURVE = f"""{WITH_LISTINGS}
SELECT host_id, n_listings, row_number() OVER largest_first AS position,
    (sum(n_listings) OVER largest_first)::BIGINT AS cum_listings,
    100e0 * cum_listings / sum(n_listings) OVER () AS cum_pct
FROM portfolios WINDOW largest_first AS (ORDER BY n_listings DESC, host_id)
"""

HOST_CONCENTRATION = f"""
SELECT count(*) AS n_hosts, {count_where("n_listings = 1")} AS n_single_hosts,
    {percent_where("n_listings = 1")} AS pct_single_hosts, count(*) // 10 AS n_top_hosts,
    max(cum_pct) FILTER (WHERE position = cut) AS top_share_pct
FROM (SELECT *, count(*) OVER () // 10 AS cut FROM ({HOST_PORTFOLIO_CURVE}))
"""

TOP_HOSTS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, host_id))::INTEGER AS position, host_id,
    first(host_name ORDER BY id) FILTER (WHERE host_name IS NOT NULL) AS host_name,
    count(*) AS n_listings
FROM listings WHERE host_id IS NOT NULL GROUP BY host_id QUALIFY position <= 10
"""

HOST_SEGMENTS = f"""{WITH_LISTINGS},
sited AS (
    SELECT *, count(*) OVER (PARTITION BY host_id, latitude, longitude) > 1
        AND NOT isnan(latitude + longitude) AS shares_site
    FROM cleaned WHERE host_id IS NOT NULL
),
segmented AS (
    SELECT *, CASE WHEN count(*) OVER host = 1 THEN 'casual'
                   WHEN bool_or(shares_site) OVER host THEN 'multi_unit'
                   ELSE 'multi_site' END AS segment
    FROM sited WINDOW host AS (PARTITION BY host_id)
)
SELECT segment, count(DISTINCT host_id) AS n_hosts, count(*) AS n_listings,
    median(valid_price) AS median_price, avg(rating) AS mean_rating
FROM segmented GROUP BY segment
"""

HOST_VERIFICATION_METHODS = """
SELECT method, count(DISTINCT id) AS n_listings,
    n_listings / (SELECT count(*) FROM listings) AS prevalence
FROM (
    SELECT id, unnest(regexp_extract_all(host_verifications, '''([^'']*)''', 1)) AS method
    FROM listings WHERE host_verifications LIKE '[%]'
)
GROUP BY method
"""

RATING_THRESHOLD_SHARES = f"""{WITH_LISTINGS}
SELECT count(*) AS n_rated, {percent_where("rating >= 4.8")} AS pct_at_least_4_8,
    {percent_where("rating >= 4.5")} AS pct_at_least_4_5,
    {percent_where("rating < 4")} AS pct_below_4_0
FROM cleaned WHERE rating IS NOT NULL
"""

REVIEW_SCORE_SPREAD = box_summary(
    "score",
    """SELECT score, x
       FROM (UNPIVOT listings ON COLUMNS('^review_scores_') INTO NAME score VALUE x)
       WHERE NOT isnan(x)""",
)

RATING_BY_SUPERHOST = f"""{WITH_LISTINGS}
SELECT CASE host_is_superhost WHEN true THEN 'superhost' WHEN false THEN 'regular'
            ELSE 'unknown' END AS host_status,
    count(*) AS n_rated, avg(rating) AS mean_rating,
    (SELECT avg(rating) FROM cleaned) AS overall_mean,
    avg(rating) - (SELECT avg(rating) FROM cleaned) AS difference
FROM cleaned WHERE rating IS NOT NULL GROUP BY host_is_superhost
"""
