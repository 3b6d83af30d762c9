"""DuckDB equivalents of the ``prices`` queries that can be expressed in SQL."""

from lodgelens.plans.market_sql import WITH_LISTINGS, box_summary, count_where

PRICE_BY_ROOM_TYPE = f"""{WITH_LISTINGS}
SELECT room_type, count(*) AS n_listings, median(price) AS median_price, avg(price) AS mean_price,
    (row_number() OVER (ORDER BY median(price) DESC, room_type))::INTEGER AS position,
    (SELECT median(price) FROM priced WHERE price < 1000) AS overall_median
FROM priced WHERE price < 1000 AND room_type IS NOT NULL GROUP BY room_type
"""

PRICE_BOX_SUMMARY = WITH_LISTINGS + box_summary(
    "room_type",
    "SELECT room_type, price AS x FROM priced WHERE price < 1000 AND room_type IS NOT NULL",
)

PRICE_OUTLIER_LISTINGS = f"""{WITH_LISTINGS}
SELECT id, room_type, price, q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence, price / nullif(accommodates, 0) AS price_per_guest
FROM priced JOIN (
    SELECT room_type, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
    FROM priced WHERE price < 1000 GROUP BY room_type
) USING (room_type)
WHERE price < lower_fence OR price > upper_fence
"""

PRICE_SKEW_SUMMARY = f"""{WITH_LISTINGS},
segmented AS (
    SELECT unnest([room_type, '(all)']) AS segment, price,
        CASE WHEN price > 0 THEN ln(price) END AS log_price
    FROM priced
),
centred AS (
    SELECT *, price - avg(price) OVER (PARTITION BY segment) AS gap,
        log_price - avg(log_price) OVER (PARTITION BY segment) AS log_gap
    FROM segmented WHERE segment IS NOT NULL
)
SELECT segment, count(*) AS n, avg(price) AS mean_price, stddev_samp(price) AS std_price,
    CASE WHEN count(DISTINCT price) > 1 THEN avg(gap ^ 3) / avg(gap ^ 2) ^ 1.5 END AS skew_price,
    count(log_price) AS n_positive,
    CASE WHEN count(DISTINCT log_price) > 1
         THEN avg(log_gap ^ 3) / avg(log_gap ^ 2) ^ 1.5 END AS skew_log_price
FROM centred GROUP BY segment
"""

PRICE_MIDRANKS = f"""{WITH_LISTINGS}
SELECT id, price, count(*) OVER (PARTITION BY price) AS n_tied,
    rank() OVER (ORDER BY price) + (n_tied - 1) / 2 AS midrank
FROM priced
"""

DISTRIBUTION_HISTOGRAMS = f"""{WITH_LISTINGS},
measured AS (
    SELECT 'price' AS measure, 60 AS bins, price AS x FROM priced WHERE price < 1000
    UNION ALL SELECT 'portfolio_size', 50, n_listings FROM portfolios
    UNION ALL SELECT 'rating', 40, rating FROM cleaned WHERE rating IS NOT NULL
),
spans AS (
    SELECT measure, bins, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo,
        max(x) + margin AS hi
    FROM measured GROUP BY measure, bins
),
edges AS (
    SELECT measure, bin::INTEGER AS bin, bin = bins - 1 AS is_last,
        lo + bin * ((hi - lo) / bins) AS lower_edge,
        if(is_last, hi, lo + (bin + 1) * ((hi - lo) / bins)) AS upper_edge
    FROM (SELECT *, unnest(range(bins)) AS bin FROM spans)
)
SELECT measure, bin, lower_edge, upper_edge,
    {count_where("x >= lower_edge AND (x < upper_edge OR is_last)")} AS n
FROM edges JOIN measured USING (measure) GROUP BY ALL
"""

REVIEWS_PRICE_DENSITY = f"""{WITH_LISTINGS}
SELECT (2 ^ floor(log2(number_of_reviews)))::BIGINT AS reviews_from,
    (50 * floor(price / 50))::BIGINT AS price_from, count(*) AS n_listings
FROM priced WHERE price < 1000 AND rating IS NOT NULL AND number_of_reviews >= 1 GROUP BY ALL
"""
