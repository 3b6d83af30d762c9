"""DuckDB SQL equivalents of the ``hypotheses`` queries that can be expressed in SQL."""

WEEKEND_CONTINGENCY = """
WITH nights AS (
    SELECT isodow(date) >= 6 AS is_weekend, available
    FROM listing_calendar WHERE available IS NOT NULL
),
cells AS (
    SELECT is_weekend, count(*) AS row_total,
        unnest((SELECT list(DISTINCT available) FROM nights)) AS available
    FROM nights GROUP BY is_weekend
),
counted AS (SELECT is_weekend, available, count(*) AS n FROM nights GROUP BY ALL)
SELECT is_weekend, available, coalesce(n, 0) AS observed,
    row_total * sum(n) OVER (PARTITION BY available) / sum(n) OVER () AS expected,
    100e0 * observed / row_total AS row_pct
FROM cells LEFT JOIN counted USING (is_weekend, available)
"""
