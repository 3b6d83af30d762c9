"""DuckDB equivalents of the ``price_regression`` queries that can be expressed in SQL."""

from lodgelens.plans.market_sql import WITH_LISTINGS, count_where

_WITH_TRAITS = f"""{WITH_LISTINGS},
traits AS (
    SELECT id, price, accommodates::DOUBLE AS accommodates, bedrooms::DOUBLE AS bedrooms,
        bathrooms_filled AS bathrooms, minimum_nights::DOUBLE AS minimum_nights,
        rating AS review_scores_rating, host_is_superhost::DOUBLE AS host_is_superhost, room_type
    FROM priced
    WHERE rating + bathrooms_filled + accommodates + bedrooms + minimum_nights IS NOT NULL
)"""

_VARIABLES = (
    "price, accommodates, bedrooms, bathrooms, minimum_nights, review_scores_rating"
)

SPEARMAN_MATRIX = f"""{_WITH_TRAITS},
ranks AS (
    SELECT id, trait, rank() OVER by_value + count(*) OVER by_value AS double_rank
    FROM (UNPIVOT traits ON {_VARIABLES} INTO NAME trait VALUE x)
    WINDOW by_value AS (PARTITION BY trait ORDER BY x)
),
measured AS (
    SELECT a.trait AS variable_a, b.trait AS variable_b, count(*) AS n_rows,
        nullif(corr(a.double_rank, b.double_rank), 'NaN') AS rho
    FROM ranks AS a JOIN ranks AS b USING (id) GROUP BY ALL
),
cells AS (
    SELECT variable_a, unnest(names) AS variable_b
    FROM (SELECT string_split('{_VARIABLES}', ', ') AS names, unnest(names) AS variable_a)
)
SELECT variable_a, variable_b, coalesce(n_rows, 0) AS n, rho
FROM cells LEFT JOIN measured USING (variable_a, variable_b)
"""

_EXCLUSION_CONDITIONS = {
    "readable_price": "price_clean IS NULL",
    "not_the_placeholder": "price_is_sentinel",
    "positive_price": "price_clean <= 0",
    "has_accommodates": "accommodates IS NULL",
    "has_bedrooms": "bedrooms IS NULL",
    "has_bathrooms": "bathrooms_filled IS NULL",
    "has_minimum_nights": "minimum_nights IS NULL",
    "has_review_scores_rating": "rating IS NULL",
    "has_host_is_superhost": "host_is_superhost IS NULL",
    "has_room_type": "room_type IS NULL",
}

REGRESSION_SAMPLE_FUNNEL = f"""{WITH_LISTINGS},
failed AS (
    SELECT list_position([{", ".join(_EXCLUSION_CONDITIONS.values())}, true], true) AS place FROM cleaned
)
""" + "UNION ALL".join(
    f"""
    SELECT {position} AS position, '{step}' AS step, {count_where(f"place > {position}")} AS n_left,
        {count_where(f"place = {position}")} AS n_dropped
    FROM failed
    """ for position, step in enumerate(_EXCLUSION_CONDITIONS, 1)
)

REGRESSION_DESIGN_MATRIX = f"""{_WITH_TRAITS},
complete AS (
    SELECT * FROM traits WHERE price > 0 AND host_is_superhost IS NOT NULL AND room_type IS NOT NULL
)
SELECT id, ln(price) AS log_price, 1e0 AS const, accommodates, bedrooms, bathrooms, minimum_nights,
    review_scores_rating, host_is_superhost,
    [(room_type = level)::DOUBLE FOR level IN levels[2:]] AS room_dummies
FROM (SELECT *, (SELECT list_sort(list(DISTINCT room_type)) FROM complete) AS levels FROM complete)
"""
