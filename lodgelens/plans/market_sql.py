"""Shared DuckDB SQL expressions and CTEs that provide cleaned market data to other queries.

The queries expect each snapshot table to be registered as a view with the same name.
"""


def parse_decimal(expr: str) -> str:
    is_decimal = rf"regexp_full_match(trim({expr}, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    number = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END"


def parse_iso_date(expr: str) -> str:
    is_iso = rf"regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d')"
    return f"CASE WHEN {is_iso} THEN try_cast({expr} AS DATE) END"


def parse_flag(expr: str) -> str:
    return f"CASE {expr} WHEN 't' THEN true WHEN 'f' THEN false END"


def nan_to_null(expr: str) -> str:
    """Return a SQL expression that replaces NaN with NULL.

    Avoids ``nullif``, which DuckDB optimises away because Parquet statistics exclude NaN.
    """
    return f"if(isnan({expr}), NULL, {expr})"


def parse_money(expr: str) -> str:
    return parse_decimal(f"translate({expr}, '$,', '')")


def _parse_rate(expr: str) -> str:
    return parse_decimal(f"replace({expr}, '%', '')") + " / 100"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def percent_where(condition: str) -> str:
    return f"100e0 * {count_where(condition)} / nullif(count(*), 0)"


def season(date: str) -> str:
    return f"""
        CASE WHEN month({date}) IN (12, 1, 2) THEN 'Winter' WHEN month({date}) <= 5 THEN 'Spring'
             WHEN month({date}) <= 8 THEN 'Summer' ELSE 'Autumn' END"""


def box_summary(group_by: str, subquery: str) -> str:
    """Build a query for per-group box plot statistics of column ``x`` in ``subquery``."""
    return f"""
    SELECT {group_by}, count(*) AS n, q1, median, q3,
        least(min(x) FILTER (WHERE inside), q1) AS lower_whisker,
        greatest(max(x) FILTER (WHERE inside), q3) AS upper_whisker,
        {count_where("NOT inside")} AS n_outliers
    FROM (
        SELECT *, quantile_cont(x, 0.25) OVER box AS q1, median(x) OVER box AS median,
            quantile_cont(x, 0.75) OVER box AS q3,
            x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM ({subquery}) WINDOW box AS (PARTITION BY {group_by})
    )
    GROUP BY {group_by}, q1, median, q3
    """


# Opens a WITH clause. The "priced" CTE contains listings with a valid price; "located" filters
# those to listings whose area is in the lookup table.
WITH_LISTINGS = f"""
WITH cleaned AS (
    SELECT * REPLACE (
            {parse_iso_date("host_since")} AS host_since,
            {parse_iso_date("first_review")} AS first_review,
            {parse_iso_date("last_review")} AS last_review,
            {parse_iso_date("last_scraped")} AS last_scraped,
            {parse_iso_date("calendar_last_scraped")} AS calendar_last_scraped,
            {_parse_rate("host_response_rate")} AS host_response_rate,
            {_parse_rate("host_acceptance_rate")} AS host_acceptance_rate,
            {parse_flag("host_is_superhost")} AS host_is_superhost,
            {parse_flag("host_has_profile_pic")} AS host_has_profile_pic,
            {parse_flag("host_identity_verified")} AS host_identity_verified,
            {parse_flag("has_availability")} AS has_availability,
            {parse_flag("instant_bookable")} AS instant_bookable),
        {parse_money("price")} AS price_clean,
        coalesce(abs(price_clean - 9999) <= 0.09999, false) AS price_is_sentinel,
        CASE WHEN NOT price_is_sentinel THEN price_clean END AS valid_price,
        coalesce(
            {nan_to_null("bathrooms")}, {parse_decimal("regexp_extract(bathrooms_text, '[0-9.]+')")}
        ) AS bathrooms_filled,
        coalesce(bathrooms_text ILIKE '%shared%', false) AS bathroom_is_shared,
        CASE WHEN regexp_matches(lower(property_type), 'hotel|bnb|bed and breakfast')
                  THEN 'Hotel/B&B'
             WHEN property_type ILIKE '%private room%' THEN 'Private room'
             WHEN property_type ILIKE '%shared room%' THEN 'Shared room'
             WHEN property_type ILIKE '%entire%' THEN 'Entire place'
             ELSE 'Other' END AS property_category,
        {parse_iso_date("listings.first_review")} IS NOT NULL AS has_reviews,
        license IS NOT NULL AS license_disclosed,
        {nan_to_null("review_scores_rating")} AS rating,
        neighbourhood_cleansed AS neighbourhood_name
    FROM listings
),
priced AS (SELECT * REPLACE (valid_price AS price) FROM cleaned WHERE valid_price IS NOT NULL),
located AS (
    SELECT * FROM priced WHERE neighbourhood_name IN (SELECT neighbourhood FROM neighbourhoods)
),
portfolios AS (
    SELECT host_id, count(*) AS n_listings FROM listings WHERE host_id IS NOT NULL GROUP BY ALL
)"""

LISTING_AREAS = """(
    SELECT id AS listing_id, neighbourhood_cleansed AS neighbourhood_name
    FROM listings WHERE neighbourhood_cleansed IN (SELECT neighbourhood FROM neighbourhoods)
)"""

BOUNDARY_FEATURES = """(
    SELECT file_name, generate_subscripts(features, 1)::INTEGER AS position,
        unnest(features) ->> '$.properties.neighbourhood' AS neighbourhood,
        unnest(features) ->> '$.geometry' AS geometry
    FROM (
        SELECT file_name, try(content::JSON) AS json, json -> '$.features[*]' AS features
        FROM boundary_files
    )
    WHERE (json ->> '$.type') = 'FeatureCollection'
)"""
