"""DuckDB equivalents of the ``quality`` queries that can be expressed in SQL."""

from lodgelens.plans.listing_rules import HOST_ATTRIBUTES
from lodgelens.plans.market_sql import (
    BOUNDARY_FEATURES,
    WITH_LISTINGS,
    count_where,
    parse_money,
    percent_where,
    nan_to_null,
)
from lodgelens.sources.schemas import CALENDAR, DATASETS, LISTINGS, REVIEWS

_UNION = "\nUNION ALL\n"


def _null_normalised_column(column: str, data_type: str) -> str:
    return nan_to_null(column) if data_type == "double" else f'"{column}"'


COLUMN_PROFILES = _UNION.join(
    f"""
    SELECT '{dataset.table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
        count(*) AS n_rows, count(*) - count(x) AS n_missing,
        coalesce(floor(10000e0 * n_missing / nullif(n_rows, 0) + 0.5) / 100, 0) AS pct_missing,
        count(DISTINCT x) AS n_unique
    FROM (SELECT {_null_normalised_column(column, data_type)} AS x FROM {dataset.table})"""
    for dataset in DATASETS
    for column, data_type in dataset.columns.items()
)

SAMPLE_VALUES = _UNION.join(
    f"""
    SELECT '{dataset.table}' AS table_name, '{column}' AS column_name,
        (row_number() OVER (ORDER BY place))::INTEGER AS position, x::VARCHAR AS sample_value
    FROM (
        SELECT DISTINCT {_null_normalised_column(column, data_type)} AS x, {sort_key} AS place
        FROM {dataset.table} WHERE x IS NOT NULL ORDER BY place LIMIT 3
    )"""
    for dataset, sort_key in ((LISTINGS, "id"), (CALENDAR, "x"), (REVIEWS, "x"))
    for column, data_type in dataset.columns.items()
)

DUPLICATE_ROW_COUNTS = _UNION.join(f"""
    SELECT '{dataset.table}' AS table_name, count(*) AS n_rows,
        {count_where("copy_number > 1")} AS n_surplus_rows,
        {count_where("copies > 1")} AS n_member_rows,
        {count_where("number_in_key = 2")} AS n_repeated_keys,
        coalesce(max(number_in_key), 0) AS max_rows_per_key
    FROM (
        SELECT row_number() OVER equal_rows AS copy_number, count(*) OVER equal_rows AS copies,
            row_number() OVER (PARTITION BY {", ".join(dataset.key)}) AS number_in_key
        FROM {dataset.table}
        WINDOW equal_rows AS (PARTITION BY {", ".join(dataset.columns)})
    )""" for dataset in DATASETS)

REPEATED_CALENDAR_NIGHTS = f"""
SELECT listing_id, date, count(*) AS n_rows, {count_where("available")} AS n_available,
    {count_where("NOT available")} AS n_taken, count(DISTINCT available) = 2 AS is_conflicting
FROM listing_calendar GROUP BY listing_id, date HAVING count(*) > 1
"""

LISTING_VIOLATIONS = f"""{WITH_LISTINGS}
UNPIVOT (
    SELECT {count_where("price_clean < 0")} AS negative_price,
        {count_where("(abs(latitude) <= 90) IS NOT TRUE")} AS invalid_latitude,
        {count_where("(abs(longitude) <= 180) IS NOT TRUE")} AS invalid_longitude,
        {count_where("minimum_nights < 1")} AS min_nights_below_floor
    FROM cleaned
) ON COLUMNS(*) INTO NAME rule VALUE n_violations
"""

ORPHAN_COUNTS = _UNION.join(
    f"""
    SELECT '{relation}' AS relation, count(*) AS n_rows, {count_where("is_orphan")} AS n_orphans,
        count(DISTINCT child_key) FILTER (WHERE is_orphan) AS n_orphan_keys
    FROM (
        SELECT {key} AS child_key, ({key} IN ({parent_query})) IS NOT TRUE AS is_orphan FROM {table}
    )"""
    for relation, table, key, parent_query in (
        ("listing_host", "listings", "host_id", "SELECT host_id FROM listings"),
        (
            "listing_neighbourhood",
            "listings",
            "neighbourhood_cleansed",
            "SELECT neighbourhood FROM neighbourhoods",
        ),
        (
            "calendar_listing",
            "listing_calendar",
            "listing_id",
            "SELECT id FROM listings",
        ),
        ("review_listing", "reviews", "listing_id", "SELECT id FROM listings"),
    )
)

UNMATCHED_LISTINGS = """
SELECT *, (
    SELECT min(neighbourhood) FROM neighbourhoods
    WHERE lacks_area AND lower(trim(neighbourhood)) = lower(trim(neighbourhood_cleansed))
) AS suggested_neighbourhood
FROM (
    SELECT id, host_id IS NULL AS lacks_host,
        (neighbourhood_cleansed IN (SELECT neighbourhood FROM neighbourhoods)) IS NOT TRUE
            AS lacks_area,
        neighbourhood_cleansed
    FROM listings
)
WHERE lacks_host OR lacks_area
"""

CALENDAR_PRICE_COVERAGE = f"""
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS n_nights,
    {count_where("is_valid")} AS n_priced,
    {count_where("abs(adjusted - 9999) > 0.09999")} AS n_adjusted,
    {percent_where("is_valid")} AS pct_priced, avg(asked) FILTER (WHERE is_valid) AS mean_price
FROM (
    SELECT date, {parse_money("price")} AS asked, {parse_money("adjusted_price")} AS adjusted,
        abs(asked - 9999) > 0.09999 AS is_valid
    FROM listing_calendar
)
GROUP BY month_start
"""

HOST_COORDINATE_COLLISIONS = """
SELECT min(id) AS first_listing_id, host_id, latitude, longitude, count(*) AS n_listings
FROM listings WHERE host_id IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY host_id, latitude, longitude HAVING count(*) > 1
"""

HOST_ATTRIBUTE_CONFLICTS = _UNION.join(
    f"""
    SELECT host_id, '{attribute}' AS attribute, count(DISTINCT {attribute}) AS n_values,
        count(*) - count({attribute}) AS n_missing, count(*) AS n_listings
    FROM listings WHERE host_id IS NOT NULL GROUP BY host_id HAVING n_values > 1"""
    for attribute in HOST_ATTRIBUTES
)

CALENDAR_MISSING_BY_AVAILABILITY = _UNION.join(
    f"""
    SELECT CASE available WHEN true THEN 'available' WHEN false THEN 'unavailable'
                ELSE 'unknown' END AS segment,
        '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_missing,
        {percent_where(column + " IS NULL")} AS pct_missing,
        (SELECT count({column}) = 0 FROM listing_calendar) AS wholly_empty
    FROM listing_calendar GROUP BY available"""
    for column in ("price", "adjusted_price", "minimum_nights", "maximum_nights")
)

NEIGHBOURHOOD_KEY_MATCH = f"""
WITH used AS (SELECT neighbourhood_cleansed AS name, count(*) AS n FROM listings GROUP BY ALL),
    listed AS (SELECT neighbourhood AS name, count(*) AS n FROM neighbourhoods GROUP BY ALL),
    drawn AS (SELECT neighbourhood AS name, count(*) AS n FROM {BOUNDARY_FEATURES} GROUP BY ALL)
SELECT name, coalesce(used.n, 0) AS n_listings, coalesce(listed.n, 0) AS n_lookup_rows,
    coalesce(drawn.n, 0) AS n_boundaries,
    n_listings > 0 AND n_lookup_rows = 1 AND n_boundaries = 1 AS is_matched
FROM used FULL JOIN listed USING (name) FULL JOIN drawn USING (name)
WHERE name IS NOT NULL
"""
