"""DuckDB SQL equivalents of the ``features`` queries."""

from lodgelens.plans.features import AMENITY_KEYWORDS
from lodgelens.plans.market_sql import WITH_LISTINGS

_AMENITY_LISTS = """(
    SELECT id,
        CASE WHEN json_type(json) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(json, '$[*]'))
             THEN json ->> '$[*]' ELSE [] END AS amenity_list
    FROM (SELECT id, try(amenities::JSON) AS json FROM listings)
)"""

_FLAGS = ", ".join(
    f"len([entry FOR entry IN amenity_list IF entry ILIKE '%{keyword}%']) > 0 AS {name}"
    for name, keyword in AMENITY_KEYWORDS.items()
)

AMENITY_FEATURES = f"""
SELECT id, amenity_list, len(amenity_list)::INTEGER AS amenity_count, {_FLAGS}
FROM {_AMENITY_LISTS}
"""

AMENITY_PREVALENCE = f"""
WITH counted AS (
    SELECT amenity, count(DISTINCT id) AS n_listings,
        n_listings / (SELECT count(*) FROM listings) AS prevalence
    FROM (SELECT id, unnest(amenity_list) AS amenity FROM {_AMENITY_LISTS}) GROUP BY amenity
)
SELECT *, in_band AND row_number() OVER most_varied_first <= 10 AS selected
FROM (SELECT *, prevalence BETWEEN 0.2 AND 0.6 AS in_band FROM counted)
WINDOW most_varied_first AS (PARTITION BY in_band ORDER BY abs(prevalence - 0.5), amenity)
"""

PRICE_FEATURE_MATRIX = f"""{WITH_LISTINGS},
features AS (
    SELECT id, ln(price) AS log_price, accommodates, bedrooms, bathrooms_filled AS bathrooms,
        minimum_nights, rating AS review_scores_rating, host_is_superhost,
        room_type IS NOT DISTINCT FROM 'Hotel room' AS room_hotel,
        room_type IS NOT DISTINCT FROM 'Private room' AS room_private,
        room_type IS NOT DISTINCT FROM 'Shared room' AS room_shared,
        {", ".join(AMENITY_KEYWORDS)}, amenity_count,
        accommodates * bathrooms_filled AS accommodates_x_bathrooms,
        room_private AND has_private_entrance AS private_room_x_entrance
    FROM priced JOIN ({AMENITY_FEATURES}) USING (id)
    WHERE price > 0 AND bedrooms IS NOT NULL AND bathrooms_filled IS NOT NULL
)
SELECT id, COLUMNS(* EXCLUDE id)::DOUBLE FROM features
"""
