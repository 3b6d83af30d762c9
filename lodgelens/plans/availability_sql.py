"""DuckDB reference queries for the ``availability`` jobs."""

from lodgelens.plans.market_sql import LISTING_AREAS, count_where, percent_where, season

_N_AVAILABLE = f"{count_where('available')} AS n_available"
_PCT_AVAILABLE = f"{percent_where('available')} AS pct_available"
_ROLLING_WINDOW = "ORDER BY date_key ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING"
_ROLLING_AVERAGE = "CASE WHEN count(*) OVER span = 7 THEN avg(pct_available) OVER span END AS rolling_7d"

DAILY_AVAILABILITY = f"""
SELECT *, {_ROLLING_AVERAGE}
FROM (
    SELECT date AS date_key, month(date)::INTEGER AS month, isodow(date) >= 6 AS is_weekend,
        month(date) = 8 AS is_festival_month, {_N_AVAILABLE}, count(*) AS n_total, {_PCT_AVAILABLE}
    FROM listing_calendar GROUP BY date
)
WINDOW span AS ({_ROLLING_WINDOW})
"""

WEEKDAY_AVAILABILITY = f"""
SELECT dayofweek(date)::INTEGER AS day_of_week, strftime(date, '%a') AS day_name, {_N_AVAILABLE},
    count(*) AS n_total, {_PCT_AVAILABLE}
FROM listing_calendar GROUP BY ALL
"""

SEASONAL_AVAILABILITY = f"""
WITH nights AS (SELECT *, {season("date")} AS season FROM listing_calendar),
    seasons AS (SELECT season, {percent_where("available")} AS rate FROM nights GROUP BY season)
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, season,
    month(date) = 8 AS is_festival_month, count(*) AS n_total, {_PCT_AVAILABLE},
    rate AS season_pct_available
FROM nights JOIN seasons USING (season) GROUP BY ALL
"""

WEEKLY_WEEKEND_GAP = f"""
SELECT date - dayofweek(date)::INTEGER AS week_start, {count_where("fri_sat")} AS n_fri_sat,
    {count_where("NOT fri_sat")} AS n_other,
    100e0 * {count_where("available AND fri_sat")} / nullif(n_fri_sat, 0) AS pct_fri_sat,
    100e0 * {count_where("available AND NOT fri_sat")} / nullif(n_other, 0) AS pct_other,
    pct_fri_sat < pct_other AS fri_sat_tighter
FROM (SELECT *, dayname(date) IN ('Friday', 'Saturday') AS fri_sat FROM listing_calendar)
GROUP BY week_start
"""

NEIGHBOURHOOD_AVAILABILITY_TREND = f"""
SELECT *, {_ROLLING_AVERAGE}
FROM (
    SELECT neighbourhood_name, date AS date_key, count(*) AS n_total, {_PCT_AVAILABLE}
    FROM listing_calendar JOIN {LISTING_AREAS} USING (listing_id) GROUP BY ALL
)
WINDOW span AS (PARTITION BY neighbourhood_name {_ROLLING_WINDOW})
"""
