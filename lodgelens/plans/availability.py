"""Listing availability over time.

All calendar rows are counted, including duplicates, and null availability counts as unavailable.
The calendar is first aggregated to one row per date, so downstream steps process little data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dayname, expr, lit, pmod, unix_date

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.columns import percent
from lodgelens.functions.dates import week_start
from lodgelens.operators.joins import fits_broadcast
from lodgelens.operators.ordering import centred_moving_average
from lodgelens.plans.market import AREA, Market
from lodgelens.session import materialize
from lodgelens.sources.schemas import CALENDAR

_ROLLING_WINDOW_ROWS = 7
_BLOCK_DAYS = 16
_FRIDAY, _SATURDAY = 5, 6


def daily_rates(days: DataFrame) -> DataFrame:
    """Compute the daily availability percentage and its moving average from ``Market.days``."""
    rates = days.select(
        "date_key",
        col("month").cast("int"),
        "is_weekend",
        "is_festival_month",
        "n_available",
        "n_total",
        percent("n_available", "n_total").alias("pct_available"),
    )
    return rates.withColumn(
        "rolling_7d",
        centred_moving_average("pct_available", "date_key", _ROLLING_WINDOW_ROWS),
    )


def daily_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the availability rate by date, with a centred seven-row moving average."""
    return daily_rates(Market(spark, data_dir, settings).days())


def weekday_rates(days: DataFrame) -> DataFrame:
    """Compute availability by weekday, summing ``Market.days`` so each night has equal weight."""
    weekdays = days.groupBy(
        col("day_of_week").cast("int"), dayname("date_key").alias("day_name")
    ).agg(F.sum("n_available").alias("n_available"), F.sum("n_total").alias("n_total"))
    return weekdays.withColumn("pct_available", percent("n_available", "n_total"))


def weekday_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the availability rate by day of week, where Sunday is 0."""
    return weekday_rates(Market(spark, data_dir, settings).days())


def seasonal_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each month's availability rate, along with its season's rate across all years."""
    days = Market(spark, data_dir, settings).days()
    months = days.groupBy(
        col("year").cast("int"), col("month").cast("int"), "season", "is_festival_month"
    ).agg(F.sum("n_total").alias("n_total"), F.sum("n_available").alias("n_available"))
    season_window = Window.partitionBy("season")
    season_rate = percent(
        F.sum("n_available").over(season_window), F.sum("n_total").over(season_window)
    )
    return months.withColumns(
        {
            "pct_available": percent("n_available", "n_total"),
            "season_pct_available": season_rate,
        }
    ).drop("n_available")


def weekly_weekend_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare Friday and Saturday availability to other nights for each week starting on Sunday."""
    days = Market(spark, data_dir, settings).days()
    weeks = (
        days.withColumn("fri_sat", col("day_of_week").isin(_FRIDAY, _SATURDAY))
        .groupBy(week_start("date_key").alias("week_start"))
        .agg(
            expr("sum(if(fri_sat, n_total, 0)) AS n_fri_sat"),
            expr("sum(if(fri_sat, 0, n_total)) AS n_other"),
            expr("sum(if(fri_sat, n_available, 0)) AS free_fri_sat"),
            expr("sum(if(fri_sat, 0, n_available)) AS free_other"),
        )
    )
    pct_fri_sat = percent("free_fri_sat", "n_fri_sat")
    pct_other = percent("free_other", "n_other")
    return weeks.withColumns(
        {
            "pct_fri_sat": pct_fri_sat,
            "pct_other": pct_other,
            "fri_sat_tighter": pct_fri_sat < pct_other,
        }
    ).drop("free_fri_sat", "free_other")


def neighbourhood_availability_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the availability rate by area and date, with a centred seven-row moving average."""
    market = Market(spark, data_dir, settings)
    calendar = market.snapshot.table(CALENDAR).filter("date IS NOT NULL")
    listing_areas = materialize(market.area_facts("listing_id"))
    if fits_broadcast(listing_areas):
        nights = calendar.join(broadcast(listing_areas), "listing_id").selectExpr(
            AREA, "date AS date_key", "1 AS n", "int(available IS TRUE) AS n_available"
        )
    else:
        nights = _join_areas_by_date_block(calendar, listing_areas)
    rates = nights.groupBy(AREA, "date_key").agg(
        F.sum("n").alias("n_total"),
        percent(F.sum("n_available"), F.sum("n")).alias("pct_available"),
    )
    moving_avg = centred_moving_average(
        "pct_available", "date_key", _ROLLING_WINDOW_ROWS, by=[AREA]
    )
    return rates.withColumn("rolling_7d", moving_avg)


def _join_areas_by_date_block(
    calendar: DataFrame, listing_areas: DataFrame
) -> DataFrame:
    """Join nightly counts per listing to areas, packing 16 nights per row to reduce the shuffle."""
    day_offsets = range(_BLOCK_DAYS)
    blocks = (
        calendar.withColumn("day", pmod(unix_date("date"), lit(_BLOCK_DAYS)))
        .groupBy("listing_id", expr("date - day AS first_date"))
        .agg(
            *(expr(f"count_if(day = {day}) AS n_{day}") for day in day_offsets),
            *(
                expr(f"count_if(day = {day} AND available) AS free_{day}")
                for day in day_offsets
            ),
        )
    )
    stack_args = ", ".join(
        f"first_date + {day}, n_{day}, free_{day}" for day in day_offsets
    )
    unpivot_expr = f"stack({_BLOCK_DAYS}, {stack_args}) AS (date_key, n, n_available)"
    return (
        blocks.join(listing_areas, "listing_id")
        .selectExpr(AREA, unpivot_expr)
        .filter("n > 0")
    )
