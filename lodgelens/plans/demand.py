"""Demand metrics, using reviews as a proxy for stays. Duplicate reviews are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    count_if,
    expr,
    posexplode,
    trunc,
)

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.columns import percent
from lodgelens.operators.joins import lookup_join
from lodgelens.plans.market import AREA, Market
from lodgelens.session import materialize
from lodgelens.sources.schemas import CALENDAR, REVIEWS

_COUNT_COLUMNS = {
    "n_reviews": "id",
    "n_listings": "listing_id",
    "n_reviewers": "reviewer_id",
}


def monthly_review_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count distinct reviews, reviewed listings and reviewers per area and calendar month."""
    market = Market(spark, data_dir, settings)
    reviews = market.snapshot.table(REVIEWS).filter("date IS NOT NULL")
    month = trunc("date", "MM").alias("month_start")
    with_month = reviews.select("listing_id", "id", "reviewer_id", month)
    with_area = lookup_join(
        with_month, materialize(market.area_facts("listing_id")), "listing_id", "inner"
    )
    # Unpivot the three ID columns into one to keep the shuffled rows narrow.
    ids = with_area.select(
        AREA, "month_start", posexplode(array(*_COUNT_COLUMNS.values()))
    )
    count_exprs = (
        count_if(col("pos") == pos).alias(name)
        for pos, name in enumerate(_COUNT_COLUMNS)
    )
    return (
        ids.filter("col IS NOT NULL")
        .distinct()
        .groupBy(AREA, "month_start")
        .agg(*count_exprs)
    )


def listing_demand_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each listing's valid price, calendar availability and review statistics.

    Calendar and reviews are aggregated to one row per listing before the join.
    """
    market = Market(spark, data_dir, settings)
    reviews_by_listing = market.snapshot.table(REVIEWS).groupBy("listing_id")
    review_stats = reviews_by_listing.agg(
        count_distinct("id").alias("n_reviews"), F.max("date").alias("latest_review")
    )
    return (
        market.prices_or_null("listing_id")
        .join(
            _aggregate_calendar(market.snapshot.table(CALENDAR)), "listing_id", "left"
        )
        .join(review_stats, "listing_id", "left")
        .fillna(0, ["n_calendar_rows", "n_dates", "n_reviews"])
        .withColumnRenamed("listing_id", "id")
    )


def _aggregate_calendar(calendar: DataFrame) -> DataFrame:
    """Aggregate the calendar to one row per listing.

    Distinct dates are counted with 64-bit bitmaps; ``count_distinct`` would shuffle every date.
    """
    bitmaps = calendar.groupBy(
        "listing_id", expr("shiftright(unix_date(date), 6)")
    ).agg(
        expr("count(*) AS n_rows"),
        expr("count_if(available) AS n_available"),
        expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS dates"),
    )
    return bitmaps.groupBy("listing_id").agg(
        F.sum("n_rows").alias("n_calendar_rows"),
        F.sum(bit_count("dates")).alias("n_dates"),
        percent(F.sum("n_available"), F.sum("n_rows")).alias("pct_available"),
    )
