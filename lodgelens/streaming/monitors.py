"""Streaming jobs that keep tables up to date between snapshots.

No watermarks are set, because rows can arrive years late and must still be counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.columns import percent
from lodgelens.operators.validation import build_violation_flags
from lodgelens.plans.listing_rules import build_cleaning_steps, build_validation_rules
from lodgelens.plans.market import Market
from lodgelens.sources.schemas import CALENDAR, LISTINGS, REVIEWS, Dataset
from lodgelens.streaming import runner


def _read_market_stream(
    market: Market, dataset: Dataset, columns: Sequence[str], options: Mapping[str, str]
) -> DataFrame:
    n_batches = market.settings.stream_batches
    return runner.read_stream(
        market.snapshot, market.warehouse, dataset, columns, n_batches, options
    )


def stream_daily_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the calendar stream by date and upsert the results into ``daily_availability``."""
    market = Market(spark, data_dir, settings)
    calendar_df = _read_market_stream(
        market, CALENDAR, ["date", "available"], runner.SMALL_STATE_OPTIONS
    )
    by_date = calendar_df.filter("date IS NOT NULL").groupBy(
        col("date").alias("date_key")
    )
    counts_df = by_date.agg(
        count_if("available").alias("n_available"), count("*").alias("n_total")
    )
    rates_df = counts_df.withColumn("pct_available", percent("n_available", "n_total"))
    return runner.upsert_stream(
        rates_df, market.warehouse, "daily_availability", ["date_key"]
    )


def stream_listing_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append incoming listings with cleaned prices and violation flags to ``checked_listings``."""
    market = Market(spark, data_dir, settings)
    rules = build_validation_rules(settings.limits)
    required_columns = {"id", "price", *(rule.column for rule in rules)}
    columns = [name for name in market.listings.columns if name in required_columns]
    listings_df = _read_market_stream(market, LISTINGS, columns, options={})
    steps = build_cleaning_steps(settings)
    derived_columns = {
        name: steps[name].column() for name in ("price_clean", "price_is_sentinel")
    }
    derived_columns |= build_violation_flags(listings_df, rules)
    validated_df = listings_df.withColumns(derived_columns).select(
        "id", *derived_columns
    )
    return runner.append_stream(validated_df, market.warehouse, "checked_listings")


def stream_review_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain each listing's review count and first and last review dates in ``review_activity``.

    Every review ID is kept in state, so duplicates are dropped no matter how late they arrive.
    """
    market = Market(spark, data_dir, settings)
    state_options = runner.get_large_state_options(market.snapshot, REVIEWS)
    reviews_df = _read_market_stream(
        market, REVIEWS, ["listing_id", "id", "date"], state_options
    )
    activity_df = runner.deduplicate_stream(reviews_df).selectExpr(
        "listing_id",
        "nvl2(id, 1L, 0L) AS n_reviews",
        "date AS first_review",
        "date AS last_review",
    )
    agg_fns = {"n_reviews": F.sum, "first_review": F.min, "last_review": F.max}
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    return runner.accumulate_stream(
        activity_df, market.warehouse, "review_activity", ["listing_id"], agg_exprs
    )
