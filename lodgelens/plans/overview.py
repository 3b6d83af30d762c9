"""Exploratory market analysis: the data for each figure, and the headline metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.columns import percent
from lodgelens.operators.quantiles import summarize
from lodgelens.plans import areas, availability, hosts, prices
from lodgelens.plans.market import Market
from lodgelens.plans.star_schema import ensure_star_market
from lodgelens.session import (
    run_concurrently,
    map_concurrently,
    materialize,
    create_small_dataframe,
)

_HEADLINE_SCHEMA = (
    "median_price double, n_hosts bigint, pct_single_hosts double, n_areas bigint,"
    " n_unreliable_areas bigint, n_boundaries bigint, pct_available double, pct_rated_4_5 double"
)


def market_overview_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Analyse prices, hosts, areas, availability and ratings, and return the headline metrics.

    Reads from the star schema, and writes each figure's data to the table ``figure_<name>``.
    """
    market = ensure_star_market(Market(spark, data_dir, settings))
    days, medians = run_concurrently(
        spark, market.days, lambda: materialize(areas.compute_area_medians(market))
    )
    figure_builders = {
        "histograms": partial(prices.histograms, market),
        "price_boxes": partial(prices.price_boxes, market),
        "host_curve": partial(hosts.portfolio_curve, market),
        "area_map": partial(areas.price_map, market, medians),
        "dearest_areas": partial(areas.dearest_areas, medians),
        "daily_availability": partial(availability.daily_rates, days),
        "weekday_availability": partial(availability.weekday_rates, days),
        "review_price_grid": partial(prices.review_price_grid, market),
        "parking_by_area": partial(areas.parking_shares, market),
    }

    def write_figure_table(name: str) -> None:
        market.warehouse.write(f"figure_{name}", figure_builders[name]())

    metrics_df, _ = run_concurrently(
        spark,
        partial(_build_headline_metrics, market, days, medians),
        partial(map_concurrently, spark, write_figure_table, figure_builders),
    )
    return metrics_df


def _build_headline_metrics(
    market: Market, days: DataFrame, medians: DataFrame
) -> DataFrame:
    metric_dfs = [
        summarize(market.chart_prices(), "price").selectExpr("median AS median_price"),
        hosts.compute_supply_concentration(market),
        areas.count_areas(medians),
        market.snapshot.boundaries().selectExpr("count(*) AS n_boundaries"),
        days.select(
            percent(F.sum("n_available"), F.sum("n_total")).alias("pct_available")
        ),
        hosts.compute_rating_shares(market).selectExpr(
            "pct_at_least_4_5 AS pct_rated_4_5"
        ),
    ]
    rows = map_concurrently(market.spark, lambda df: df.first().asDict(), metric_dfs)
    metrics = {name: value for row in rows for name, value in row.items()}
    return create_small_dataframe(market.spark, [metrics], _HEADLINE_SCHEMA)
