"""The warehouse star schema: a listing fact table with neighbourhood, host and date dimensions."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.operators import dimensions
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.profiling import exact_profile
from lodgelens.plans.listing_rules import (
    FACT_MEASURES,
    FACT_SOURCES,
    HOST_ATTRIBUTES,
    apply_cleaning_steps,
)
from lodgelens.plans.market import AREA, FactMarket, Market, StarMarket
from lodgelens.session import run_concurrently
from lodgelens.sources.schemas import CALENDAR, NEIGHBOURHOODS

logger = logging.getLogger(__name__)

STAR_TABLES = ("dim_neighbourhood", "dim_host", "dim_date", "fact_listing")
UNKEYED_FACT = "fact_listing_measures"

_UNMATCHED_KEY_COUNTS = {
    "unmatched_hosts": "count_if(host_key IS NULL)",
    "unmatched_neighbourhoods": "count_if(neighbourhood_key IS NULL)",
}


def _store_areas(market: Market) -> DataFrame:
    lookup = market.snapshot.table(NEIGHBOURHOODS).select(
        col("neighbourhood").alias(AREA), "neighbourhood_group"
    )
    members = dimensions.build_lookup_members(lookup, AREA)
    areas = dimensions.build_dimension(members, AREA, "neighbourhood_key")
    return market.warehouse.write("dim_neighbourhood", areas)


def _store_hosts(market: Market, cleaned: DataFrame) -> DataFrame:
    members = dimensions.build_entity_members(
        cleaned, "host_id", HOST_ATTRIBUTES, order_by="id"
    )
    hosts = dimensions.build_dimension(members, "host_id", "host_key")
    return market.warehouse.write("dim_host", hosts)


def store_dates(market: Market, calendar: DataFrame | None = None) -> DataFrame:
    """Overwrite the date dimension from ``calendar``, which defaults to the snapshot's calendar."""
    calendar = market.snapshot.table(CALENDAR) if calendar is None else calendar
    weekend_days = market.settings.weekend_days
    festival_months = market.settings.festival_months
    dates = dimensions.build_date_dimension(
        calendar, "date", weekend_days, festival_months
    )
    return market.warehouse.write("dim_date", dates)


def build_listing_fact(
    cleaned: DataFrame, areas: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Build the listing fact table, looking up the neighbourhood and host surrogate keys."""
    columns = ("listing_id", "host_id", AREA, *FACT_MEASURES)
    listings = cleaned.selectExpr(
        [f"{FACT_SOURCES.get(name, name)} AS {name}" for name in columns]
    )
    with_area_key = lookup_join(
        listings, areas.select(AREA, "neighbourhood_key"), AREA
    ).drop(AREA)
    with_keys = lookup_join(
        with_area_key, hosts.select("host_id", "host_key"), "host_id"
    )
    return with_keys.select(
        "listing_id", "host_key", "neighbourhood_key", *FACT_MEASURES
    )


def _store_fact(market: Market, cleaned: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the fact table and the two dimensions it references."""
    areas, hosts = run_concurrently(
        market.spark,
        partial(_store_areas, market),
        partial(_store_hosts, market, cleaned),
    )
    fact = market.warehouse.write(
        "fact_listing", build_listing_fact(cleaned, areas, hosts)
    )
    unmatched_counts = fact.selectExpr(*_UNMATCHED_KEY_COUNTS.values()).first()
    level = logging.WARNING if any(unmatched_counts) else logging.INFO
    logger.log(
        level,
        "fact_listing: %d rows lack a host key and %d an area key",
        *unmatched_counts,
    )
    return {"dim_neighbourhood": areas, "dim_host": hosts, "fact_listing": fact}


def store_star_schema(market: Market, cleaned: DataFrame) -> dict[str, DataFrame]:
    """Overwrite all four tables using the cleaned listings; return DataFrames by table name."""
    tables, dates = run_concurrently(
        market.spark,
        partial(_store_fact, market, cleaned),
        partial(store_dates, market),
    )
    return tables | {"dim_date": dates}


def ensure_star_market(market: Market) -> StarMarket:
    """Return a market backed by the star schema, rebuilding it if any table is missing or stale."""
    if not all(map(market.has_current, STAR_TABLES)):
        store_star_schema(
            market, apply_cleaning_steps(market.listings, market.settings)
        )
    return StarMarket(market)


def ensure_fact_market(market: Market) -> FactMarket:
    """Return a market backed by a stored listing fact table.

    If no up-to-date fact table exists, write one without dimension keys, which requires only one
    scan of the listings and no other input.
    """
    for name in ("fact_listing", UNKEYED_FACT):
        if market.has_current(name):
            return FactMarket(market, market.warehouse.read(name))
    measures = market.facts("listing_id", *FACT_MEASURES)
    return FactMarket(market, market.warehouse.write(UNKEYED_FACT, measures))


def dim_neighbourhood(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the neighbourhood dimension: unique lookup names, keyed from 1 in code-point order."""
    return _store_areas(Market(spark, data_dir, settings))


def dim_host(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the host dimension: one cleaned record per host, keyed from 1 in host id order.

    Each attribute takes its first non-null value among the host's listings, ordered by listing id.
    """
    market = Market(spark, data_dir, settings)
    return _store_hosts(market, market.facts("id", "host_id", *HOST_ATTRIBUTES))


def dim_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the date dimension: weekday, season and festival flag of each date in the calendar."""
    return store_dates(Market(spark, data_dir, settings))


def fact_listing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the fact table and its host and neighbourhood dimensions. Unmatched keys are null."""
    market = Market(spark, data_dir, settings)
    return _store_fact(market, apply_cleaning_steps(market.listings, settings))[
        "fact_listing"
    ]


def build_star_schema(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the three dimensions and the fact table; return sizes and unmatched key counts."""
    market = Market(spark, data_dir, settings)
    tables = store_star_schema(market, apply_cleaning_steps(market.listings, settings))

    def summarise_table(name: str) -> DataFrame:
        unmatched_exprs = (
            f"{count_expr if name == 'fact_listing' else 'bigint(NULL)'} AS {column}"
            for column, count_expr in _UNMATCHED_KEY_COUNTS.items()
        )
        n_columns_expr = f"{len(tables[name].columns)} AS n_columns"
        size_exprs = (f"'{name}' AS table_name", "count(*) AS n_rows", n_columns_expr)
        return tables[name].selectExpr(*size_exprs, *unmatched_exprs)

    return reduce(DataFrame.union, map(summarise_table, STAR_TABLES))


def star_schema_dictionary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile every column of the stored star schema: data type, missing values and cardinality."""
    warehouse = ensure_star_market(Market(spark, data_dir, settings)).warehouse
    return exact_profile({name: warehouse.read(name) for name in STAR_TABLES})
