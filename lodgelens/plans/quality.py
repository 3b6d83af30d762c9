"""Profiling and validation of snapshot tables, and the data quality report."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, lower, trim, trunc, when

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.columns import percent
from lodgelens.functions.labels import is_close
from lodgelens.functions.parsing import parse_money
from lodgelens.operators import profiling, validation
from lodgelens.operators.joins import lookup_join
from lodgelens.plans.listing_rules import HOST_ATTRIBUTES, build_validation_rules
from lodgelens.plans.market import Market
from lodgelens.session import (
    collect_small,
    run_concurrently,
    map_concurrently,
    create_small_dataframe,
)
from lodgelens.sources.schemas import (
    CALENDAR,
    DATASETS,
    LISTINGS,
    NEIGHBOURHOODS,
    REVIEWS,
    Dataset,
)
from lodgelens.sources.snapshot import Snapshot

_LARGE_DATASETS = (LISTINGS, CALENDAR, REVIEWS)
_CALENDAR_PRICES = ("price", "adjusted_price")


def _tables(snapshot: Snapshot, datasets: Iterable[Dataset]) -> dict[str, DataFrame]:
    return {dataset.table: snapshot.table(dataset) for dataset in datasets}


def _union_with_labels(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    tagged = (df.select(lit(name).alias(label), "*") for name, df in dfs.items())
    return reduce(DataFrame.union, tagged)


def _collect_samples(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, dict[str, list]]:
    def sample_table(name: str) -> dict[str, list[str]]:
        if name == LISTINGS.name:
            return profiling.collect_first_values(tables[name], order_by="id")
        return profiling.collect_smallest_values(tables[name])

    return dict(zip(tables, map_concurrently(spark, sample_table, tables)))


def _count_table_duplicates(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count duplicates in each of the four tables, which must be in ``DATASETS`` order."""
    df_key_pairs = zip(
        tables.values(), (dataset.key for dataset in DATASETS), strict=True
    )
    counts = map_concurrently(
        spark, lambda pair: profiling.count_duplicates(*pair), df_key_pairs
    )
    return _union_with_labels("table_name", dict(zip(tables, counts)))


def profile_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile every column of the four tables: data type, missing values and exact cardinality."""
    return profiling.exact_profile(
        _tables(Snapshot(spark, data_dir, settings.paths), DATASETS)
    )


def profile_distinct_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the large tables cheaply, with exact missing counts and approximate cardinalities."""
    tables = _tables(Snapshot(spark, data_dir, settings.paths), _LARGE_DATASETS)
    return profiling.approximate_profile(tables).drop("data_type")


def profile_sample_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return up to three sample values for every column of the large tables.

    Listings use the first values by id; the calendar and reviews use the smallest distinct values.
    """
    samples = _collect_samples(
        spark, _tables(Snapshot(spark, data_dir, settings.paths), _LARGE_DATASETS)
    )
    rows = (
        {
            "table_name": table,
            "column_name": column,
            "position": position,
            "sample_value": value,
        }
        for table, columns in samples.items()
        for column, values in columns.items()
        for position, value in enumerate(values, 1)
    )
    schema = "table_name string, column_name string, position int, sample_value string"
    return create_small_dataframe(spark, rows, schema)


def duplicate_row_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count exact duplicate rows and duplicate natural keys in each of the four tables."""
    return _count_table_duplicates(
        spark, _tables(Snapshot(spark, data_dir, settings.paths), DATASETS)
    )


def repeated_calendar_nights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate (listing_id, date) calendar keys and flag conflicting availability."""
    duplicates = validation.find_duplicate_keys(
        Snapshot(spark, data_dir, settings.paths).table(CALENDAR),
        CALENDAR.key,
        expr("count_if(available) AS n_available"),
        expr("count_if(NOT available) AS n_taken"),
    )
    return duplicates.withColumn(
        "is_conflicting", expr("n_available > 0 AND n_taken > 0")
    )


def validate_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the listings that violate each validation rule, skipping rules on missing columns."""
    listings = Snapshot(spark, data_dir, settings.paths).table(LISTINGS)
    return validation.count_violations(
        listings, build_validation_rules(settings.limits)
    )


def orphan_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check referential integrity by counting orphan rows for each foreign key."""
    snapshot = Snapshot(spark, data_dir, settings.paths)
    listings, calendar, reviews, areas = map(snapshot.table, DATASETS)
    orphan_counts = {
        # Hosts are derived from listings, so only a listing with a null host_id can be an orphan.
        "listing_host": listings.selectExpr(
            "count(*) AS n_rows",
            "count_if(host_id IS NULL) AS n_orphans",
            "0L AS n_orphan_keys",
        ),
        "listing_neighbourhood": validation.count_orphans(
            listings, "neighbourhood_cleansed", areas, "neighbourhood"
        ),
        "calendar_listing": validation.count_orphans(
            calendar, "listing_id", listings, "id"
        ),
        "review_listing": validation.count_orphans(
            reviews, "listing_id", listings, "id"
        ),
    }
    return _union_with_labels("relation", orphan_counts)


def unmatched_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return listings that would get a null host or neighbourhood key, so they can be corrected.

    ``suggested_neighbourhood`` is the lookup name that matches after trimming and lowercasing.
    """
    snapshot = Snapshot(spark, data_dir, settings.paths)
    lookup_col = "neighbourhood"
    join_key = "neighbourhood_cleansed"
    areas = snapshot.table(NEIGHBOURHOODS)
    lookup = areas.select(
        col(lookup_col).alias(join_key), lit(False).alias("lacks_area")
    ).distinct()
    listings = snapshot.table(LISTINGS).selectExpr(
        "id", join_key, "host_id IS NULL AS lacks_host"
    )
    flagged = lookup_join(listings, lookup, join_key).fillna(True, "lacks_area")
    unmatched = flagged.filter("lacks_host OR lacks_area").withColumn(
        "loose", when(col("lacks_area"), lower(trim(join_key)))
    )
    suggestions = areas.groupBy(lower(trim(lookup_col)).alias("loose")).agg(
        F.min(lookup_col).alias("suggested_neighbourhood")
    )
    return lookup_join(unmatched, suggestions, "loose").select(
        "id", "lacks_host", "lacks_area", join_key, "suggested_neighbourhood"
    )


def host_coordinate_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find groups of listings with the same host and exact coordinates (multi-unit buildings)."""
    key_cols = ["host_id", "latitude", "longitude"]
    listings = (
        Snapshot(spark, data_dir, settings.paths)
        .table(LISTINGS)
        .dropna(subset=key_cols)
    )
    groups = validation.find_duplicate_keys(
        listings, key_cols, F.min("id").alias("first_listing_id")
    )
    return groups.select(
        "first_listing_id", *key_cols, col("n_rows").alias("n_listings")
    )


def host_attribute_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find hosts whose listings conflict on a single-valued host dimension attribute."""
    listings = Snapshot(spark, data_dir, settings.paths).table(LISTINGS)
    conflicts = validation.find_attribute_conflicts(
        listings, "host_id", HOST_ATTRIBUTES
    )
    return conflicts.withColumnRenamed("n_rows", "n_listings")


def calendar_missing_by_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count nulls in the calendar's price and stay length columns by availability status."""
    available = col("available")
    segment = (
        when(available, "available")
        .when(~available, "unavailable")
        .otherwise("unknown")
    )
    columns = [*_CALENDAR_PRICES, "minimum_nights", "maximum_nights"]
    calendar = Snapshot(spark, data_dir, settings.paths).table(CALENDAR)
    return validation.count_nulls_by_segment(calendar, segment, columns)


def calendar_price_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly coverage of valid calendar prices, to show if they are usable for analysis."""
    calendar = (
        Snapshot(spark, data_dir, settings.paths)
        .table(CALENDAR)
        .filter("date IS NOT NULL")
    )
    prices = calendar.withColumns(
        {name: parse_money(name) for name in _CALENDAR_PRICES}
    )
    valid_prices = {
        name: when(~is_close(name, settings.sentinel_price), col(name))
        for name in _CALENDAR_PRICES
    }
    return prices.groupBy(trunc("date", "MM").alias("month_start")).agg(
        count("*").alias("n_nights"),
        count(valid_prices["price"]).alias("n_priced"),
        count(valid_prices["adjusted_price"]).alias("n_adjusted"),
        percent(count(valid_prices["price"]), count("*")).alias("pct_priced"),
        avg(valid_prices["price"]).alias("mean_price"),
    )


def neighbourhood_key_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check if each neighbourhood has listings, exactly one lookup row and exactly one boundary."""
    snapshot = Snapshot(spark, data_dir, settings.paths)
    sources = {
        "n_listings": snapshot.table(LISTINGS).select("neighbourhood_cleansed"),
        "n_lookup_rows": snapshot.table(NEIGHBOURHOODS).select("neighbourhood"),
        "n_boundaries": snapshot.boundaries().select("neighbourhood"),
    }
    is_matched = expr("n_listings >= 1 AND n_lookup_rows = 1 AND n_boundaries = 1")
    return validation.count_keys_by_source(sources, "name").withColumn(
        "is_matched", is_matched
    )


def quality_report(market: Market, tables: Mapping[str, DataFrame]) -> dict[str, Any]:
    """Report profiles, samples, duplicates and violations for tables keyed by dataset name."""
    spark, settings = market.spark, market.settings
    rules = build_validation_rules(settings.limits)
    profiles, duplicates, violations, samples = run_concurrently(
        spark,
        partial(collect_small, profiling.exact_profile(tables)),
        lambda: collect_small(_count_table_duplicates(spark, tables).drop("n_rows")),
        partial(
            collect_small, validation.count_violations(tables[LISTINGS.name], rules)
        ),
        partial(_collect_samples, spark, tables),
    )
    column_profiles = {(row.table_name, row.column_name): row for row in profiles}
    row_counts = {row.table_name: row.n_rows for row in profiles}
    duplicate_counts = {row.table_name: row.asDict() for row in duplicates}

    def describe_column(table: str, column: str) -> dict[str, Any]:
        profile = column_profiles[table, column].asDict()
        del profile["table_name"], profile["n_rows"]
        return profile | {"sample_values": samples[table][column]}

    return {
        "market": settings.market_name,
        "snapshot_date": settings.snapshot_date,
        "listing_violations": dict(violations),
        "tables": [
            {"table_name": table, "n_rows": row_counts[table]}
            | duplicate_counts[table]
            | {
                "n_columns": len(df.columns),
                "columns": [describe_column(table, c) for c in df.columns],
            }
            for table, df in tables.items()
        ],
    }
