"""Load a scrape's CSV and GeoJSON exports, and upsert later scrapes into the listings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.parsing import parse_iso_date
from lodgelens.operators.merging import MergeResult, upsert_by_version
from lodgelens.plans.market import Market
from lodgelens.plans.quality import quality_report
from lodgelens.session import map_concurrently, create_small_dataframe
from lodgelens.sources.csv_files import RECORD_NUMBER
from lodgelens.sources.schemas import (
    CALENDAR,
    DATASETS,
    LISTINGS,
    NEIGHBOURHOODS,
    REVIEWS,
    Dataset,
)
from lodgelens.sources.snapshot import Snapshot

logger = logging.getLogger(__name__)

INGEST_REPORT = "ingest_quality_report.json"
MERGED_LISTINGS = LISTINGS.merged_table

_ARRIVAL_ORDER = ("file_id", RECORD_NUMBER)

# The duplicate metric reported for each dataset. Entity tables should have one row per key, so
# only the extra rows count; in event tables, every row in a duplicate group is suspect.
_DUPLICATE_COUNT_COLUMNS = {
    LISTINGS.name: "n_surplus_rows",
    CALENDAR.name: "n_member_rows",
    REVIEWS.name: "n_member_rows",
    NEIGHBOURHOODS.name: "n_surplus_rows",
}


def _load(market: Market, dataset: Dataset) -> DataFrame:
    raw_df = market.warehouse.write(dataset.raw_table, market.snapshot.exports(dataset))
    logger.info("%s holds %d rows", dataset.raw_table, raw_df.count())
    return raw_df


def load_listings_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the wide listing exports into the table ``listings_raw``, and return its rows."""
    return _load(Market(spark, data_dir, settings), LISTINGS)


def load_calendar_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the daily calendar exports into the table ``calendar_raw``, and return its rows."""
    return _load(Market(spark, data_dir, settings), CALENDAR)


def load_reviews_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the review exports into ``reviews_raw`` with text unchanged, and return its rows."""
    return _load(Market(spark, data_dir, settings), REVIEWS)


def load_neighbourhoods_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the area lookup exports into the table ``neighbourhoods_raw``, and return its rows."""
    return _load(Market(spark, data_dir, settings), NEIGHBOURHOODS)


def load_boundaries_geojson(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the GeoJSON boundary files, returning one row per area geometry."""
    return Snapshot(spark, data_dir, settings.paths).boundaries()


def ingest_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load, profile and validate all four datasets, and write the data quality report.

    Each export is parsed once into its ``_raw`` table, which is then profiled. Returns one row
    per dataset and column.
    """
    market = Market(spark, data_dir, settings)
    raw_dfs = map_concurrently(spark, lambda dataset: _load(market, dataset), DATASETS)
    report = quality_report(
        market, {dataset.name: df for dataset, df in zip(DATASETS, raw_dfs)}
    )
    for table in report["tables"]:
        table["n_duplicate_rows"] = table[_DUPLICATE_COUNT_COLUMNS[table["table_name"]]]
    market.warehouse.write_json(INGEST_REPORT, report)
    rows = (
        {"dataset": table["table_name"], **table, **column}
        for table in report["tables"]
        for column in table["columns"]
    )
    return create_small_dataframe(
        spark,
        rows,
        "dataset string, column_name string, n_rows bigint, n_missing bigint, pct_missing double,"
        " n_unique bigint, n_duplicate_rows bigint",
    )


def merge_listings(target_df: DataFrame, updates_df: DataFrame) -> MergeResult:
    """Upsert incoming listings by id, keeping the most recently scraped version."""
    return upsert_by_version(
        target_df, updates_df, "id", parse_iso_date("last_scraped"), _ARRIVAL_ORDER
    )


def upsert_recrawled_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert listings from incremental files, and return the merge action for each listing.

    The record with the latest ``last_scraped`` is kept in full, so a late-arriving record cannot
    overwrite a newer one. Ties go to the latest arrival. The table ``listings_merged`` is
    initialised from the snapshot's listings; later runs on the same warehouse merge into it.
    """
    market = Market(spark, data_dir, settings)
    warehouse = market.warehouse
    target_exists = warehouse.has_table(MERGED_LISTINGS)
    target_df = warehouse.read(MERGED_LISTINGS) if target_exists else market.listings
    result = merge_listings(
        target_df, market.snapshot.deliveries(LISTINGS, keep=_ARRIVAL_ORDER)
    )
    merged_df = warehouse.write(MERGED_LISTINGS, result.rows).join(
        result.actions, "id", "left"
    )
    action = coalesce("action", lit("kept")).alias("action")
    return merged_df.select("id", action, "last_scraped", "name", "price")
