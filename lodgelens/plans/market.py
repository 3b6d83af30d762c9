"""A common interface to market data, backed by either raw tables or the star schema."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lodgelens.config import Settings
from lodgelens.functions.dates import date_attributes
from lodgelens.operators.cleaning import prevent_filter_pushdown
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.summaries import value_counts
from lodgelens.plans.listing_rules import FACT_SOURCES, build_cleaning_steps
from lodgelens.session import materialize, ensure_checkpoint_dir
from lodgelens.sources.schemas import CALENDAR, LISTINGS, NEIGHBOURHOODS
from lodgelens.sources.snapshot import Snapshot
from lodgelens.sources.warehouse import Warehouse

AREA = "neighbourhood_name"


class MissingOutputFolder(ValueError):
    """Raised when a job needs to write results but no output directory is configured."""


class Market:
    """A snapshot with its settings and warehouse. Columns are cleaned on demand."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.snapshot = Snapshot(spark, data_dir, settings.paths)
        self._run_id = uuid.uuid4().hex[:12]

    @cached_property
    def warehouse(self) -> Warehouse:
        if not (self.settings.output_dir or self.settings.scratch_output):
            raise MissingOutputFolder(
                "this job stores its results, and needs an output folder"
            )
        root = (
            self.settings.output_dir
            or f"{ensure_checkpoint_dir(self.spark)}/lodgelens/{self._run_id}"
        )
        canonical_settings = replace(
            self.settings, data_dir=None, output_dir=None, scratch_output=True
        )
        fingerprint = hashlib.sha256(
            repr((self.snapshot.fingerprint(), canonical_settings)).encode()
        ).hexdigest()
        return Warehouse(self.spark, root, fingerprint, self.settings.database)

    def has_current(self, name: str) -> bool:
        """Return whether this output was already written with the current inputs and settings."""
        return bool(self.settings.output_dir) and self.warehouse.is_current(name)

    @property
    def listings(self) -> DataFrame:
        """The raw listings."""
        return self.snapshot.table(LISTINGS)

    def facts(self, *columns: str) -> DataFrame:
        """Return the given cleaned columns for all listings, using the fact table's names."""
        steps = build_cleaning_steps(self.settings)
        source_cols = {name: FACT_SOURCES.get(name, name) for name in columns}
        facts_df = self.listings.select(
            *(
                (steps[source].column() if source in steps else col(source)).alias(name)
                for name, source in source_cols.items()
            )
        )
        return prevent_filter_pushdown(
            facts_df, [name for name, source in source_cols.items() if source in steps]
        )

    def area_facts(self, *columns: str) -> DataFrame:
        """Return ``facts`` plus ``AREA`` for listings whose area is in the lookup table."""
        return self.in_known_areas(self.facts(AREA, *columns))

    def in_known_areas(self, df: DataFrame) -> DataFrame:
        areas_df = self.snapshot.table(NEIGHBOURHOODS).select(
            col("neighbourhood").alias(AREA)
        )
        return lookup_join(df, areas_df, AREA, "left_semi")

    def prices(self, *columns: str) -> DataFrame:
        """Return ``price`` and the given columns for listings with a valid price.

        A price is valid if it can be parsed and is not the sentinel value. Requesting ``AREA``
        also filters to listings in known areas.
        """
        select_facts = self.area_facts if AREA in columns else self.facts
        facts_df = select_facts(
            "price", "price_is_sentinel", *(name for name in columns if name != AREA)
        )
        return facts_df.filter("price IS NOT NULL AND NOT price_is_sentinel").drop(
            "price_is_sentinel"
        )

    def chart_prices(self, *columns: str) -> DataFrame:
        """Return ``prices`` without the high outliers that would distort a chart's scale."""
        return self.prices(*columns).filter(
            col("price") < self.settings.chart_price_cap
        )

    def prices_or_null(self, *columns: str) -> DataFrame:
        """Return ``facts`` and ``price`` for all listings, with invalid prices set to null."""
        facts_df = self.facts(*columns, "price", "price_is_sentinel")
        return facts_df.selectExpr(
            *columns, "if(price_is_sentinel, NULL, price) AS price"
        )

    def portfolios(self) -> DataFrame:
        """Return the listing count, ``n_listings``, for each ``host_id``."""
        return value_counts(
            self.listings.filter("host_id IS NOT NULL"), ["host_id"], "n_listings"
        )

    def days(self) -> DataFrame:
        """Return date attributes and ``n_total``, ``n_available`` and ``n_taken`` counts per date.

        Rows with null availability count only towards the total.
        """
        settings = self.settings
        attributes = date_attributes(
            "date_key", settings.weekend_days, settings.festival_months
        )
        return self._daily_counts().withColumns(attributes)

    def _daily_counts(self) -> DataFrame:
        by_date = self.snapshot.table(CALENDAR).groupBy(col("date").alias("date_key"))
        return by_date.agg(
            expr("count(*) AS n_total"),
            expr("count_if(available) AS n_available"),
            expr("count_if(NOT available) AS n_taken"),
        ).filter("date_key IS NOT NULL")


class FactMarket(Market):
    """A ``Market`` that reads listing facts from a stored table."""

    def __init__(self, market: Market, facts_df: DataFrame) -> None:
        super().__init__(market.spark, market.snapshot.folder, market.settings)
        self.snapshot = market.snapshot
        self.warehouse = market.warehouse
        self._fact = facts_df

    def facts(self, *columns: str) -> DataFrame:
        return self._fact.select(*columns)


class StarMarket(FactMarket):
    """A ``Market`` backed by the star schema in its warehouse."""

    def __init__(self, market: Market) -> None:
        super().__init__(market, market.warehouse.read("fact_listing"))

    def area_facts(self, *columns: str) -> DataFrame:
        join_key = "neighbourhood_key"
        areas_df = self.warehouse.read("dim_neighbourhood").select(join_key, AREA)
        return lookup_join(
            self.facts(join_key, *columns), areas_df, join_key, "inner"
        ).select(AREA, *columns)

    def portfolios(self) -> DataFrame:
        listing_counts_df = value_counts(self._fact, ["host_key"], "n_listings")
        hosts_df = self.warehouse.read("dim_host")
        return listing_counts_df.join(hosts_df, "host_key").select(
            "host_id", "n_listings"
        )

    def days(self) -> DataFrame:
        return materialize(
            self._daily_counts().join(self.warehouse.read("dim_date"), "date_key")
        )
