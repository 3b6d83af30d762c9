"""Incremental ingestion of files from a later crawl: auditing, type inference and merging."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    size,
    split,
)

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.operators import dimensions
from lodgelens.operators.merging import replace_by_key
from lodgelens.plans.ingest import merge_listings
from lodgelens.plans.listing_rules import HOST_ATTRIBUTES, apply_cleaning_steps
from lodgelens.plans.market import AREA, Market
from lodgelens.plans.star_schema import (
    STAR_TABLES,
    build_listing_fact,
    store_dates,
    store_star_schema,
)
from lodgelens.session import (
    collect_small,
    run_concurrently,
    map_concurrently,
    materialize,
    create_small_dataframe,
)
from lodgelens.sources import csv_files
from lodgelens.sources.csv_files import FIELDS, HEADER, RECORD_NUMBER
from lodgelens.sources.files import FileStore
from lodgelens.sources.schemas import DATASETS, LISTINGS, Dataset
from lodgelens.sources.warehouse import Warehouse

LEDGER = "delivery_ledger"
FLAWED_RECORDS = "delivery_flawed_records"
# Each batch's file list is written before its records, so a restart processes the same files.
CLAIMED_FILES = "delivery_claims"
REFRESH_REPORT = "refresh_report.json"

_ARRIVAL_ORDER = ("delivered_at", "file_id", RECORD_NUMBER)


def delivery_load_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest each delivered file exactly once, recording schema drift and malformed records.

    Records are appended to ``<dataset>_delivered``. Those with the wrong field count or a value
    that cannot be cast to its type are also copied to ``delivery_flawed_records``. Each run resumes
    any interrupted batch before loading new files. Returns the full ledger.
    """
    market = Market(spark, data_dir, settings)
    warehouse = market.warehouse
    is_known_dataset = col("dataset").isin([dataset.name for dataset in DATASETS])
    files = market.snapshot.delivered_files().filter(is_known_dataset)
    batch = warehouse.last_batch(CLAIMED_FILES)
    new_files = files.select("file_id")
    if batch > warehouse.last_batch(LEDGER):
        _load_claimed_files(market, files, batch)
    if batch:
        new_files = new_files.join(
            warehouse.read(CLAIMED_FILES), "file_id", "left_anti"
        )
    if not batch or not new_files.isEmpty():
        warehouse.append(CLAIMED_FILES, new_files, batch + 1)
        _load_claimed_files(market, files, batch + 1)
    return warehouse.read(LEDGER)


def _load_claimed_files(market: Market, files: DataFrame, batch: int) -> None:
    warehouse = market.warehouse
    claimed = files.join(
        warehouse.read_batch(CLAIMED_FILES, batch), "file_id", "left_semi"
    )
    load = partial(_load_dataset, market, csv_files.with_header(claimed), batch)
    malformed_dfs, ledger_dfs = zip(*map_concurrently(market.spark, load, DATASETS))
    warehouse.append(FLAWED_RECORDS, reduce(DataFrame.union, malformed_dfs), batch)
    warehouse.append(LEDGER, reduce(DataFrame.union, ledger_dfs), batch)


def _load_dataset(
    market: Market, claimed: DataFrame, batch: int, dataset: Dataset
) -> tuple[DataFrame, DataFrame]:
    """Append a dataset's records and return its malformed records and ledger entries."""
    column_names = list(dataset.columns)
    table = f"{dataset.name}_delivered"
    files = claimed.filter(col("dataset") == dataset.name).withColumn(
        "_width", size(HEADER)
    )
    should_repartition = market.snapshot.is_lumped()
    raw_records = csv_files.split_contents(
        files, ["file_id", "_width"], column_names, should_repartition
    )
    keep_cols = ["file_id", RECORD_NUMBER, "_width", FIELDS]
    typed_records = csv_files.cast_fields(
        raw_records, dataset.columns, dataset.missing_tokens, keep_cols, "_unfit"
    )
    error_expr = f"""if(size({FIELDS}) <> _width OR size(_unfit) > 0, named_struct(
        'raw_fields', {FIELDS}, 'is_ragged', size({FIELDS}) <> _width, 'unfit_columns', _unfit
    ), NULL) AS flaw"""
    flagged_records = typed_records.selectExpr(
        "file_id", RECORD_NUMBER, *column_names, error_expr
    )
    market.warehouse.append(table, flagged_records, batch)

    batch_records = market.warehouse.read_batch(table, batch)
    malformed_records = batch_records.filter("flaw IS NOT NULL").selectExpr(
        "file_id",
        RECORD_NUMBER,
        "flaw.raw_fields",
        """concat_ws(', ', if(flaw.is_ragged, 'ragged', NULL),
            transform(flaw.unfit_columns, name -> 'unfit ' || name)) AS reason""",
    )
    counts = batch_records.groupBy("file_id").agg(
        expr("count(*) AS n_records"),
        expr("count_if(flaw.is_ragged) AS n_ragged"),
        expr("sum(array_size(flaw.unfit_columns)) AS n_unfit_values"),
        expr("count(flaw.is_ragged) AS n_flawed"),
    )
    expected_header = split(lit(",".join(column_names)), ",")
    schema_drift = files.select(
        "file_id",
        "dataset",
        array_except(expected_header, HEADER).alias("missing_columns"),
        array_except(HEADER, expected_header).alias("unknown_columns"),
        (
            array_intersect(HEADER, expected_header)
            != array_intersect(expected_header, HEADER)
        ).alias("is_reordered"),
    )
    return malformed_records, schema_drift.join(counts, "file_id", "left").fillna(0)


def infer_export_types(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer each delivered column's type from all its values, ignoring the declared schemas.

    Uses the first of boolean, bigint, double and date that every value parses as, falling back to
    string. Each dataset is written with the inferred types to ``<dataset>_inferred``.
    """
    market = Market(spark, data_dir, settings)
    warehouse = market.warehouse
    should_repartition = market.snapshot.is_lumped()
    files = csv_files.with_header(market.snapshot.delivered_files())
    dataset_names = sorted(
        name for (name,) in collect_small(files.select("dataset").distinct())
    )
    table_names = dict(zip(dataset_names, _sanitise_column_names(dataset_names)))
    missing_tokens = {dataset.name: dataset.missing_tokens for dataset in DATASETS}

    def infer_and_write(dataset_name: str) -> list[dict[str, Any]]:
        dataset_files = files.filter(col("dataset") == dataset_name)
        null_tokens = missing_tokens.get(dataset_name, ())
        column_names = csv_files.collect_header_names(dataset_files)
        records = csv_files.split_contents(
            dataset_files, names=column_names, spread=should_repartition
        )
        columns = csv_files.infer_types(records, column_names, null_tokens)
        if types := dict(
            zip(
                _sanitise_column_names(column_names),
                (column["inferred_type"] for column in columns),
            )
        ):
            warehouse.write(
                f"{table_names[dataset_name]}_inferred",
                csv_files.cast_fields(records, types, null_tokens),
            )
        return [{"dataset": dataset_name} | column for column in columns]

    count_fields = ", ".join(
        f"n_{kind} bigint" for kind in ("values", *csv_files.PARSERS)
    )
    schema = f"dataset string, column_name string, inferred_type string, {count_fields}"
    return create_small_dataframe(
        spark, sum(map_concurrently(spark, infer_and_write, dataset_names), []), schema
    )


def _sanitise_column_names(names: Sequence[str]) -> list[str]:
    """Convert source names to safe identifiers that are unique ignoring case."""
    seen: dict[str, str] = {}
    for name in names:
        sanitised = re.sub(r"\W", "_", name).lstrip("_") or "unnamed"
        while sanitised.lower() in seen:
            sanitised += "_"
        seen[sanitised.lower()] = sanitised
    return list(seen.values())


def refresh_warehouse_from_crawl(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert all four datasets from a later crawl into the warehouse tables and star schema.

    Each dataset is merged into ``<dataset>_merged``, which is initialised from the snapshot.
    Existing hosts and areas keep their surrogate keys, and new ones get the next available keys.
    Every step is idempotent, so an interrupted refresh can be rerun. Returns one row per listing.
    """
    market = Market(spark, data_dir, settings)
    warehouse = market.warehouse

    def ensure_star_schema() -> None:
        if not all(map(warehouse.has_table, STAR_TABLES)):
            store_star_schema(market, apply_cleaning_steps(market.listings, settings))

    merge_tasks = (partial(_merge_dataset, market, dataset) for dataset in DATASETS)
    _, listings, calendar, reviews, area_lookup = run_concurrently(
        spark, ensure_star_schema, *merge_tasks
    )
    reports = {
        dataset.name: warehouse.read_json(_report_name(dataset)) for dataset in DATASETS
    }
    warehouse.write_json(REFRESH_REPORT, reports)

    cleaned = apply_cleaning_steps(listings, settings)
    areas = dimensions.build_lookup_members(
        area_lookup.withColumnRenamed("neighbourhood", AREA), AREA
    )
    hosts = dimensions.build_entity_members(
        cleaned, "host_id", HOST_ATTRIBUTES, order_by="id"
    )
    areas, hosts, _ = run_concurrently(
        spark,
        partial(
            _extend_stored_dimension,
            warehouse,
            "dim_neighbourhood",
            areas,
            AREA,
            "neighbourhood_key",
        ),
        partial(
            _extend_stored_dimension,
            warehouse,
            "dim_host",
            hosts,
            "host_id",
            "host_key",
        ),
        partial(store_dates, market, calendar),
    )
    fact = warehouse.write("fact_listing", build_listing_fact(cleaned, areas, hosts))
    calendar_counts = calendar.groupBy("listing_id").agg(
        count("*").alias("n_calendar_rows"), count_if("available").alias("n_available")
    )
    review_counts = reviews.groupBy("listing_id").agg(
        count_distinct("id").alias("n_reviews")
    )
    return (
        fact.select("listing_id", "host_key", "neighbourhood_key", "price")
        .join(calendar_counts, "listing_id", "left")
        .join(review_counts, "listing_id", "left")
        .fillna(0, ["n_calendar_rows", "n_available", "n_reviews"])
    )


def _report_name(dataset: Dataset) -> str:
    return f"_refresh/{dataset.name}.json"


def _merge_dataset(market: Market, dataset: Dataset) -> DataFrame:
    warehouse = market.warehouse
    snapshot = market.snapshot
    table = dataset.merged_table
    existing = (
        warehouse.read(table) if warehouse.has_table(table) else snapshot.table(dataset)
    )
    incoming = materialize(snapshot.deliveries(dataset, keep=_ARRIVAL_ORDER))
    if dataset is LISTINGS:
        merge_result = merge_listings(existing, incoming)
    else:
        merge_result = replace_by_key(existing, incoming, dataset.key, _ARRIVAL_ORDER)

    # Compute merge metrics only once, before the write: afterwards every key already exists.
    report_name = _report_name(dataset)
    fingerprint = FileStore(market.spark).stamp(snapshot.path("deliveries"))
    if not (
        warehouse.is_current(report_name)
        and warehouse.read_json(report_name)["deliveries"] == fingerprint
    ):
        action_counts = dict(merge_result.actions.groupBy("action").count().collect())
        n_records, n_with_key = incoming.select(
            count("*"), count(concat(*dataset.key))
        ).first()
        metrics = {
            "keys_inserted": action_counts.get("inserted", 0),
            "keys_replaced": action_counts.get("updated", 0),
            "records_left_out": n_records - n_with_key,
            "records_superseded": n_with_key - sum(action_counts.values()),
        }
        warehouse.write_json(report_name, {"deliveries": fingerprint} | metrics)
    return warehouse.write(table, merge_result.rows)


def _extend_stored_dimension(
    warehouse: Warehouse, name: str, members: DataFrame, *keys: str
) -> DataFrame:
    return warehouse.write(
        name, dimensions.upsert_dimension(warehouse.read(name), members, *keys)
    )
