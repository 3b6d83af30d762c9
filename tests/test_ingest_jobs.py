"""Tests for loading and upserting exports, using Python's CSV reader as the reference."""

import csv
import datetime as dt
import io
from collections import Counter
from dataclasses import replace

import pytest

from lodgelens.plans import ingest
from lodgelens.sources.schemas import (
    CALENDAR,
    DATASETS,
    LISTINGS,
    NEIGHBOURHOODS,
    REVIEWS,
)
from lodgelens.sources.warehouse import Warehouse
from tests.support import assert_same_rows, query_duckdb


def iso_date(text):
    date = dt.date.fromisoformat(text)
    return date if str(date) == text else None


FIELD_PARSERS = {
    "string": str,
    "bigint": int,
    "double": float,
    "date": iso_date,
    "boolean": {"t": True, "f": False}.get,
}


def parse_field(text, data_type, missing_tokens=()):
    try:
        return (
            FIELD_PARSERS[data_type](text)
            if text and text not in missing_tokens
            else None
        )
    except ValueError:
        return None


def records(market, dataset):
    """Return the dataset's parsed export records, ordered by file ID and position in the file."""
    sql = f"SELECT content FROM export_files WHERE dataset = '{dataset.name}' ORDER BY file_id"
    return [
        {
            name: parse_field(record[name], data_type, dataset.missing_tokens)
            for name, data_type in dataset.columns.items()
        }
        for content in query_duckdb(market, sql)["content"].to_pylist()
        for record in csv.DictReader(io.StringIO(content, newline=""))
    ]


@pytest.mark.parametrize(
    ("dataset", "job"),
    [
        (LISTINGS, ingest.load_listings_csv),
        (CALENDAR, ingest.load_calendar_csv),
        (REVIEWS, ingest.load_reviews_csv),
        (NEIGHBOURHOODS, ingest.load_neighbourhoods_csv),
    ],
    ids=[dataset.name for dataset in DATASETS],
)
def test_csv_load_matches_python_csv_reader(spark, market, dataset, job):
    loaded_df = job(spark, market)
    assert loaded_df.dtypes == list(dataset.columns.items())
    assert_same_rows(
        loaded_df.collect(), [record.values() for record in records(market, dataset)]
    )


def test_quality_report(spark, market, settings):
    settings = replace(settings, market_name="Test town", snapshot_date="2023-11-25")
    rows = ingest.ingest_quality_report(spark, market, settings).collect()
    expected = []
    for dataset in DATASETS:
        parsed_records = records(market, dataset)
        duplicate_group_sizes = [
            n
            for n in Counter(
                tuple(record.values()) for record in parsed_records
            ).values()
            if n > 1
        ]
        n_duplicates = sum(duplicate_group_sizes) - (
            len(duplicate_group_sizes) if dataset in (LISTINGS, NEIGHBOURHOODS) else 0
        )
        for name in dataset.columns:
            values = [record[name] for record in parsed_records]
            n, n_null, n_distinct = (
                len(values),
                values.count(None),
                len(set(values) - {None}),
            )
            null_pct = int(10_000 * n_null / n + 0.5) / 100
            expected.append(
                (dataset.name, name, n, n_null, null_pct, n_distinct, n_duplicates)
            )
    assert_same_rows(rows, expected)

    warehouse = Warehouse(spark, settings.output_dir)
    report = warehouse.read_json(ingest.INGEST_REPORT)
    assert warehouse.tables() == sorted(f"{dataset.name}_raw" for dataset in DATASETS)
    assert (report["market"], report["snapshot_date"]) == ("Test town", "2023-11-25")
    latitudes = [record["latitude"] for record in records(market, LISTINGS)]
    n_invalid = sum(latitude is None or abs(latitude) > 90 for latitude in latitudes)
    assert report["listing_violations"]["invalid_latitude"] == n_invalid
    available_profile = report["tables"][1]["columns"][2]
    assert (available_profile["data_type"], available_profile["sample_values"]) == (
        "boolean",
        ["false", "true"],
    )


def test_upsert_keeps_latest_record_per_listing(spark, market, settings):
    def get_scrape_date(listing):
        return parse_field(listing["last_scraped"], "date") or dt.date.min

    merged = {
        row["id"]: row
        for row in query_duckdb(market, "SELECT * FROM listings").to_pylist()
    }
    existing_ids = set(merged)
    actions = dict.fromkeys(merged, "kept")
    for record in records(market, LISTINGS):
        listing_id = record["id"]
        if listing_id is not None and get_scrape_date(record) >= get_scrape_date(
            merged.get(listing_id, record)
        ):
            merged[listing_id], actions[listing_id] = record, (
                "updated" if listing_id in existing_ids else "inserted"
            )
    assert set(actions.values()) == {"kept", "updated", "inserted"}

    assert_same_rows(
        ingest.upsert_recrawled_listings(spark, market, settings).collect(),
        [
            (
                listing_id,
                actions[listing_id],
                row["last_scraped"],
                row["name"],
                row["price"],
            )
            for listing_id, row in merged.items()
        ],
    )
    warehouse = Warehouse(spark, settings.output_dir)
    first_run_rows = warehouse.read(ingest.MERGED_LISTINGS).collect()
    assert_same_rows(first_run_rows, [row.values() for row in merged.values()])
    ingest.upsert_recrawled_listings(spark, market, settings)
    assert_same_rows(warehouse.read(ingest.MERGED_LISTINGS).collect(), first_run_rows)
