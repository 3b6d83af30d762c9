"""Tests for streaming restarts and the handling of late and duplicate records."""

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lodgelens import build_session
from lodgelens.sources.schemas import CALENDAR, LISTINGS, REVIEWS
from lodgelens.sources.warehouse import Warehouse
from lodgelens.streaming import monitors, monitors_sql
from tests.markets import csv_text, write_table
from tests.support import assert_matches_sql


def count_committed_batches(settings):
    return len(list(Path(settings.output_dir).glob("_streams/*/commits/[0-9]*")))


@pytest.mark.parametrize(
    "stored_first", [False, True], ids=["before storing", "after storing"]
)
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (monitors.stream_daily_availability, monitors_sql.DAILY_AVAILABILITY),
        (monitors.stream_review_activity, monitors_sql.REVIEW_ACTIVITY),
    ],
    ids=["availability", "reviews"],
)
def test_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    spark, odd_market, settings, monkeypatch, job, sql, stored_first
):
    original_upsert = Warehouse.upsert

    def fail_on_second_batch(warehouse, name, *args):
        is_first_batch = not warehouse.has_table(name)
        if is_first_batch or stored_first:
            original_upsert(warehouse, name, *args)
        if not is_first_batch:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "upsert", fail_on_second_batch)
        job(spark, odd_market, settings)
    assert count_committed_batches(settings) == 1
    assert_matches_sql(job(spark, odd_market, settings), odd_market, sql)
    assert count_committed_batches(settings) == settings.stream_batches


def test_handles_late_and_duplicate_reviews_between_runs(spark, tmp_path, settings):
    def ingest_reviews(file_name, *reviews):
        rows = [
            {"listing_id": 1, "id": key, "date": dt.date(year, 1, 1)}
            for key, year in reviews
        ]
        write_table(tmp_path / "reviews.parquet" / file_name, "reviews", rows)
        return monitors.stream_review_activity(spark, str(tmp_path), settings).collect()

    original_conf = dict(spark.conf.getAll)
    first_result = ingest_reviews("a.parquet", (1, 2015), (2, 2023))
    second_result = ingest_reviews("b.parquet", (1, 2015), (3, 2011))
    assert first_result == [(1, 2, dt.date(2015, 1, 1), dt.date(2023, 1, 1))]
    assert second_result == [(1, 3, dt.date(2011, 1, 1), dt.date(2023, 1, 1))]
    assert dict(spark.conf.getAll) == original_conf


def test_replaying_uncommitted_batch_does_not_append_duplicates(
    spark, odd_market, settings
):
    monitors.stream_listing_validation(spark, odd_market, settings)
    for last_commit_file in Path(settings.output_dir).glob("_streams/*/commits/*2*"):
        last_commit_file.unlink()
    assert count_committed_batches(settings) == 2
    validated_df = monitors.stream_listing_validation(spark, odd_market, settings)
    assert_matches_sql(validated_df, odd_market, monitors_sql.CHECKED_LISTINGS)
    assert count_committed_batches(settings) == 3


def test_each_listing_is_written_once_across_restarts(spark, tmp_path, settings):
    for i in range(3):
        rows = [{"id": i, "price": "-$1"}] if i < 2 else []
        write_table(tmp_path / "listings.parquet" / f"{i}.parquet", "listings", rows)
        validated_df = monitors.stream_listing_validation(
            spark, str(tmp_path), settings
        )
        assert_matches_sql(validated_df, tmp_path, monitors_sql.CHECKED_LISTINGS)


def test_stream_runs_on_rebuilt_session(spark, odd_market, settings):
    rebuilt_session = build_session(options={"spark.driver.memory": "1234m"})
    assert rebuilt_session.sparkContext is spark.sparkContext
    availability_df = monitors.stream_daily_availability(
        rebuilt_session, odd_market, settings
    )
    assert_matches_sql(availability_df, odd_market, monitors_sql.DAILY_AVAILABILITY)


@pytest.mark.parametrize(
    "form", ["CSV folder", "CSV file", "Parquet file", "warehouse table"]
)
@pytest.mark.parametrize(
    ("job", "dataset", "sql", "table"),
    [
        (
            monitors.stream_daily_availability,
            CALENDAR,
            "DAILY_AVAILABILITY",
            "daily_availability",
        ),
        (
            monitors.stream_listing_validation,
            LISTINGS,
            "CHECKED_LISTINGS",
            "checked_listings",
        ),
        (
            monitors.stream_review_activity,
            REVIEWS,
            "REVIEW_ACTIVITY",
            "review_activity",
        ),
    ],
    ids=["availability", "listings", "reviews"],
)
def test_incremental_rows_are_counted_once_for_each_source_type(
    spark, tmp_path, settings, job, dataset, sql, table, form
):
    def make_row(index):
        key = index if dataset is LISTINGS else index % 8
        return {"id": key, "listing_id": key % 2, "date": dt.date(2024, 1, 1 + key % 4)}

    rows = list(map(make_row, range(10)))
    input_dir = tmp_path / "inputs"
    ref_dir = tmp_path / "truth"
    parquet_name = f"{dataset.table}.parquet"
    csv_path = input_dir / f"{dataset.name}.csv"
    (csv_path if form == "CSV folder" else input_dir).mkdir(parents=True)
    for start, end in [(0, 3), (3, 10), (10, 10)]:
        write_table(ref_dir / parquet_name, dataset.table, rows[:end])
        if form == "CSV folder":
            (csv_path / f"{start}.csv").write_text(csv_text(dataset, rows[start:end]))
        elif form == "CSV file":
            csv_path.write_text(csv_text(dataset, rows[:end]))
        elif form == "Parquet file":
            write_table(input_dir / parquet_name, dataset.table, rows[:end])
        else:
            source_df = spark.read.parquet(str(ref_dir / parquet_name))
            Warehouse(spark, input_dir).write(dataset.raw_table, source_df)
        job(spark, str(input_dir), replace(settings, stream_batches=1))
        warehouse = Warehouse(spark, settings.output_dir)
        assert warehouse.tables() == [table]
        assert_matches_sql(warehouse.read(table), ref_dir, getattr(monitors_sql, sql))


def test_stream_rejects_changed_source_directory(spark, tmp_path, settings):
    for name in ("first", "second"):
        write_table(
            tmp_path / name / "listings.parquet" / "0.parquet", "listings", [{"id": 1}]
        )
    monitors.stream_listing_validation(spark, str(tmp_path / "first"), settings)
    with pytest.raises(ValueError, match="follows the folder .*first"):
        monitors.stream_listing_validation(spark, str(tmp_path / "second"), settings)


def test_updated_listing_in_overwritten_file_is_not_reingested(
    spark, tmp_path, settings
):
    for price, ids in [("$1", [1]), ("$22", [1, 2])]:
        rows = [{"id": key, "price": price} for key in ids]
        write_table(tmp_path / "listings.parquet", "listings", rows)
        validated_df = monitors.stream_listing_validation(
            spark, str(tmp_path), settings
        )
    assert sorted(validated_df["id", "price_clean"].collect()) == [(1, 1.0), (2, 22.0)]
