"""Tests for the delivery ledger, type inference and warehouse refresh with hand-computed results."""

import csv
import datetime as dt
import io

import pytest

from lodgelens.plans import deliveries
from lodgelens.sources.schemas import (
    CALENDAR,
    DATASETS,
    LISTINGS,
    NEIGHBOURHOODS,
    REVIEWS,
)
from lodgelens.sources.warehouse import Warehouse
from tests.markets import export_file, write_market
from tests.support import assert_same_rows, query_duckdb

# Synthetic files that are deliberately malformed.
SCHEMA_DRIFT_CSV = 'date,listing_id,note,date\r\n2024-01-01,1,"a\r\nb",x\n\n2024-02-30,two,,\r\n2024-01-03\n'
FILES = [
    export_file(1, CALENDAR, SCHEMA_DRIFT_CSV),
    export_file(2, NEIGHBOURHOODS, ""),
    export_file(
        3, NEIGHBOURHOODS, "neighbourhood_group,neighbourhood\nN/A,Quay\nN/A,Quay,more"
    ),
    export_file(4, REVIEWS, []) | {"dataset": "photos"},
]
MISSING_COLUMNS = [
    "available",
    "price",
    "adjusted_price",
    "minimum_nights",
    "maximum_nights",
]
EXPECTED_LEDGER_ROWS = [
    (1, "calendar", MISSING_COLUMNS, ["note"], True, 3, 1, 2, 2),
    (2, "neighbourhoods", list(NEIGHBOURHOODS.columns), [], False, 0, 0, 0, 0),
    (3, "neighbourhoods", [], [], False, 2, 1, 0, 1),
]


def day(day_of_month):
    return dt.date(2024, 1, day_of_month)


def inject_write_failure(monkeypatch, method_name, failing_table):
    original_write = getattr(Warehouse, method_name)

    def write_or_raise(warehouse, table_name, *args):
        if table_name == failing_table:
            raise InterruptedError
        return original_write(warehouse, table_name, *args)

    monkeypatch.setattr(Warehouse, method_name, write_or_raise)


def test_ledger_records_each_file_exactly_once_after_interruption(
    spark, tmp_path, settings, monkeypatch
):
    market = write_market(tmp_path / "market", export_files=FILES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "append", "neighbourhoods_delivered")
        deliveries.delivery_load_ledger(spark, market, settings)
    late_file = export_file(0, CALENDAR, [{"listing_id": 9}])
    write_market(tmp_path / "market", export_files=[*FILES, late_file])
    for _ in range(2):
        ledger_df = deliveries.delivery_load_ledger(spark, market, settings)
        assert sorted(ledger_df.collect()) == [
            (0, "calendar", [], [], False, 1, 0, 0, 0),
            *EXPECTED_LEDGER_ROWS,
        ]

    warehouse = Warehouse(spark, settings.output_dir)
    calendar_df = warehouse.read("calendar_delivered")[
        "file_id", "record_number", "listing_id", "date"
    ]
    assert sorted(calendar_df.collect()) == [
        (0, 1, 9, None),
        (1, 1, 1, day(1)),
        (1, 2, None, None),
        (1, 3, None, day(3)),
    ]
    assert sorted(warehouse.read(deliveries.FLAWED_RECORDS).collect()) == [
        (1, 2, ["2024-02-30", "two", "", ""], "unfit date, unfit listing_id"),
        (1, 3, ["2024-01-03"], "ragged"),
        (3, 2, ["N/A", "Quay", "more"], "ragged"),
    ]


def test_ledger_record_counts_match_python_csv_reader(spark, market):
    files = query_duckdb(
        market, "SELECT file_id, content FROM export_files"
    ).to_pylist()
    expected = {
        file["file_id"]: len(
            list(csv.DictReader(io.StringIO(file["content"], newline="")))
        )
        for file in files
    }
    ledger_df = deliveries.delivery_load_ledger(spark, market)
    assert dict(ledger_df["file_id", "n_records"].collect()) == expected


def test_inferred_type_must_parse_every_value(spark, tmp_path, settings):
    contents = [
        "flag,whole,Whole,big,day,odd,none\nt,+7,1e3,1,2024-01-01,N/A,\n"
        "f,-8,2,2,2024-01-02,1e999,\n",
        f"big,day,big\n{2**63},,x\n",
    ]
    unknown_dataset = {"dataset": "../new"}
    files = [
        export_file(file_id, REVIEWS, text) | unknown_dataset
        for file_id, text in enumerate(contents)
    ]
    files.append(export_file(9, LISTINGS, "beds\nN/A\n2\n"))
    market = write_market(tmp_path / "market", export_files=files)
    assert_same_rows(
        deliveries.infer_export_types(spark, market, settings).collect(),
        [
            ("../new", "flag", "boolean", 2, 2, 0, 0, 0),
            ("../new", "whole", "bigint", 2, 0, 2, 2, 0),
            ("../new", "Whole", "double", 2, 0, 1, 2, 0),
            ("../new", "big", "double", 3, 0, 2, 3, 0),
            ("../new", "day", "date", 2, 0, 0, 0, 2),
            ("../new", "odd", "string", 2, 0, 0, 0, 0),
            ("../new", "none", "string", 0, 0, 0, 0, 0),
            ("listings", "beds", "bigint", 1, 0, 1, 1, 0),
        ],
    )
    inferred_df = Warehouse(spark, settings.output_dir).read("new_inferred")
    assert_same_rows(
        inferred_df["flag", "whole", "Whole_", "big", "day", "odd"].collect(),
        [
            (True, 7, 1000.0, 1.0, day(1), "N/A"),
            (False, -8, 2.0, 2.0, day(2), "1e999"),
            (None, None, None, 2.0**63, None, None),
        ],
    )


def write_recrawled_market(market_dir):
    def make_listing(listing_id, host_id, neighbourhood, price, scraped_day):
        fields = (
            "id",
            "host_id",
            "neighbourhood_cleansed",
            "price",
            "last_scraped",
            "host_name",
        )
        return dict(
            zip(
                fields,
                (
                    listing_id,
                    host_id,
                    neighbourhood,
                    price,
                    str(day(scraped_day)),
                    f"host of {price}",
                ),
            )
        )

    def make_calendar_row(listing_id, day_of_month, available):
        return {
            "listing_id": listing_id,
            "date": day_of_month and day(day_of_month),
            "available": available,
        }

    recrawled = [
        (1, 5, "Alley", "$11", 6),
        (2, 5, "Quay", "$22", 4),
        (3, 4, "quay", "$33", 1),
    ]
    return write_market(
        market_dir,
        listings=[
            make_listing(1, 70, "Quay", "$10", 5),
            make_listing(2, 60, "Mill", "$20", 5),
        ],
        listing_calendar=[make_calendar_row(1, 1, False)] * 2
        + [make_calendar_row(2, 1, True)] * 2,
        reviews=[{"listing_id": 1, "id": 8}] * 2 + [{"listing_id": 1, "id": 9}],
        neighbourhoods=[{"neighbourhood": name} for name in ("Quay", "Mill", "Quay")],
        export_files=[
            export_file(
                1,
                LISTINGS,
                [*(make_listing(*values) for values in recrawled), {"id": "?"}],
            ),
            export_file(
                2,
                CALENDAR,
                [make_calendar_row(1, 1, False), make_calendar_row(1, 1, True)],
                day=9,
            ),
            export_file(
                3,
                CALENDAR,
                [
                    make_calendar_row(1, 1, False),
                    make_calendar_row(3, 2, None),
                    make_calendar_row(3, None, True),
                ],
            ),
            export_file(4, REVIEWS, [{"listing_id": 3, "id": 9}]),
            export_file(
                5,
                NEIGHBOURHOODS,
                "neighbourhood,neighbourhood_group\nAlley,\nQuay,West",
            ),
        ],
    )


def test_refresh_preserves_surrogate_keys_and_is_idempotent_after_interruption(
    spark, tmp_path, settings, monkeypatch, either_size
):
    market = write_recrawled_market(tmp_path / "market")
    warehouse = Warehouse(spark, settings.output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "write", "reviews_merged")
        deliveries.refresh_warehouse_from_crawl(spark, market, settings)
    for _ in range(2):
        rows = deliveries.refresh_warehouse_from_crawl(
            spark, market, settings
        ).collect()
        assert sorted(rows) == [
            (1, 4, 3, 11.0, 1, 1, 1),
            (2, 1, 1, 20.0, 2, 2, 0),
            (3, 3, None, 33.0, 1, 0, 1),
        ]
        assert sorted(
            warehouse.read("dim_host")["host_key", "host_id", "host_name"].collect()
        ) == [
            (1, 60, "host of $20"),
            (2, 70, "host of $10"),
            (3, 4, "host of $33"),
            (4, 5, "host of $11"),
        ]
        neighbourhoods = sorted(warehouse.read("dim_neighbourhood").collect())
        assert neighbourhoods == [
            (1, "Mill", None),
            (2, "Quay", "West"),
            (3, "Alley", None),
        ]
        assert sorted(row[0] for row in warehouse.read("dim_date").collect()) == [
            day(1),
            day(2),
        ]
        report = warehouse.read_json(deliveries.REFRESH_REPORT)
        assert [list(counts.values())[1:] for counts in report.values()] == [
            [1, 1, 1, 1],
            [1, 1, 1, 2],
            [0, 1, 0, 0],
            [1, 1, 0, 0],
        ]
    for dataset in DATASETS:
        assert dict(warehouse.read(dataset.merged_table).dtypes) == dataset.columns


@pytest.mark.parametrize(
    "job",
    [
        deliveries.delivery_load_ledger,
        deliveries.infer_export_types,
        deliveries.refresh_warehouse_from_crawl,
    ],
)
def test_empty_market_returns_no_rows(spark, empty_market, job):
    assert job(spark, empty_market).collect() == []
