"""Tests for the CSV and GeoJSON readers and snapshot loading. All test data is synthetic."""

import datetime as dt
import gzip
import json
import random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from lodgelens.session import clone_session
from lodgelens.sources import csv_files
from lodgelens.sources.csv_files import (
    RECORD_NUMBER,
    parse_csv_contents,
    read_csv,
    write_csv,
)
from lodgelens.sources.geojson import parse_features, read_geojson_files
from lodgelens.sources.schemas import (
    CALENDAR,
    DATASETS,
    LISTINGS,
    NEIGHBOURHOODS,
    REVIEWS,
)
from lodgelens.sources.snapshot import Snapshot
from lodgelens.sources.warehouse import Warehouse
from tests.markets import BIG_ID, csv_text, feature_collection
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    largest_partition_share,
    get_physical_plan,
)

SPECIAL_CHARACTERS = 'a ,"\\\r\n\x00\u2028\ufffe\uffff01'
EDGE_CASE_TEXTS = [
    'a "b", c',
    "x\r\ny\nz",
    " padded ",
    "ends in \\",
    '"',
    '""',
    "N/A",
    "#1",
    "良 🌿",
]


def make_reviews(texts):
    day = dt.date(2024, 2, 29)
    values = (
        (BIG_ID + 1, review_id, day, 7, text, text)
        for review_id, text in enumerate(texts)
    )
    return [dict(zip(REVIEWS.columns, row)) for row in values]


def parse_contents(spark, dataset, *contents, keep=()):
    files = create_df(spark, "content string", contents)
    return parse_csv_contents(files, dataset, keep=keep).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_both_csv_readers_preserve_edge_case_text(spark, tmp_path, line_end):
    reviews = make_reviews(EDGE_CASE_TEXTS)
    content = csv_text(REVIEWS, reviews, line_end)
    (tmp_path / "reviews.csv").write_bytes(content.encode())
    from_file = read_csv(spark, str(tmp_path / "reviews.csv"), REVIEWS).collect()
    assert [row.asDict() for row in from_file] == reviews
    assert [row.asDict() for row in parse_contents(spark, REVIEWS, content)] == reviews


@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(SPECIAL_CHARACTERS, min_size=1), min_size=30, max_size=60))
def test_arbitrary_text_round_trips_through_csv(spark, texts):
    reviews = make_reviews(texts)
    assert [
        row.asDict()
        for row in parse_contents(spark, REVIEWS, csv_text(REVIEWS, reviews))
    ] == reviews


def test_large_quoted_value_parses_as_single_field(spark):
    reviews = make_reviews(['"a,\n' * 250_000])
    assert [
        row.asDict()
        for row in parse_contents(spark, REVIEWS, csv_text(REVIEWS, reviews))
    ] == reviews


def test_malformed_and_missing_fields_become_null_without_dropping_records(spark):
    header = csv_text(CALENDAR, [])
    content = header + 'x,2024-02-30,T,"$1,200.00","",2.5,7,extra\n\n5,2024-01-01,f\n,,'
    assert parse_contents(
        spark, CALENDAR, content, header, "", keep=[RECORD_NUMBER]
    ) == [
        (1, None, None, None, "$1,200.00", None, None, 7),
        (2, 5, dt.date(2024, 1, 1), False, None, None, None, None),
        (3, None, None, None, None, None, None, None),
    ]


def test_quote_in_unquoted_field_is_literal(spark):
    content = 'neighbourhood_group,neighbourhood\nN/A,5" Lane\nNone,"Quay"\n'
    assert parse_contents(spark, NEIGHBOURHOODS, content) == [
        (None, '5" Lane'),
        (None, "Quay"),
    ]


def test_filter_does_not_reparse_records(spark, odd_market):
    records = (
        Snapshot(spark, odd_market)
        .deliveries(LISTINGS)
        .filter("id > 0 AND latitude > 0")
    )
    plan = get_physical_plan(records)
    assert plan.count("split(_record") == plan.count("FileScan") == 1


def test_large_file_is_parsed_in_parallel(spark, as_if_large):
    large = make_reviews(EDGE_CASE_TEXTS * 200)
    small = make_reviews(EDGE_CASE_TEXTS)
    files = create_df(
        spark, "content string", [csv_text(REVIEWS, large), csv_text(REVIEWS, small)]
    )
    records = parse_csv_contents(files, REVIEWS, [RECORD_NUMBER], spread=True)
    expected = [
        (n, *row.values()) for rows in (large, small) for n, row in enumerate(rows, 1)
    ]
    assert_same_rows(records.collect(), expected)
    assert largest_partition_share(records) < 0.25


def test_columns_are_matched_by_header_name(spark, tmp_path):
    (tmp_path / "listings.csv.gz").write_bytes(
        gzip.compress(b"price,novel.field,id\nN/A,07,12\n")
    )
    rows = Snapshot(spark, tmp_path).table(LISTINGS).collect()
    assert [row.asDict() for row in rows] == [
        {"price": None, "novel.field": "07", "id": 12}
    ]


@pytest.mark.parametrize(
    "dataset", [CALENDAR, REVIEWS], ids=["splittable", "multi-line"]
)
def test_byte_order_mark_is_stripped_from_header(spark, tmp_path, dataset):
    (tmp_path / "export.csv").write_text(
        csv_text(dataset, [{"listing_id": 7}]), "utf-8-sig"
    )
    assert (
        read_csv(spark, str(tmp_path / "export.csv"), dataset).first().listing_id == 7
    )


def read_from_disk_and_memory(spark, folder, dataset, contents):
    for index, content in enumerate(contents):
        (folder / f"{index}.csv").write_bytes(content.encode())
    return read_csv(spark, str(folder), dataset).collect(), parse_contents(
        spark, dataset, *contents
    )


@pytest.fixture(params=["whole files", "files in pieces"])
def either_file_size(request, monkeypatch):
    if request.param == "files in pieces":
        monkeypatch.setattr(csv_files, "_WHOLE_FILE_BYTES", 0)
        monkeypatch.setattr(csv_files, "_LINES_PER_CHUNK", 3)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_mixed_line_endings_within_and_across_files(
    spark, tmp_path, dataset, either_file_size
):
    last_column = list(dataset.columns)[-1]
    lines = csv_text(
        dataset, [{last_column: number} for number in range(1, 6)]
    ).splitlines()
    endings = [
        ["\r\n"] + ["\n"] * 5,
        ["\n"] + ["\r\n"] * 5,
        ["\n", "\r\n\r\n"] * 3,
        ["\r\n"] * 6,
    ]
    contents = [
        "".join(line + end for line, end in zip(lines, ends)) for ends in endings
    ]
    for rows in read_from_disk_and_memory(spark, tmp_path, dataset, contents):
        assert sorted(float(row[last_column]) for row in rows) == sorted(
            [1, 2, 3, 4, 5] * 4
        )
        assert not any("\r" in str(row[last_column]) for row in rows)


def test_headers_are_resolved_per_file(spark, tmp_path, either_file_size):
    contents = ["id,comments\n1,a\n", '\ufeff"comments",new,id,id\nb,x,2,3\n']
    for rows in read_from_disk_and_memory(spark, tmp_path, REVIEWS, contents):
        assert sorted((row.id, row.comments) for row in rows) == [(1, "a"), (2, "b")]


def test_large_multiline_file_is_read_in_parallel(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randint(1, 60)))
        for _ in range(1500)
    ]
    reviews = make_reviews([*texts, "\n" * 200])
    content = csv_text(REVIEWS, reviews) + '1,-1,,,,a bare 5" quote\n' * 9
    (tmp_path / "reviews.csv").write_bytes(content.encode())
    monkeypatch.setattr(csv_files, "_WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(csv_files, "_LINES_PER_CHUNK", 7)
    session = clone_session(
        spark, LARGE_DATA_CONF | {"spark.sql.files.maxPartitionBytes": "16k"}
    )
    records = read_csv(session, str(tmp_path / "reviews.csv"), REVIEWS)
    unquoted_rows = [(1, -1, None, None, None, 'a bare 5" quote')] * 9
    assert_same_rows(
        records.collect(), [review.values() for review in reviews] + unquoted_rows
    )
    assert largest_partition_share(records) < 0.4


def test_type_inference_for_undeclared_columns(spark, tmp_path):
    (tmp_path / "listings.csv").write_text("price,floors,note\n5,2,1\n6,N/A,x\n")
    df = read_csv(spark, str(tmp_path), LISTINGS, infer_undeclared=True)
    assert df.collect() == [("5", 2, "1"), ("6", None, "x")]


def test_csv_write_read_round_trip(spark, tmp_path):
    content = csv_text(REVIEWS, make_reviews(EDGE_CASE_TEXTS))
    df = parse_csv_contents(create_df(spark, "content string", [content]), REVIEWS)
    write_csv(df.repartition(3), str(tmp_path / "out"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), REVIEWS).collect(), df.collect()
    )


def test_errors_identify_missing_or_unknown_input(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="listing_calendar.parquet or .*calendar.csv"
    ):
        Snapshot(spark, tmp_path).table(CALENDAR)
    with pytest.raises(ValueError, match="calender"):
        Snapshot(spark, tmp_path, {"calender": "nights.csv"})


def test_snapshot_reads_warehouse_tables(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for name, n_rows in [
        ("listings_raw", 1),
        ("listings_raw", 2),
        ("listings_merged", 3),
    ]:
        warehouse.write(name, spark.range(n_rows))
    assert Snapshot(spark, tmp_path).table(LISTINGS).count() == 2
    path_overrides = {"listings": warehouse.path("listings_merged")}
    assert Snapshot(spark, tmp_path, path_overrides).table(LISTINGS).count() == 3


def test_geojson_features(spark, tmp_path):
    ring = [[0, 0], [-1.25, 0], [1e-7, 1], [0, 0]]
    polygon = {"type": "Polygon", "bbox": [0, 0, 1, 1], "coordinates": [ring, ring]}
    multipolygon = {"type": "MultiPolygon", "coordinates": [[ring], [ring, ring]]}
    shapes = [("Café", polygon), ("Café", multipolygon), (None, None)]
    (tmp_path / "areas.geojson").write_text(feature_collection(shapes, indent=2))
    (tmp_path / "other.geojson").write_text(
        json.dumps({"type": "Feature", "features": [{}]})
    )
    rows = parse_features(
        read_geojson_files(spark, str(tmp_path)), "neighbourhood"
    ).collect()
    assert [row[:5] for row in rows] == [
        ("areas.geojson", 1, "Café", "Polygon", 8),
        ("areas.geojson", 2, "Café", "MultiPolygon", 12),
        ("areas.geojson", 3, None, None, 0),
    ]
    assert [row.geometry and json.loads(row.geometry) for row in rows] == [
        polygon,
        multipolygon,
        None,
    ]


def test_feature_collection_with_trailing_content_is_skipped(spark):
    collection = feature_collection([("Quay", None)])
    suffixes = ["\n ", " junk", "]", "] junk", collection, f",{collection}"]
    files = create_df(
        spark,
        "file_name string, content string",
        [(s, collection + s) for s in suffixes],
    )
    assert [
        row.file_name for row in parse_features(files, "neighbourhood").collect()
    ] == ["\n "]
