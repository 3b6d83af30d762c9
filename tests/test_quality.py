"""Tests for profiling, validation and cleaning."""

import datetime as dt
import logging
import math

import pytest

from lodgelens import DEFAULT_SETTINGS, Limits
from lodgelens.operators import profiling
from lodgelens.operators.validation import count_violations
from lodgelens.plans import quality_sql
from lodgelens.plans.cleaning import clean_listings
from lodgelens.plans.listing_rules import apply_cleaning_steps, build_validation_rules
from lodgelens.plans.market import Market
from lodgelens.plans.quality import profile_distinct_approx, quality_report
from lodgelens.sources.schemas import DATASETS, LISTINGS
from lodgelens.sources.snapshot import Snapshot
from lodgelens.sources.warehouse import Warehouse
from tests.markets import write_market
from tests.support import create_df, get_physical_plan, query_duckdb, stage_totals


def test_single_column_profile_and_duplicate_counts(spark):
    df = create_df(spark, "`odd.name` string", ["a", "a", "a", "b", None, None])
    assert profiling.exact_profile({"t": df}).collect() == [
        ("t", "odd.name", "string", 6, 2, 33.33, 2)
    ]
    assert profiling.count_duplicates(df).collect() == [(6, 3, 5)]


def test_pct_missing_rounds_half_up(spark):
    df = spark.range(20_000).selectExpr("if(id < 201, NULL, 1) AS x")
    assert profiling.exact_profile({"t": df}).first().pct_missing == 1.01


def test_distinct_counts_compare_values_not_string_representations(spark):
    rows = [(["a, b"], 0.0, "x" * 99 + "a"), (["a", "b"], -0.0, "x" * 99 + "b")]
    df = create_df(spark, "list array<string>, zero double, long string", rows)
    profile = profiling.exact_profile({"t": df}).select("column_name", "n_unique")
    assert dict(profile.collect()) == {"list": 2, "zero": 1, "long": 2}


def test_sample_values(spark):
    day = dt.date(2024, 1, 2)
    rows = [
        (4, 1e21, True, day),
        (2, 1e-7, True, None),
        (1, math.nan, None, None),
        (3, 5.0, False, day),
    ]
    df = create_df(spark, "id int, `x{y}` double, flag boolean, day date", rows)
    assert profiling.collect_smallest_values(df) == {
        "id": ["1", "2", "3"],
        "x{y}": ["0.0000001", "5.0", "1000000000000000000000.0"],
        "flag": ["false", "true"],
        "day": ["2024-01-02"],
    }
    assert profiling.collect_first_values(df, order_by="id")["flag"] == [
        "true",
        "false",
        "true",
    ]


def test_collect_smallest_values_handles_trailing_rows_and_edge_cases(
    spark, either_size
):
    df = spark.range(0, 6000, 1, 3).selectExpr(
        "(6000 - id) div 3 AS i",
        "string(6000 - id) AS varied",
        "if(id < 5000, 10 * (id % 5), 15) AS between",
        "if(id < 5990, NULL, substr('éZa', 1 + id % 3, id % 2)) AS late",
        "CASE WHEN id = 0 THEN -0D WHEN id = 5999 THEN -1D ELSE double('NaN') END AS zero",
        "id = 5999 AS flag",
        "date(NULL) AS no",
    )
    assert profiling.collect_smallest_values(df) == {
        "i": ["0", "1", "2"],
        "varied": ["1", "10", "100"],
        "between": ["0", "10", "15"],
        "late": ["", "Z", "a"],
        "zero": ["-1.0", "0.0"],
        "flag": ["false", "true"],
        "no": [],
    }
    assert profiling.collect_smallest_values(df.limit(0)) == dict.fromkeys(
        df.columns, []
    )


@pytest.mark.parametrize(
    ("rows", "counts"),
    [
        ([], (0, 0, 0, 0, 0)),
        ([(None, None)], (1, 0, 0, 0, 1)),
        (
            [(None, "a"), (None, "a"), (None, None), (1, "a"), (1, "b"), (2, "a")],
            (6, 1, 2, 2, 3),
        ),
    ],
)
def test_count_duplicates_with_null_and_repeated_keys(spark, rows, counts):
    df = create_df(spark, "id int, text string", rows)
    assert profiling.count_duplicates(df, ["id"]).collect() == [counts]


def test_quality_report_avoids_per_column_and_count_only_calendar_scans(
    spark, tmp_path
):
    calendar_rows = [
        {
            "listing_id": n // 4,
            "date": dt.date(2024, 1, 1),
            "available": True,
            "price": str(n % 9),
        }
        for n in range(50_000)
    ]
    market = Market(
        spark, write_market(tmp_path, listing_calendar=calendar_rows), DEFAULT_SETTINGS
    )
    tables = {dataset.name: market.snapshot.table(dataset) for dataset in DATASETS}
    with stage_totals(spark) as totals:
        report = quality_report(market, tables)
    sizes = [(table["n_rows"], table["max_rows_per_key"]) for table in report["tables"]]
    assert sizes == [(0, 0), (len(calendar_rows), 4), (0, 0), (0, 0)]
    # Two scans for the profile, two for duplicate counts and one for sample values.
    assert totals["rows_read"] // len(calendar_rows) == 5


def test_collect_first_values_skips_nulls_in_sparse_columns(spark):
    df = spark.range(1000).selectExpr(
        "id",
        "if(id > 99, id, NULL) AS late",
        "if(id % 999 = 0, id, NULL) AS rare",
        "int(NULL) AS no",
    )
    assert profiling.collect_first_values(df, order_by="id") == {
        "id": ["0", "1", "2"],
        "late": ["100", "101", "102"],
        "rare": ["0", "999"],
        "no": [],
    }


def test_approx_distinct_counts_are_within_tolerance(spark, market):
    exact = query_duckdb(market, quality_sql.COLUMN_PROFILES).to_pylist()
    expected_by_column = {(row["table_name"], row["column_name"]): row for row in exact}
    rows = profile_distinct_approx(spark, market).collect()
    assert len(rows) == 92
    for row in rows:
        expected = expected_by_column[row.table_name, row.column_name]
        assert (row.n_rows, row.n_missing) == (
            expected["n_rows"],
            expected["n_missing"],
        )
        assert (
            abs(row.approx_unique - expected["n_unique"]) <= 0.05 * expected["n_unique"]
        )


def test_nulls_violate_only_coordinate_rules(spark):
    rows = [
        (90.0, 0, "$20,000"),
        (90.1, 1, "-$1"),
        (None, None, None),
        (math.nan, 2, "x"),
    ]
    df = create_df(spark, "latitude double, minimum_nights int, price string", rows)
    assert dict(
        count_violations(df, build_validation_rules(Limits(price_max=10_000))).collect()
    ) == {
        "negative_price": 1,
        "invalid_latitude": 3,
        "min_nights_below_floor": 1,
        "price_above_ceiling": 1,
    }
    assert (
        count_violations(spark.range(3), build_validation_rules(Limits())).collect()
        == []
    )


def test_cleaning_raises_only_for_missing_required_columns(spark, odd_market):
    listings = Snapshot(spark, odd_market).table(LISTINGS)
    reduced = listings.drop(
        "host_since", "host_response_rate", "instant_bookable", "neighbourhood"
    )
    assert len(apply_cleaning_steps(reduced, DEFAULT_SETTINGS).columns) == 80
    with pytest.raises(ValueError, match="price_clean needs"):
        apply_cleaning_steps(listings.drop("price"), DEFAULT_SETTINGS)


def test_cleaning_avoids_shuffles_and_python_udfs(spark, odd_market):
    plan = get_physical_plan(
        apply_cleaning_steps(
            Snapshot(spark, odd_market).table(LISTINGS), DEFAULT_SETTINGS
        )
    )
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_clean_listings_writes_full_table_and_overwrites(
    spark, odd_market, settings, caplog
):
    with caplog.at_level(logging.INFO, "lodgelens"):
        for _ in range(2):
            clean_listings(spark, odd_market, settings)
    stored = Warehouse(spark, settings.output_dir).read("listings_clean")
    assert (stored.count(), len(stored.columns)) == (360, 83)
    assert dict(stored.dtypes)["price"] == "string"
    assert "360 listings in, 360 out" in caplog.text
