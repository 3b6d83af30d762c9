"""Tests for overwriting, upserting and looking up warehouse outputs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from lodgelens.sources import warehouse as warehouse_module
from lodgelens.sources.warehouse import Warehouse
from tests.support import create_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "a warehouse", origin="first")


def test_new_session_reads_overwritten_table_by_name(spark, warehouse):
    warehouse.write("numbers", spark.range(5))
    previous_location = warehouse.location("numbers")
    warehouse.write("numbers", warehouse.read("numbers").filter("id < 2"))
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root)
    reopened_warehouse.register_views()
    assert reopened_warehouse.tables() == ["numbers"]
    assert reopened_warehouse.spark.sql("SELECT count(*) FROM numbers").first()[0] == 2
    assert reopened_warehouse.superseded("numbers") == [previous_location]


def test_catalog_points_to_latest_version(spark, tmp_path):
    spark.sql(f"CREATE DATABASE example_bay LOCATION '{tmp_path / 'database'}'")
    for n_rows in (5, 2):
        Warehouse(spark, tmp_path, database="example_bay").write(
            "numbers", spark.range(n_rows)
        )
        assert spark.newSession().table("example_bay.numbers").count() == n_rows


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.write("numbers", spark.range(5))
    failing_df = spark.range(0, 8, 1, 8).filter(
        assert_true(col("id") < 7, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.write("numbers", failing_df)
    assert warehouse.read("numbers").count() == 5


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="no table numbers"):
        warehouse.read("numbers")


def test_upserts_replace_by_key_and_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "_MAX_CHANGE_SETS", 2)
    expected = {}
    for changes in ({1: "a", 2: "b"}, {2: None}, {2: None}, {3: "c"}, {1: "d"}):
        warehouse.upsert(
            "latest", create_df(spark, "k int, v string", changes.items()), ["k"]
        )
        expected |= changes
        assert sorted(warehouse.read("latest").collect()) == sorted(expected.items())
    assert len(warehouse.superseded("latest")) == 3


def test_reports_are_single_files(spark, warehouse):
    warehouse.write_json("report.json", {"old": 1})
    warehouse.write_json("report.json", {"é": [False, None]})
    warehouse.write_csv(
        "table.csv", create_df(spark, "name string, x double", [('a, "b"', None)])
    )
    assert warehouse.read_json("report.json") == {"é": [False, None]}
    (csv_path,) = Path(warehouse.path("table.csv")).glob("*/*.csv")
    assert csv_path.read_text() == 'name,x\n"a, ""b""",\n'


def test_outputs_are_current_only_for_their_origin(spark, warehouse):
    warehouse.write("numbers", spark.range(1))
    warehouse.write_json("report.json", {})
    other_warehouse = Warehouse(spark, warehouse.root, origin="second")
    names = ["numbers", "report.json", "absent"]
    assert list(map(warehouse.is_current, names)) == [True, True, False]
    assert not any(map(other_warehouse.is_current, names))
