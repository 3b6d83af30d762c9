"""Tests for multi-output jobs, the staged pipeline and the CLI."""

import logging
import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lodgelens import DEFAULT_SETTINGS, Settings, cli, load_settings
from lodgelens.jobs import JOBS
from lodgelens.plans import (
    areas_sql,
    availability_sql,
    features,
    features_sql,
    full_run,
    hosts_sql,
    overview,
    overview_sql,
    price_regression,
    prices_sql,
    star_schema,
    star_schema_sql,
)
from lodgelens.plans.market import Market
from lodgelens.sources.schemas import DATASETS, LISTINGS
from lodgelens.sources.warehouse import Warehouse
from tests import markets
from tests.support import assert_matches_sql, query_duckdb


def test_overview_writes_star_schema_and_all_figure_tables(spark, market, settings):
    overview_df = overview.market_overview_report(spark, market, settings)
    assert_matches_sql(overview_df, market, overview_sql.MARKET_OVERVIEW_REPORT)
    sql_by_table = {
        "dim_neighbourhood": star_schema_sql.DIM_NEIGHBOURHOOD,
        "dim_host": star_schema_sql.DIM_HOST,
        "dim_date": star_schema_sql.DIM_DATE,
        "fact_listing": star_schema_sql.FACT_LISTING,
        "figure_histograms": prices_sql.DISTRIBUTION_HISTOGRAMS,
        "figure_price_boxes": prices_sql.PRICE_BOX_SUMMARY,
        "figure_host_curve": hosts_sql.HOST_PORTFOLIO_CURVE,
        "figure_area_map": areas_sql.NEIGHBOURHOOD_PRICE_MAP,
        "figure_dearest_areas": areas_sql.TOP_NEIGHBOURHOODS_BY_PRICE,
        "figure_daily_availability": availability_sql.DAILY_AVAILABILITY,
        "figure_weekday_availability": availability_sql.WEEKDAY_AVAILABILITY,
        "figure_review_price_grid": prices_sql.REVIEWS_PRICE_DENSITY,
        "figure_parking_by_area": areas_sql.PARKING_BY_NEIGHBOURHOOD,
    }
    warehouse = Warehouse(spark, settings.output_dir)
    assert warehouse.tables() == sorted(sql_by_table)
    for name, sql in sql_by_table.items():
        assert_matches_sql(warehouse.read(name), market, sql)

    column_profiles = star_schema.star_schema_dictionary(
        spark, market, settings
    ).collect()
    assert len(column_profiles) == 3 + 11 + 7 + 29
    tables = {
        name: query_duckdb(market, sql_by_table[name])
        for name in star_schema.STAR_TABLES
    }
    for profile in column_profiles:
        values = tables[profile.table_name][profile.column_name].to_pylist()
        non_missing = [
            value for value in values if value is not None and value == value
        ]
        expected_counts = (
            len(values),
            len(values) - len(non_missing),
            len(set(non_missing)),
        )
        assert (profile.n_rows, profile.n_missing, profile.n_unique) == expected_counts
    assert warehouse.superseded("fact_listing") == []


def get_executed_stages(caplog):
    prefix = "Running stage "
    stages = [
        line.removeprefix(prefix) for line in caplog.messages if line.startswith(prefix)
    ]
    caplog.clear()
    return stages


def test_interrupted_run_resumes_at_failed_stage(
    spark, odd_market, settings, monkeypatch, caplog
):
    def fail_stage(_):
        raise InterruptedError

    caplog.set_level(logging.INFO, "lodgelens")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "publish_hypotheses", fail_stage)
        full_run.snapshot_full_run(spark, odd_market, settings)
    assert get_executed_stages(caplog) == ["profile", "clean", "model", "test"]

    rows = full_run.snapshot_full_run(spark, odd_market, settings).collect()
    assert get_executed_stages(caplog) == ["test", "regress"]
    table_sizes = query_duckdb(
        odd_market, star_schema_sql.STAR_SCHEMA_SIZES
    ).to_pylist()
    assert set(rows) == {
        ("profile", "quality_report", 94),
        ("clean", "listings_clean", 360),
        *(("model", table["table_name"], table["n_rows"]) for table in table_sizes),
        ("test", "hypothesis_results", 5),
        ("regress", "ci_by_room_type", 4),
        ("regress", "correlation_matrix", 6),
        ("regress", "regression_results", 1),
    }

    full_run.snapshot_full_run(spark, odd_market, settings, stage="clean")
    assert full_run.snapshot_full_run(spark, odd_market, settings).collect() == rows
    assert get_executed_stages(caplog) == ["clean"]


def test_changed_inputs_or_settings_invalidate_outputs(spark, tmp_path, settings):
    market = markets.write_market(tmp_path / "market", listings=[{"id": 1}])
    full_run.snapshot_full_run(spark, market, settings, stage="clean")
    other_settings = replace(settings, sentinel_price=1)
    with pytest.raises(ValueError, match="needs a current listings_clean"):
        full_run.snapshot_full_run(spark, market, other_settings, stage="model")
    markets.write_market(tmp_path / "market", listings=[{"id": 1}, {"id": 2}])
    with pytest.raises(ValueError, match="needs a current listings_clean"):
        full_run.snapshot_full_run(spark, market, settings, stage="model")


def test_detects_same_size_file_change_in_input_directory(spark, tmp_path, settings):
    part_file = tmp_path / "listings.csv" / "part.csv"
    part_file.parent.mkdir()
    for price in (100, 900):
        part_file.write_text(
            markets.csv_text(LISTINGS, [{"id": 1, "price": f"${price}"}])
        )
        market = star_schema.ensure_fact_market(Market(spark, str(tmp_path), settings))
        assert market.prices().collect() == [(price,)]


def test_cli_write_job_requires_output_dir_and_overwrites_tables(
    spark, odd_market, tmp_path, capsys
):
    command = ["dim_neighbourhood", "--data-dir", odd_market]
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "give --output-dir" in capsys.readouterr().err
    for _ in range(2):
        cli.main([*command, "--output-dir", str(tmp_path)])
    assert len(Warehouse(spark, tmp_path).superseded("dim_neighbourhood")) == 1
    cli.main(["price_feature_matrix", "--data-dir", odd_market])


def test_regression_and_features_read_stored_fact_table(spark, odd_market, settings):
    before = price_regression.regression_report(spark, odd_market, settings).collect()
    warehouse = Market(spark, odd_market, settings).warehouse
    doubled_df = warehouse.read(star_schema.UNKEYED_FACT).withColumn(
        "price", col("price") * 2
    )
    warehouse.write("fact_listing", doubled_df)
    after = price_regression.regression_report(spark, odd_market, settings).collect()
    assert after[0].coefficient - before[0].coefficient == pytest.approx(math.log(2))
    features_df = features.price_feature_matrix(spark, odd_market, settings)
    halved_df = features_df.withColumn("log_price", col("log_price") - math.log(2))
    assert_matches_sql(halved_df, odd_market, features_sql.PRICE_FEATURE_MATRIX)


def test_cli_runs_on_directory_of_raw_files(spark, tmp_path, odd_market, capsys):
    tables = markets.make_edge_case_tables()
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for dataset in DATASETS:
        content = markets.csv_text(dataset, tables[dataset.table])
        (raw_dir / f"{dataset.name}.csv").write_bytes(content.encode())
    (raw_dir / "neighbourhoods.geojson").write_text(
        tables["boundary_files"][0]["content"]
    )
    config = tmp_path / "market.toml"
    config.write_text(f'data_dir = "{raw_dir}"\noutput_dir = "{tmp_path / "out"}"\n')

    cli.main(
        [
            "market_overview_report",
            "--config",
            str(config),
            "--export",
            str(tmp_path / "csv"),
        ]
    )
    exported_df = spark.read.csv(str(tmp_path / "csv"), header=True, inferSchema=True)
    assert_matches_sql(exported_df, odd_market, overview_sql.MARKET_OVERVIEW_REPORT)
    cli.main(["snapshot_full_run", "--config", str(config), "--stage", "clean"])
    assert "|clean|listings_clean|      360|" in capsys.readouterr().out


def test_cli_requires_data_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["top_hosts"])
    assert "--data-dir" in capsys.readouterr().err


def test_cli_reports_missing_model_path(spark, odd_market, tmp_path, capsys):
    dir_args = ["--data-dir", odd_market, "--output-dir", str(tmp_path)]
    with pytest.raises(SystemExit):
        cli.main(["rescore_listing_prices", *dir_args])
    assert f"found no {tmp_path}/price_model.json" in capsys.readouterr().err


def test_settings_override_calendar_and_price_rules(spark, odd_market):
    settings = Settings(
        weekend_days=(5, 6), festival_months=(), sentinel_price=0, min_group_size=1
    )
    for day in star_schema.dim_date(spark, odd_market, settings).collect():
        assert (day.is_weekend, day.is_festival_month) == (
            day.date_key.weekday() in (4, 5),
            False,
        )
    sql = areas_sql.NEIGHBOURHOOD_MEDIAN_PRICES.replace("- 9999", "- 0").replace(
        ">= 10", ">= 1"
    )
    actual_df = JOBS["neighbourhood_median_prices"](spark, odd_market, settings)
    assert_matches_sql(actual_df, odd_market, sql)


def test_example_config_matches_defaults():
    example = load_settings(Path(__file__).parents[1] / "market.example.toml")
    overrides = ("market_name", "snapshot_date", "data_dir", "output_dir")
    assert example.snapshot_date == "2023-10-15"
    assert example == replace(
        DEFAULT_SETTINGS, **{key: getattr(example, key) for key in overrides}
    )


def test_unknown_setting_raises_error(tmp_path):
    (tmp_path / "market.toml").write_text("[limits]\nprice_maximum = 5\n")
    with pytest.raises(ValueError, match="price_maximum"):
        load_settings(tmp_path / "market.toml")


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
