"""Tests for scans and shuffles in physical plans."""

import re

import pytest

from lodgelens.operators.ordering import with_running_totals
from lodgelens.plans import availability, demand, hosts, prices
from lodgelens.session import materialize
from tests.support import get_physical_plan, without_cross_joins_or_python


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", get_physical_plan(df))
    return {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    }


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (availability.daily_availability, {"date", "available"}),
        (hosts.top_hosts, {"host_id", "host_name", "id"}),
        (prices.price_skew_summary, {"price", "room_type"}),
        (
            demand.listing_demand_summary,
            {"id", "price", "listing_id", "date", "available"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, sample_market, job, columns):
    assert get_scanned_columns(job(spark, sample_market)) == columns


def test_source_column_filters_are_pushed_down_and_prices_are_parsed_only_once(
    spark, sample_market
):
    plan = get_physical_plan(prices.reviews_price_density(spark, sample_market))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(number_of_reviews,1\)", plan
    )
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1


def test_top_hosts_avoids_global_sort(spark, sample_market):
    plan = get_physical_plan(hosts.top_hosts(spark, sample_market))
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1


def test_running_totals_shuffle_rows_once_and_send_only_totals_to_one_partition(
    spark, as_if_large
):
    plan = get_physical_plan(with_running_totals(spark.range(1000), ["id"], ["id"]))
    exchanges = re.findall(r"Exchange (\w+)", plan)
    assert exchanges == [
        "shufflepartitionidpassthrough",
        "SinglePartition",
        "hashpartitioning",
    ]
    assert re.search(
        r"Exchange SinglePartition.*\n.*HashAggregate\(keys=\[_slice", plan
    )


def test_python_udf_before_checkpoint_is_detected(spark):
    with pytest.raises(AssertionError), without_cross_joins_or_python(spark):
        mapped = spark.range(3).mapInArrow(lambda batches: batches, "id bigint")
        materialize(mapped).selectExpr("id + 1").collect()
