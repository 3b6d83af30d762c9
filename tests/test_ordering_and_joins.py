"""Tests for the skew-resistant ordering and join operators."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, lit

from lodgelens.operators import joins, ordering
from lodgelens.operators.merging import latest_per_key
from tests.markets import BIG_ID
from tests.support import (
    assert_same_rows,
    create_df,
    largest_partition_share,
    get_physical_plan,
)


def test_row_numbers_are_consecutive(spark, either_size):
    ids = random.Random(1).sample(range(BIG_ID, BIG_ID + 500), 300)
    numbered = ordering.with_row_number(
        create_df(spark, "id bigint", ids), [desc("id")], "position"
    )
    assert sorted(numbered.collect()) == list(enumerate(sorted(ids, reverse=True), 1))


def test_running_totals_reset_per_group_including_null(spark, either_size):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "z", None]), i, rng.randint(-3, 9))
        for i in range(300)
    ]
    expected = []
    for group in ("hot", "a", "z", None):
        group_rows = [row for row in rows if row[0] == group]
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [(*row, cumsum, sums[-1]) for row, cumsum in zip(group_rows, sums)]
    df = create_df(spark, "g string, i int, x bigint", rng.sample(rows, len(rows)))
    result = ordering.with_running_totals(df, ["i"], ["x"], by=["g"])
    assert_same_rows(
        result.select("g", "i", "x", "x_so_far", "x_total").collect(), expected
    )


def test_large_group_is_split_across_range_partitions(spark, as_if_large):
    df = spark.range(20_000).withColumn("g", lit("only"))
    assert (
        largest_partition_share(ordering.with_range_partition_id(df, ["g", "id"]))
        < 0.25
    )


def test_top_and_bottom_k_ranks_from_each_end(spark):
    df = create_df(spark, "name string, x int", [("a", 1), ("b", 1), ("c", 2)])
    assert sorted(ordering.top_and_bottom_k(df, ["x", "name"], 2).collect()) == [
        ("highest", 1, "c", 2),
        ("highest", 2, "b", 1),
        ("lowest", 1, "a", 1),
        ("lowest", 2, "b", 1),
    ]


def test_centred_moving_average_requires_full_window(spark):
    means = (
        spark.range(1, 9)
        .select(ordering.centred_moving_average("id", "id", 7))
        .collect()
    )
    assert [row[0] for row in means] == [None, None, None, 4, 5, None, None, None]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_plain_join(spark, either_size, how):
    df = create_df(spark, "k int", [1] * 200 + [None] * 100 + list(range(50)))
    dimension = create_df(
        spark, "k int, name string", [(k, str(k)) for k in (None, *range(40))]
    )
    joined = joins.lookup_join(df, dimension, "k", how)
    assert_same_rows(joined.collect(), df.join(dimension, "k", how).collect())


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_large_lookup_join_spreads_hot_key_across_partitions(
    spark, as_if_large, hot_key
):
    df = spark.range(0, 30_000, 1, 32).selectExpr(f"if(id % 3 > 0, {hot_key}, id) AS k")
    joined = joins.lookup_join(
        df, spark.range(30_000).selectExpr("id AS k", "id AS v"), "k"
    )
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert largest_partition_share(joined.filter("v IS DISTINCT FROM -1")) < 1 / 3


def test_fits_broadcast_accounts_for_string_size(spark):
    assert joins.fits_broadcast(spark.range(100).selectExpr("repeat('x', 1000)"))
    assert not joins.fits_broadcast(spark.range(100).selectExpr("repeat('x', 1000000)"))


def test_join_group_summary_is_null_safe(spark):
    df = create_df(spark, "g string, x int", [("a", 1), (None, 2), (None, 3)])
    joined = joins.join_group_summary(df, df.groupBy("g").count(), ["g"])
    assert_same_rows(joined.collect(), [("a", 1, 1), (None, 2, 2), (None, 3, 2)])


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark, "k int, at int, v string", [(1, 1, "a"), (1, 2, None), (2, None, "b")]
    )
    assert sorted(latest_per_key(df, ["k"], ["at"]).collect()) == [
        (1, 2, None),
        (2, None, "b"),
    ]
