"""Tests for quantiles, histograms and other summary statistics, using NumPy as the reference."""

import math

import numpy as np
import pytest

from lodgelens.operators import quantiles, summaries
from lodgelens.plans.areas import (
    neighbourhood_price_quartiles_approx,
    top_neighbourhoods_by_price,
)
from lodgelens.plans.market_sql import WITH_LISTINGS
from tests.markets import write_market
from tests.support import close, create_df, query_duckdb


def test_quantiles_interpolate(spark, either_size):
    rng = np.random.default_rng(3)
    groups = {
        "tied": rng.integers(0, 5, 400).astype(float),
        "distinct": rng.normal(size=101),
        "even": np.array([1.0, 2.0, 4.0, 10.0]),
        "single": np.array([7.5]),
    }
    rows = [
        (name, x) for name, values in groups.items() for x in [*values, None, math.nan]
    ]
    probabilities = [0, 0.025, 0.25, 0.5, 0.9, 1]
    dist_df = quantiles.build_distribution(
        create_df(spark, "g string, x double", rows), "x", ["g"]
    )
    actual = dist_df.groupBy("g").agg(*map(quantiles.quantile, probabilities)).collect()
    assert {row.g: list(row[1:]) for row in actual} == {
        name: close(list(np.quantile(values, probabilities)))
        for name, values in groups.items()
    }


def test_summary_of_all_null_column(spark):
    assert quantiles.summarize(create_df(spark, "x double", [None]), "x").collect() == [
        (0, None, None)
    ]


def test_whiskers_never_end_inside_the_box(spark):
    box_df = quantiles.box_plot_summary(
        create_df(spark, "x double", [0.0, 100.0, 100.0, 100.0]), "x"
    )
    assert box_df.collect() == [(4, 75.0, 100.0, 100.0, 75.0, 100.0, 1)]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0.0, 5.0, 10.0], 2),
        ([3.0, 3.0], 4),
        ([round(1 + i / 100, 2) for i in range(401)], 40),
    ],
    ids=["closed last bin", "constant", "values on edges"],
)
def test_histograms(spark, values, bins):
    rows = sorted(
        summaries.compute_histogram(
            create_df(spark, "x double", values), "x", bins
        ).collect()
    )
    counts, edges = np.histogram(values, bins)
    assert rows == list(zip(range(bins), edges[:-1], edges[1:], counts))


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([11] + [1] * 9, (10, 9, 90.0, 1, 55.0)),
        ([2] * 25, (25, 0, 0.0, 2, 8.0)),
        ([3, 1], (2, 1, 50.0, 0, None)),
    ],
)
def test_concentration(spark, sizes, expected):
    assert (
        summaries.compute_concentration(
            create_df(spark, "n bigint", sizes), "n"
        ).first()
        == expected
    )


def test_skewness_is_null_for_constant_values(spark):
    df = create_df(spark, "g string, x double", [("a", 0.1)] * 37)
    rows = summaries.summarise_skewness(df, "x", "g", "all").collect()
    assert [(row.skew, row.skew_log) for row in rows] == [(None, None)] * 2


def test_ranking_excludes_neighbourhoods_below_min_group_size(spark, tmp_path):
    prices = {
        "Nine": ["$900"] * 9 + ["$9,999.00"],
        "b": ["$50"] * 10,
        "Z": ["$40", "$60"] * 5,
    }
    market = write_market(
        tmp_path,
        listings=[
            {"neighbourhood_cleansed": a, "price": p} for a in prices for p in prices[a]
        ],
        neighbourhoods=[{"neighbourhood": area} for area in [*prices, "Nine"]],
    )
    ranking_df = top_neighbourhoods_by_price(spark, market)
    assert ranking_df.collect() == [(1, "Z", 10, 50.0), (2, "b", 10, 50.0)]


def test_approx_quartiles_are_within_one_percent_rank_error(spark, market):
    sql = "SELECT neighbourhood_name, list(price) FROM located GROUP BY ALL HAVING count(*) >= 10"
    prices_by_area = dict(
        zip(*query_duckdb(market, WITH_LISTINGS + sql).to_pydict().values())
    )
    rows = neighbourhood_price_quartiles_approx(spark, market).collect()
    assert {row.neighbourhood_name for row in rows} == set(prices_by_area)
    for row in rows:
        prices = np.array(prices_by_area[row.neighbourhood_name])
        assert (row.n, row.min_price, row.max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for probability, estimate in {
            0.25: row.q1,
            0.5: row.median,
            0.75: row.q3,
        }.items():
            assert (prices < estimate).sum() <= (probability + 0.01) * row.n + 1
            assert (prices <= estimate).sum() >= (probability - 0.01) * row.n - 1
