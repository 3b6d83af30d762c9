"""Geospatial analysis of listings: area assignment and nearest-neighbour price benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.operators.spatial import (
    has_valid_coordinates,
    find_nearest_neighbours,
    join_points_to_polygons,
)
from lodgelens.plans.market import AREA, Market

_N_COMPARABLES = 10


def locate_listings_in_areas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each listing's area by point-in-polygon join, and compare it with the declared area.

    Where areas overlap, the declared area is preferred, then the first in name order.
    """
    market = Market(spark, data_dir, settings)
    listings_df = market.facts("id", AREA, "latitude", "longitude")
    boundaries_df = market.snapshot.boundaries().filter("neighbourhood IS NOT NULL")
    matched_df = join_points_to_polygons(
        listings_df.filter(has_valid_coordinates()).drop(AREA),
        boundaries_df,
        "neighbourhood",
    )
    area_names_df = matched_df.groupBy("id").agg(
        collect_set("neighbourhood").alias("names")
    )
    in_declared_area = array_contains("names", col(AREA))
    status = (
        when(~has_valid_coordinates(), "no_position")
        .when(isnull("names"), "outside")
        .when(in_declared_area, "agrees")
        .otherwise("differs")
    )
    return listings_df.join(area_names_df, "id", "left").select(
        "id",
        when(in_declared_area, col(AREA))
        .otherwise(array_min("names"))
        .alias("located_area"),
        coalesce(array_size("names"), lit(0)).cast("bigint").alias("n_areas"),
        status.alias("status"),
    )


def nearby_price_benchmark(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each listing's price with the median of the ten nearest listings of its room type.

    Only listings with a valid price, a room type and valid coordinates are included. The
    benchmark is null if there are fewer than ten comparables.
    """
    prices_df = Market(spark, data_dir, settings).prices(
        "id", "room_type", "latitude", "longitude"
    )
    valid_df = prices_df.filter(has_valid_coordinates() & isnotnull("room_type"))
    sorted_prices = sort_array("neighbours.price")
    median = (
        get(sorted_prices, (_N_COMPARABLES - 1) // 2) / 2
        + get(sorted_prices, _N_COMPARABLES // 2) / 2
    )
    benchmark = when(size("neighbours") == _N_COMPARABLES, median)
    return find_nearest_neighbours(
        valid_df, "id", "room_type", _N_COMPARABLES, ["price"]
    ).select(
        "id",
        "price",
        col("neighbours.id").alias("comparable_ids"),
        benchmark.alias("benchmark_price"),
        try_divide("price", benchmark).alias("price_ratio"),
    )
