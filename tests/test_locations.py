"""Tests for spatial joins, using hand-built geometries and brute-force reference results."""

import json
import math
import random

import numpy as np
import pytest

from lodgelens.operators.spatial import find_nearest_neighbours
from lodgelens.plans import locations
from lodgelens.plans.market_sql import BOUNDARY_FEATURES, WITH_LISTINGS
from tests.markets import feature_collection, write_market
from tests.support import assert_same_rows, create_df, query_duckdb, stage_totals


def square(west, south, side):
    corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    return [[west + side * x, south + side * y] for x, y in corners]


def test_point_in_polygon_handles_holes_multipolygons_and_overlaps(
    spark, tmp_path, either_size
):
    polygon = {"type": "Polygon", "coordinates": [square(0, 0, 10), square(4, 4, 2)]}
    multipolygon = {
        "type": "MultiPolygon",
        "coordinates": [[square(8, 8, 4)], [square(5, 5, 1e-4)]],
    }
    line = {"type": "MultiLineString", "coordinates": [square(-90, -90, 180)]}
    boundaries = [
        ("Ring", polygon),
        ("Ring", polygon),
        ("Isles", multipolygon),
        (None, polygon),
        ("Line", line),
    ]
    cases = [
        (1, 1, "Ring", "Ring", 1, "agrees"),
        (1, 1, "ring", "Ring", 1, "differs"),
        (9, 9, "Ring", "Ring", 2, "agrees"),
        (9, 9, None, "Isles", 2, "differs"),
        (4.5, 4.5, "Ring", None, 0, "outside"),
        (5.00005, 5.00005, "Ring", "Isles", 1, "differs"),
        (4, 2, "Ring", "Ring", 1, "agrees"),
        (90, -180, "Ring", None, 0, "outside"),
        (91, 1, "Ring", None, 0, "no_position"),
        (1, math.nan, "Ring", None, 0, "no_position"),
        (None, 1, "Ring", None, 0, "no_position"),
    ]
    fields = ("latitude", "longitude", "neighbourhood_cleansed")
    market = write_market(
        tmp_path,
        listings=[
            {"id": listing_id, **dict(zip(fields, case))}
            for listing_id, case in enumerate(cases)
        ],
        boundary_files=[
            {
                "file_name": "a",
                "content": feature_collection([*boundaries, ("No", None)]),
            }
        ],
    )
    actual = sorted(locations.locate_listings_in_areas(spark, market).collect())
    assert actual == [(listing_id, *case[3:]) for listing_id, case in enumerate(cases)]


def test_point_in_polygon_matches_brute_force(spark, sample_market):
    listings = query_duckdb(
        sample_market, "SELECT id, longitude, latitude FROM listings"
    ).to_pandas()
    points = (listings.longitude + 1j * listings.latitude).to_numpy()[:, None]

    def is_inside_ring(ring):
        vertex_offsets = np.array(ring) @ [1, 1j] - points
        return (
            np.abs(
                np.angle(vertex_offsets[:, 1:] * vertex_offsets[:, :-1].conj()).sum(
                    axis=1
                )
            )
            > 1
        )

    area_masks = {}
    boundaries_sql = f"FROM {BOUNDARY_FEATURES} WHERE geometry IS NOT NULL"
    for boundary in query_duckdb(sample_market, boundaries_sql).to_pylist():
        geometry = json.loads(boundary["geometry"])
        name = boundary["neighbourhood"]
        coordinates = geometry["coordinates"]
        for exterior, *holes in (
            [coordinates] if geometry["type"] == "Polygon" else coordinates
        ):
            in_polygon = np.all(
                [is_inside_ring(exterior), *(~is_inside_ring(hole) for hole in holes)],
                axis=0,
            )
            area_masks[name] = area_masks.get(name, False) | in_polygon
    located_df = locations.locate_listings_in_areas(spark, sample_market)
    assert dict(located_df["id", "n_areas"].collect()) == dict(
        zip(listings.id, sum(area_masks.values()))
    )


def compute_brute_force_benchmarks(market):
    sql = f"""{WITH_LISTINGS} SELECT id, room_type, price, latitude, longitude FROM priced
        WHERE room_type NOTNULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 ORDER BY id"""
    for _, group_df in query_duckdb(market, sql).to_pandas().groupby("room_type"):
        ids = group_df.id.to_numpy()
        prices = group_df.price.to_numpy()
        lat, lon = np.radians([group_df.latitude, group_df.longitude])
        xyz = np.column_stack(
            [*(np.cos(lat) * [np.cos(lon), np.sin(lon)]), np.sin(lat)]
        )
        for i, point in enumerate(xyz):
            diff_norm, sum_norm = (
                np.linalg.norm(xyz + sign * point, axis=1) for sign in (-1, 1)
            )
            order = np.argsort(
                np.round(2 * 6371e6 * np.arctan2(diff_norm, sum_norm)), kind="stable"
            )
            nearest = order[order != i][:10]
            price = float(prices[i])
            median = float(np.median(prices[nearest])) if len(nearest) == 10 else None
            ratio = price / median if median else None
            yield int(ids[i]), price, ids[nearest].tolist(), median, ratio


def test_price_benchmarks_match_brute_force(spark, market):
    actual = locations.nearby_price_benchmark(spark, market).collect()
    assert_same_rows(actual, compute_brute_force_benchmarks(market))


def test_nearest_neighbours_across_antimeridian_and_pole(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    points = [
        (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.9, 180))
        for _ in range(60)
    ]
    points += [(rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)] + [
        (1, 2)
    ] * 90
    listings = [
        {
            "id": n,
            "latitude": lat,
            "longitude": lon,
            "price": str(n),
            "room_type": "ab"[n % 40 == 0],
        }
        for n, (lat, lon) in enumerate(points)
    ]
    singleton_listing = listings[0] | {"id": -1, "room_type": "c"}
    market = write_market(tmp_path, listings=[*listings, singleton_listing])
    actual = locations.nearby_price_benchmark(spark, market).collect()
    assert_same_rows(actual, compute_brute_force_benchmarks(market))


def test_shuffled_rows_per_listing_are_bounded_under_spatial_skew(
    spark, tmp_path, as_if_large
):
    rng = random.Random(2)
    polar_points = [
        (10 ** rng.uniform(-3, 0), rng.uniform(0, math.tau)) for _ in range(2000)
    ]
    listings = [
        {
            "id": n,
            "latitude": 50 + r * math.sin(angle),
            "longitude": 8 + r * math.cos(angle),
        }
        | {"price": str(n), "room_type": "a"}
        for n, (r, angle) in enumerate(polar_points)
    ]
    market = write_market(tmp_path, listings=listings)
    with stage_totals(spark) as stage_metrics:
        actual = locations.nearby_price_benchmark(spark, market).collect()
    assert_same_rows(actual, compute_brute_force_benchmarks(market))
    assert 0 < stage_metrics["rows_shuffled"] < 45 * len(listings)


def test_nearest_neighbours_with_null_keys_duplicate_keys_and_coincident_points(
    spark, either_size
):
    groups = {
        "no key": [(None, 1.0), (1, 2.0), (2, 3.0)],
        "copies": [(3, 1.0), (3, 1.0), (4, 2.0)],
        "just full": [(5, 1.0), (6, 1.0), (7, 1.0), (8, 2.0)],
        "overfull": [(9, 1.0), (9, 1.0), (10, 1.0), (11, 1.0), (11, 1.0)],
        "two spots": [(12, 1.0), (12, 9.0), (13, 2.0), (14, 7.0)],
        None: [(15, -90.0), (16, 90.0)],
    }
    rows = [
        (key, name, lat, 0.0) for name, points in groups.items() for key, lat in points
    ]
    points_df = create_df(
        spark, "id int, kind string, latitude double, longitude double", rows
    )
    actual = (
        find_nearest_neighbours(points_df, "id", "kind", 2)
        .select("id", "neighbours.id")
        .collect()
    )
    expected = [
        *[(None, None), (1, [2]), (2, [1])],
        *[(3, [4]), (3, [4]), (4, [3, 3])],
        *[(5, [6, 7]), (6, [5, 7]), (7, [5, 6]), (8, [5, 6])],
        *[(9, [10]), (9, [10]), (10, [9, 9]), (11, [9, 9]), (11, [9, 9])],
        *[(12, [13]), (12, [13]), (13, [12, 14]), (14, [12, 13])],
        *[(15, [16]), (16, [15])],
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job", [locations.locate_listings_in_areas, locations.nearby_price_benchmark]
)
def test_empty_market_returns_no_rows(spark, empty_market, job):
    assert job(spark, empty_market).collect() == []
