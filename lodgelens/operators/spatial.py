"""Exact point-in-polygon and nearest-neighbour joins, implemented as equi-joins on grid cells.

Each polygon or search circle uses a grid resolution matched to its size, so it overlaps only a few
cells. Points are indexed at every resolution in use. Skewed cells are salted like any hot key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    explode,
    expr,
    floor,
    from_json,
    get,
    least,
    lit,
    log2,
    pi,
    radians,
    row_number,
    sequence,
    sin,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from lodgelens.operators.cleaning import prevent_filter_pushdown
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ordering import PARTITION_ID_COL, with_range_partition_id
from lodgelens.session import materialize, ensure_min_partitions

EARTH_RADIUS_MM = 6_371e6

# Approximate number of grid cells across a polygon.
_CELLS_PER_POLYGON = 4
# Circles are shuffled once per cell and points once per grid. To limit shuffle volume, cells are
# wider than their circles and each grid is several times coarser than the previous one.
_RADII_PER_CELL, _CIRCLE_GRID_RATIO = 2, 4
# Includes a 1e-6 relative margin for haversine rounding error between antipodal points.
_MAX_DEGREES_PER_MM = math.degrees(1.000001 / EARTH_RADIUS_MM)
# Shifts and masks that spread the bits of a 32-bit integer to the even positions of a 64-bit one.
_BIT_INTERLEAVE_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both in range. The result is never null."""
    return expr(
        "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) IS TRUE"
    )


def join_points_to_polygons(
    points_df: DataFrame, shapes_df: DataFrame, name_col: str
) -> DataFrame:
    """Join each point to the ``name_col`` of every polygon that contains it, excluding holes.

    ``shapes_df`` must have a ``geometry_type`` and a GeoJSON ``geometry``. Edges are treated as
    straight lines in longitude/latitude space.
    """
    polygons_df = _explode_polygons(shapes_df, name_col).selectExpr(
        "*",
        *(
            f"array_{bound}(transform(get(rings, 0), edge -> edge.{axis}1)) AS {bound}_{axis}"
            for axis in "xy"
            for bound in ("min", "max")
        ),
    )
    min_cell_size = (
        expr("greatest(max_x - min_x, max_y - min_y, 1e-6)") / _CELLS_PER_POLYGON
    )
    bounds = {axis: (col(f"min_{axis}"), col(f"max_{axis}")) for axis in "xy"}
    # Ray casting: an eastward ray can only cross edges that overlap its own grid row.
    pruned_rings = """transform(rings, ring -> filter(ring, edge -> _cell.y
        BETWEEN floor(least(edge.y1, edge.y2) / _cell.side)
        AND floor(greatest(edge.y1, edge.y2) / _cell.side)))"""
    exploded_df = _explode_to_grid_cells(polygons_df, min_cell_size, bounds)
    polygon_cells_df = materialize(
        exploded_df.selectExpr("_cell", name_col, f"{pruned_rings} AS _rings")
    )
    point_cells_df = _assign_grid_cells(
        points_df, polygon_cells_df, {"x": col("longitude"), "y": col("latitude")}
    )
    in_ring_flags = """transform(_rings, ring -> size(filter(ring, edge -> if(
        (edge.y1 > latitude) = (edge.y2 > latitude), false,
        longitude < edge.x1 + (latitude - edge.y1) / (edge.y2 - edge.y1) * (edge.x2 - edge.x1)
    ))) % 2 = 1)"""
    is_in_polygon = (
        f"array_min(transform({in_ring_flags}, (inside, ring) -> inside = (ring = 0)))"
    )
    return (
        lookup_join(point_cells_df, polygon_cells_df, "_cell", "inner")
        .filter(is_in_polygon)
        .drop("_cell", "_rings")
    )


def _explode_polygons(shapes_df: DataFrame, name_col: str) -> DataFrame:
    """Return one row per polygon, with ``rings`` as arrays of edges and the outer ring first."""

    def parse_coordinates(depth: int) -> Column:
        array_type = "array<" * depth + "double" + ">" * depth
        return from_json("geometry", f"coordinates {array_type}")["coordinates"]

    geometry_type = col("geometry_type")
    polygons = when(geometry_type == "Polygon", array(parse_coordinates(3)))
    polygons = polygons.when(geometry_type == "MultiPolygon", parse_coordinates(4))
    edges = """transform(polygon, ring -> transform(ring, (point, at) -> named_struct(
        'x1', get(point, 0), 'y1', get(point, 1),
        'x2', get(ring[(at + 1) % size(ring)], 0), 'y2', get(ring[(at + 1) % size(ring)], 1))))"""
    exploded_df = shapes_df.select(name_col, explode(polygons).alias("polygon"))
    return prevent_filter_pushdown(
        exploded_df.selectExpr(name_col, f"{edges} AS rings"), ["rings"]
    )


def find_nearest_neighbours(
    points_df: DataFrame,
    key_col: str,
    group_col: str,
    k: int,
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``neighbours``: the key and values of up to ``k`` nearest other rows in the same group.

    Uses great-circle distance rounded to the millimetre, with ties broken by the smaller
    ``key_col``, which must be unique. Every row must have valid coordinates. Each location is
    searched once and only its first ``k + 1`` rows are candidates, so heavily skewed locations
    are supported.
    """
    located_df = materialize(
        points_df.select(struct(group_col, "latitude", "longitude").alias("_spot"), "*")
    )
    capped_df = materialize(_limit_rows_per_location(located_df, key_col, k + 1))
    circles_df = materialize(_compute_search_radii(capped_df, key_col, group_col, k))
    candidates_df = ensure_min_partitions(capped_df.select("_spot", *points_df.columns))
    matches_df = _join_within_radius(candidates_df, circles_df, group_col)[
        "_circle", "_distance", key_col, *value_cols
    ]
    sort_struct = struct(
        "_distance", key_col, struct(key_col, *value_cols).alias("row")
    )
    neighbours_df = (
        _top_n_per_group(matches_df, "_circle", ["_distance", key_col], k + 1)
        .groupBy("_circle")
        .agg(sort_array(collect_list(sort_struct))["row"].alias("_nearest"))
    )
    joined_df = materialize(capped_df.join(neighbours_df, "_circle", "left"))
    # Only locations at the row cap can have dropped rows, so only their lists need joining back.
    full_locations_df = joined_df.filter("_is_full AND _is_first").select(
        "_spot", "_nearest"
    )
    rejoined_df = lookup_join(located_df, full_locations_df, "_spot", "inner")
    all_rows_df = (
        joined_df.filter("NOT _is_full").select(rejoined_df.columns).union(rejoined_df)
    )
    neighbours = F.slice(
        F.filter("_nearest", lambda row: row[key_col] != col(key_col)), 1, k
    )
    return all_rows_df.select(*points_df.columns, neighbours.alias("neighbours"))


def _limit_rows_per_location(df: DataFrame, key_col: str, n: int) -> DataFrame:
    """Keep the first ``n`` rows per location.

    ``_circle`` is the location's search circle ID, and ``_is_full`` flags locations at the cap.
    """
    location_window = Window.partitionBy("_spot")
    return _top_n_per_group(df, "_spot", [key_col], n).withColumns(
        {
            "_circle": F.min(key_col).over(location_window),
            "_is_full": count("*").over(location_window) == n,
            "_is_first": row_number().over(location_window.orderBy(key_col)) == 1,
        }
    )


def _join_within_radius(
    candidates_df: DataFrame, circles_df: DataFrame, group_col: str
) -> DataFrame:
    """Join each candidate to every containing ``_circle`` in its group and add ``_distance``."""
    location = col("_spot")
    unit_vector = _to_unit_vector(col("_spot"))
    join_key = col("_cell").withField("of", location[group_col])
    angular_radius = (col("_reach") + 1) / EARTH_RADIUS_MM
    radius = least(angular_radius, lit(2.0))
    # Minimum length of a degree of longitude within the circle, in degrees of latitude.
    lon_scale = cos(
        least(radians(F.abs(location["latitude"])) + angular_radius, pi() / 2)
    )
    centres_df = ensure_min_partitions(circles_df).withColumns(
        {
            "_north": location["latitude"],
            "_east": location["longitude"],
            "_narrowing": lon_scale,
        }
    )
    bounds = {
        axis: (unit_vector[axis] - radius, unit_vector[axis] + radius) for axis in "xyz"
    }
    exploded_df = _explode_to_grid_cells(
        centres_df, _RADII_PER_CELL * radius, bounds, _CIRCLE_GRID_RATIO
    )
    circle_cells_df = materialize(
        exploded_df.withColumn("_cell", join_key).drop("_spot")
    )
    point_cells_df = _assign_grid_cells(
        candidates_df, circle_cells_df, {axis: unit_vector[axis] for axis in "xyz"}
    ).withColumn("_cell", join_key)
    # These deltas give a lower bound on distance, which prunes most pairs without trigonometry.
    lon_diff = F.abs(col("longitude") - col("_east"))
    deltas = col("latitude") - col("_north"), least(lon_diff, 360 - lon_diff) * col(
        "_narrowing"
    )
    max_degrees = (col("_reach") + 1) * _MAX_DEGREES_PER_MM
    passes_prefilter = (
        sum(delta * delta for delta in deltas) <= max_degrees * max_degrees
    )
    centre = struct(col("_north").alias("latitude"), col("_east").alias("longitude"))
    distance = haversine_distance_mm(centre, struct("latitude", "longitude"))
    pairs_df = lookup_join(point_cells_df, circle_cells_df, "_cell", "inner").filter(
        passes_prefilter & (distance <= col("_reach"))
    )
    return pairs_df.withColumn("_distance", distance)


def haversine_distance_mm(a: Column, b: Column) -> Column:
    """Return the haversine distance in millimetres between two latitude/longitude structs."""

    def haversine(field: str) -> Column:
        return F.pow(sin(radians(a[field] - b[field]) / 2), 2)

    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return floor(2 * EARTH_RADIUS_MM * asin(least(half_chord, lit(1.0))) + 0.5)


def _compute_search_radii(
    candidates_df: DataFrame, key_col: str, group_col: str, k: int
) -> DataFrame:
    """Use Z-order neighbours to find a radius (``_reach``) per location covering ``k + 1`` rows."""
    partitioned_df = with_range_partition_id(
        _add_z_order_index(candidates_df.select(key_col, group_col, "_spot")),
        [group_col, "_curve"],
    )
    neighbour_window = (
        Window.partitionBy(PARTITION_ID_COL, group_col)
        .orderBy("_curve", "_spot")
        .rowsBetween(-k, k)
    )
    windowed_df = partitioned_df.withColumn(
        "_around", collect_list("_spot").over(neighbour_window)
    )
    distances = sort_array(
        transform(
            "_around", lambda location: haversine_distance_mm(col("_spot"), location)
        )
    )
    search_radius = coalesce(get(distances, k), lit(int(4 * EARTH_RADIUS_MM)))
    return windowed_df.groupBy("_spot").agg(
        F.min(key_col).alias("_circle"), F.min(search_radius).alias("_reach")
    )


def _add_z_order_index(df: DataFrame) -> DataFrame:
    """Add ``_curve``, a Z-order index that interleaves the bits of latitude and longitude."""
    axes = {"_north": "_spot.latitude + 90", "_east": "_spot.longitude + 180"}
    quantized = {
        axis: floor(expr(angle) / 360 * (2**31 - 1)) for axis, angle in axes.items()
    }
    df = df.withColumns(quantized)
    for shift, mask in _BIT_INTERLEAVE_STEPS:
        df = df.withColumns(
            {axis: expr(f"({axis} | {axis} << {shift}) & {mask}") for axis in axes}
        )
    return df.withColumn("_curve", expr("_north | _east << 1")).drop(*axes)


def _to_unit_vector(location: Column) -> Column:
    """Convert to a 3D unit vector, avoiding grid discontinuities at the poles and antimeridian."""
    lat = radians(location["latitude"])
    lon = radians(location["longitude"])
    axes = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    return struct(*(value.alias(axis) for axis, value in axes.items()))


def _top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[str], n: int
) -> DataFrame:
    """Keep the first ``n`` rows per group. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def _explode_to_grid_cells(
    df: DataFrame,
    min_cell_size: Column,
    bounds: dict[str, tuple[Column, Column]],
    ratio: int = 2,
) -> DataFrame:
    """Emit a row per ``_cell`` that overlaps the bounding box. Cell sizes are powers of ``ratio``."""
    exponent = ceil(log2(min_cell_size) / math.log2(ratio))
    cells_df = df.withColumn("side", F.pow(float(ratio), exponent))
    cell_size = col("side")
    for axis, (lower, upper) in bounds.items():
        indices = sequence(floor(lower / cell_size), floor(upper / cell_size))
        cells_df = cells_df.withColumn(axis, explode(indices))
    return cells_df.select(*df.columns, struct("side", *bounds).alias("_cell"))


def _assign_grid_cells(
    points_df: DataFrame, cells_df: DataFrame, axes: dict[str, Column]
) -> DataFrame:
    """Assign each point a ``_cell`` at every resolution in ``cells_df`` (a few dozen at most)."""
    cell_sizes = lit(
        [
            cell_size
            for (cell_size,) in cells_df.select("_cell.side").distinct().collect()
        ]
    )
    coordinates_df = points_df.withColumns(
        {f"_{axis}": coordinate for axis, coordinate in axes.items()}
    )
    indices = (floor(col(f"_{axis}") / col("side")).alias(axis) for axis in axes)
    return coordinates_df.withColumn(
        "side", explode(cell_sizes.cast("array<double>"))
    ).select(*points_df.columns, struct("side", *indices).alias("_cell"))
