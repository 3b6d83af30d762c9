"""Parse GeoJSON feature collections into one row per feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get_json_object,
    lit,
    md5,
    posexplode,
    regexp_count,
)

from lodgelens.functions.columns import quoted


def read_geojson_files(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON files as ``(file_name, content)`` rows."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr("_metadata.file_name AS file_name", "value AS content")


def parse_features(files_df: DataFrame, name_property: str) -> DataFrame:
    """Explode ``(file_name, content)`` rows into features, skipping invalid feature collections.

    Returns ``file_name``, the 1-based ``position``, the requested property, ``geometry_type``,
    ``n_points`` and ``geometry``. The geometry remains a JSON string so that polygons and
    multi-polygons, which have different nesting depths, can share a column.
    """
    feature_schema = (
        f"struct<properties: struct<{quoted(name_property)}: string>, geometry: string>"
    )
    schema = f"array<struct<type: string, features: array<{feature_schema}>>>"
    # The parser stops after one value. It reaches this sentinel only if there is no trailing data.
    sentinel = md5("content")
    wrapped_json = concat(lit("["), "content", lit(',{"type":"'), sentinel, lit('"}]'))
    parsed = from_json(wrapped_json, schema, {"allowSingleQuotes": "false"})
    collections_df = files_df.select(
        "file_name", sentinel.alias("mark"), parsed.alias("parsed")
    )
    features = expr(
        "if(parsed.type = array('FeatureCollection', mark), parsed[0].features, NULL)"
    )
    features_df = collections_df.select(
        "file_name", posexplode(features).alias("index", "feature")
    )
    geometry = col("feature.geometry")
    return features_df.select(
        "file_name",
        (col("index") + 1).alias("position"),
        col("feature.properties").getField(name_property).alias(name_property),
        get_json_object(geometry, "$.type").alias("geometry_type"),
        _count_points(geometry).alias("n_points"),
        geometry.alias("geometry"),
    )


def _count_points(geometry: Column) -> Column:
    """Count a geometry's points, which are the only coordinate arrays that start with a number."""
    n_points = regexp_count(
        get_json_object(geometry, "$.coordinates"), lit(r"\[\s*-?\d")
    )
    return coalesce(n_points, lit(0)).cast("bigint")
