"""Joins that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from lodgelens.functions.columns import quoted
from lodgelens.session import materialize

MAX_BROADCAST_BYTES_OPTION = "spark.lodgelens.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the measured size of ``df`` is within ``spark.lodgelens.maxBroadcastBytes``."""
    max_bytes = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_OPTION, str(_DEFAULT_MAX_BROADCAST_BYTES)
    )
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"] + [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[
        0
    ] <= int(max_bytes)


def lookup_join(
    df: DataFrame, dimension: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a dimension on ``join_key``; ``how`` is left, inner or left_semi.

    The dimension is broadcast if its measured size is small enough. Otherwise each hot key is
    salted in proportion to its share of the rows, and only hot keys' dimension rows are replicated.
    The dimension is read twice, so pass one that is materialized or cheap to compute.
    """
    if how not in ("left", "inner", "left_semi"):
        raise ValueError(f"a lookup is a left, inner or left_semi join, not {how!r}")
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), join_key, how)
    hot_keys = broadcast(_find_hot_keys(df, join_key))
    n_salts = coalesce("_salts", lit(1))
    # Salt by partition id, which spreads even exact duplicates and is stable across task retries.
    partition_id = spark_partition_id()
    salt = when(col(join_key).isNull(), partition_id).otherwise(
        pmod(partition_id, n_salts)
    )
    salted = (
        df.join(hot_keys, join_key, "left").withColumn("_salt", salt).drop("_salts")
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated = (
        dimension.join(hot_keys, join_key, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, join_key: str) -> DataFrame:
    """Return the keys with more rows than an average shuffle partition, and their salt counts.

    There are always fewer such keys than shuffle partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(join_key).agg(count("*").alias("_rows"))
    avg_partition_rows = key_counts.agg(F.sum("_rows") / n_partitions).scalar()
    key_loads = key_counts.select(
        join_key, (col("_rows") / avg_partition_rows).alias("_load")
    )
    n_salts = ceil(col("_load") * 2).cast("int")
    return materialize(
        key_loads.filter("_load > 1").select(join_key, n_salts.alias("_salts"))
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's one-row summary, using null-safe matching on the group keys.

    Without ``group_cols`` the summary becomes a scalar subquery, so no join is planned.
    """
    if not group_cols:
        with_summary = df.withColumn("_summary", summary.select(struct("*")).scalar())
        return with_summary.select("*", "_summary.*").drop("_summary")
    group_key = struct(*group_cols).alias("_group")
    summary_lookup = materialize(summary.select(group_key, "*").drop(*group_cols))
    return lookup_join(
        df.select(group_key, "*"), summary_lookup, "_group", "inner"
    ).drop("_group")
