"""Out-of-fold target encoding for categorical values and text tokens."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    explode,
    expr,
    first,
    lit,
    posexplode,
    when,
    xxhash64,
)

from lodgelens.operators.joins import lookup_join
from lodgelens.session import materialize


def target_encode(
    df: DataFrame,
    token_cols: Mapping[str, Column],
    target_col: str,
    id_col: str,
    folds: int,
    prior_rows: float = 10.0,
) -> DataFrame:
    """Add an encoded feature for each of ``token_cols``, as an array indexed by held-out fold.

    Each token is encoded as its mean target minus the global mean, smoothed by ``prior_rows``
    pseudo-observations at the global mean. A row's value is the average over its tokens, or null
    if it has none. To prevent target leakage, both means exclude the held-out fold and the row's
    own ``fold``: held-out targets affect no features, and a training row's target never affects
    its own features.
    """

    def sum_by_fold(value_expr: str) -> str:
        return f"array({', '.join(f'sum(if(fold = {n}, {value_expr}, 0D))' for n in range(folds))})"

    def sum_out_of_fold(array_col: str, held_out: int) -> str:
        terms = (
            f"if(fold = {n}, 0, {array_col}[{n}])"
            for n in range(folds)
            if n != held_out
        )
        return f"({' + '.join(terms)})"

    def encode_token(held_out: int) -> Column:
        row_count = sum_out_of_fold("_rows", held_out)
        target_sum = sum_out_of_fold("_sums", held_out)
        global_mean = f"try_divide({sum_out_of_fold('_all_sums', held_out)}, {sum_out_of_fold('_all_rows', held_out)})"
        return expr(
            f"({target_sum} - {row_count} * {global_mean}) / ({row_count} + {prior_rows})"
        )

    fold_aggs = [
        expr(sum_by_fold("1D")).alias("_rows"),
        expr(sum_by_fold(target_col)).alias("_sums"),
    ]
    token_lists = posexplode(array(*token_cols.values())).alias("_kind", "_list")
    row_tokens = (
        df.select(id_col, "fold", target_col, token_lists)
        .withColumn("_value", explode(array_distinct(array_compact("_list"))))
        .select(
            id_col,
            "fold",
            target_col,
            "_kind",
            xxhash64("_kind", "_value").alias("_token"),
        )
    )
    global_stats = {
        f"_all{name}": lit(values).cast("array<double>")
        for name, values in df.agg(*fold_aggs).first().asDict().items()
    }
    with_stats = lookup_join(
        row_tokens,
        materialize(row_tokens.groupBy("_token").agg(*fold_aggs)),
        "_token",
        "inner",
    )
    # Round so that results do not depend on floating-point summation order.
    encodings = array(
        *(F.round(avg(encode_token(held_out)), 9) for held_out in range(folds))
    )
    encoded = (
        with_stats.withColumns(global_stats)
        .groupBy(id_col, "_kind")
        .agg(encodings.alias("_shifts"))
    )
    features = encoded.groupBy(id_col).agg(
        *(
            first(when(col("_kind") == index, col("_shifts")), ignorenulls=True).alias(
                name
            )
            for index, name in enumerate(token_cols)
        )
    )
    return df.join(features, id_col, "left")
