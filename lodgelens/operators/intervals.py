"""Confidence intervals for the mean and the median of each group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lit,
    percentile,
    stddev_samp,
    xxhash64,
)

from lodgelens.functions.distributions import t_critical
from lodgelens.operators.ordering import with_running_totals
from lodgelens.operators.quantiles import COUNT_COL, VALUE_COL, median, count_values


def mean_confidence_intervals(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``n``, ``mean`` and the Student's t bounds ``ci_lower`` and ``ci_upper`` per group.

    The bounds are null for a group with a single value.
    """
    groups = df.dropna(subset=value_col).groupBy(*group_cols)
    moments = groups.agg(
        count("*").alias("n"),
        avg(value_col).alias("mean"),
        stddev_samp(value_col).alias("_sd"),
    )
    margin = t_critical(confidence, col("n") - 1) * expr("_sd / sqrt(n)")
    return moments.withColumn("_margin", margin).selectExpr(
        "* EXCEPT (_sd, _margin)",
        "mean - _margin AS ci_lower",
        "mean + _margin AS ci_upper",
    )


def bootstrap_median_intervals(
    df: DataFrame,
    value_col: str,
    group_col: str,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Return ``n``, the exact ``median`` and percentile bootstrap bounds for each non-null group.

    A resample draws n of a group's n values with replacement, but its median depends only on the
    positions of its middle draws in the sorted values. Those positions are order statistics of
    uniform draws, so they are sampled directly from their beta distribution. The resulting medians
    have exactly the standard bootstrap distribution, but need one pass over the data rather than
    one per resample.
    """
    value_counts = count_values(
        df.filter(isnotnull(group_col)), value_col, [group_col]
    ).withColumn("_distinct", lit(1))
    distribution = with_running_totals(
        value_counts, [VALUE_COL], [COUNT_COL, "_distinct"], [group_col]
    ).withColumn("_block_size", expr(f"ceil({COUNT_COL}_total / _distinct_total)"))
    group_stats = distribution.groupBy(group_col, "_block_size").agg(
        F.sum(COUNT_COL).alias("n"), median().alias("median")
    )
    # Bin positions by the average count per distinct value to turn a range join into an equi-join.
    first = f"({COUNT_COL}_so_far - {COUNT_COL})"
    last = f"({COUNT_COL}_so_far - 1)"
    blocks = expr(f"explode(sequence({first} div _block_size, {last} div _block_size))")
    sampled_positions = _sample_median_positions(
        group_stats, group_col, resamples, seed
    )
    medians = (
        sampled_positions.withColumn("_block", expr("_position div _block_size"))
        .join(distribution.withColumn("_block", blocks), [group_col, "_block"])
        .filter(f"_position BETWEEN {first} AND {last}")
        .groupBy(group_col, "n", "median", "_resample")
        .agg(avg(VALUE_COL).alias("_resampled"))
    )
    return medians.groupBy(group_col, "n", "median").agg(
        percentile("_resampled", (1 - confidence) / 2).alias("ci_lower"),
        percentile("_resampled", (1 + confidence) / 2).alias("ci_upper"),
    )


def _sample_median_positions(
    group_stats: DataFrame, group_col: str, resamples: int, seed: int
) -> DataFrame:
    """Sample the zero-based ``_position`` of the two middle draws per group and ``_resample``."""

    def sample_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["n"].to_pylist()
            group_seeds = batch["_stream"].to_pylist()
            for index, (n, group_seed) in enumerate(zip(sizes, group_seeds)):
                rng = np.random.default_rng(group_seed % 2**64)
                rank = (n + 1) // 2
                lower = upper = rng.beta(rank, n + 1 - rank, resamples)
                if n % 2 == 0:
                    upper = lower + (1 - lower) * rng.beta(1, n - rank, resamples)
                positions = np.minimum(
                    np.concatenate([lower, upper]) * n, n - 1
                ).astype(np.int64)
                rows = batch.take(np.full(2 * resamples, index))
                rows = rows.append_column(
                    "_resample", pa.array(np.tile(np.arange(resamples), 2))
                )
                yield rows.append_column("_position", pa.array(positions))

    seeded = group_stats.withColumn("_stream", xxhash64(lit(seed), group_col))
    return seeded.mapInArrow(
        sample_positions, f"{seeded.schema.toDDL()}, _resample bigint, _position bigint"
    )
