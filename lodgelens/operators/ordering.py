"""Row numbers and running totals over a global order, without a single-partition sort.

Rows are range-partitioned, so a group with a third of the rows spans a third of the partitions.
Each partition is numbered or summed independently, then offset by the totals of the preceding
partitions. The partitioned data is checkpointed first, because range boundaries are sampled and
every later step must see the same ones. Range partitioning is skipped if adaptive query
execution has already coalesced the input into a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from lodgelens.functions.columns import ColumnOrName
from lodgelens.session import materialize

PARTITION_ID_COL = "_slice"


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition by ``order_by`` and add a non-decreasing ``PARTITION_ID_COL``."""
    return df.repartitionByRange(*order_by).withColumn(
        PARTITION_ID_COL, spark_partition_id()
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Prepend consecutive 1-based row numbers as ``output_col``. ``order_by`` must be unique."""
    materialized_df = materialize(df)
    if _is_single_partition(materialized_df):
        return _with_row_number_single_partition(materialized_df, order_by, output_col)
    return with_row_number_two_pass(materialized_df, order_by, output_col)


def with_row_number_two_pass(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Like ``with_row_number``, for input with any partitioning that is cheap to scan twice."""
    sorted_df = with_range_partition_id(df, order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id())
    )
    # One row per shuffle partition, which bounds both the window and the broadcast.
    sizes_df = partitioned_df.groupBy(PARTITION_ID_COL).agg(
        count("*").alias("n"), F.max("_id").alias("last_id")
    )
    offset = F.sum("n").over(Window.orderBy(PARTITION_ID_COL)) - col("last_id")
    joined_df = partitioned_df.join(
        broadcast(sizes_df.select(PARTITION_ID_COL, offset.alias("_shift"))),
        PARTITION_ID_COL,
    )
    return joined_df.select(expr("_id + _shift").alias(output_col), "*").drop(
        PARTITION_ID_COL, "_id", "_shift"
    )


def _with_row_number_single_partition(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    row_number = monotonically_increasing_id() + 1
    return (
        df.coalesce(1)
        .sortWithinPartitions(*order_by)
        .select(row_number.alias(output_col), "*")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals of ``sum_cols``. ``order_by`` must be unique within each ``by`` group.

    Adds ``<name>_so_far``, which includes the current row, and the group total ``<name>_total``.
    """
    materialized_df = materialize(df)
    if _is_single_partition(materialized_df):
        # coalesce(1) moves no data; it tells the planner there is one partition, avoiding shuffles.
        window_input_df = materialized_df.coalesce(1).withColumn(
            PARTITION_ID_COL, spark_partition_id()
        )
        group_window = Window.partitionBy(*by, PARTITION_ID_COL)
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        totals = {f"{name}_total": F.sum(name).over(group_window) for name in sum_cols}
        running_totals = {
            f"{name}_so_far": F.sum(name).over(running_window) for name in sum_cols
        }
        return window_input_df.withColumns(running_totals | totals).drop(
            PARTITION_ID_COL
        )

    partitioned_df = materialize(
        with_range_partition_id(materialized_df, [*by, *order_by])
    )
    with_offsets_df = partitioned_df.unionByName(
        _compute_partition_offsets(partitioned_df, sum_cols, by),
        allowMissingColumns=True,
    )
    # One range partition per task: the window's hash partitioning would give some tasks several.
    window_input_df = with_offsets_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), col(PARTITION_ID_COL)
    )
    running_window = (
        Window.partitionBy(*by, PARTITION_ID_COL)
        .orderBy(desc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in sum_cols
    }
    running_totals = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in sum_cols
    }
    return (
        window_input_df.withColumns(running_totals | totals)
        .filter("_opening IS NULL")
        .drop(PARTITION_ID_COL, "_opening")
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, sum_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the preceding partitions' sums and the group totals for each group and partition."""
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(PARTITION_ID_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums_df = partitioned_df.groupBy(*by, PARTITION_ID_COL).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return sums_df.select(
        *by,
        PARTITION_ID_COL,
        lit(True).alias("_opening"),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols),
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
    )


def _is_single_partition(materialized_df: DataFrame) -> bool:
    return materialized_df.rdd.getNumPartitions() <= 1


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based ``position``. Each task emits at most ``k``."""
    ranked_df = _with_row_number_single_partition(
        df.orderBy(*order_by).limit(k), order_by, "position"
    )
    return ranked_df.withColumn("position", col("position").cast("int"))


def top_and_bottom_k(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` lowest and ``k`` highest rows, ranked most extreme first per ``side``."""
    lowest_df = top_k(df, order_by, k).select(lit("lowest").alias("side"), "*")
    highest_df = top_k(df, [desc(name) for name in order_by], k)
    return lowest_df.unionByName(highest_df.withColumn("side", lit("highest")))


def centred_moving_average(
    value_col: str, order_by: str, window_size: int, by: Sequence[str] = ()
) -> Column:
    """Return the centred mean over ``window_size`` rows, or null unless all of them have a value.

    Each series is sorted by one task, so use it on aggregates such as one row per date.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(-(window_size // 2), (window_size - 1) // 2)
    )
    return when(
        count(value_col).over(window) == window_size, avg(value_col).over(window)
    )
