"""Descriptive statistics and summary tables for exploratory data analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping,
    lit,
    log,
    posexplode,
    skewness,
    stddev_samp,
    when,
)

from lodgelens.functions.columns import percent
from lodgelens.operators.joins import join_group_summary
from lodgelens.operators.ordering import with_running_totals
from lodgelens.operators.quantiles import COUNT_COL, VALUE_COL, count_values
from lodgelens.session import materialize


def value_counts(df: DataFrame, by: Sequence[str], count_col: str = "n") -> DataFrame:
    """Count the rows for each distinct combination of the ``by`` columns, including nulls."""
    return df.groupBy(*by).agg(count("*").alias(count_col))


def compute_flag_share(df: DataFrame, flag: Column, by: Sequence[str]) -> DataFrame:
    """Return each group's row count ``n`` and the ``share`` (0 to 1) where ``flag`` is true."""
    share = count_if(flag) / count("*")
    return df.groupBy(*by).agg(count("*").alias("n"), share.alias("share"))


def compute_threshold_shares(
    df: DataFrame, value_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row with the non-missing count ``n`` and the percentage meeting each condition."""
    n = count("*")
    shares = (
        percent(count_if(condition), n).alias(name)
        for name, condition in conditions.items()
    )
    return df.dropna(subset=value_col).agg(n.alias("n"), *shares)


def build_filter_funnel(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Apply filters cumulatively and count the ``n_left`` and ``n_dropped`` rows per ``step``."""
    cumulative_filters = accumulate(filters.values(), and_, initial=lit(True))
    counts = df.agg(array(*map(count_if, cumulative_filters)).alias("counts"))
    steps = counts.select("counts", posexplode(lit(list(filters))).alias("i", "step"))
    return steps.selectExpr(
        "i + 1 AS position",
        "step",
        "counts[i + 1] AS n_left",
        "counts[i] - n_left AS n_dropped",
    )


def mask_small_groups(
    df: DataFrame, size_col: str, stat_col: str, min_size: int
) -> DataFrame:
    """Add a ``reliable`` flag and set ``stat_col`` to null for groups below ``min_size``."""
    reliable = col(size_col) >= min_size
    return df.withColumns(
        {"reliable": reliable, stat_col: when(reliable, col(stat_col))}
    )


def compare_means_to_overall(
    df: DataFrame, value_col: str, group_col: str
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and ``difference`` from the ``overall_mean``."""
    valid_df = df.dropna(subset=value_col)
    # Materialize so that the overall mean and downstream group filters share one scan.
    group_means = materialize(
        valid_df.groupBy(group_col).agg(
            count("*").alias("n"), avg(value_col).alias("mean")
        )
    )
    overall = group_means.selectExpr("sum(mean * n) / sum(n) AS overall_mean")
    return join_group_summary(group_means, overall).withColumn(
        "difference", expr("mean - overall_mean")
    )


def summarise_skewness(
    df: DataFrame, value_col: str, group_col: str, overall_label: str
) -> DataFrame:
    """Compute spread and population skewness for each non-null ``segment`` and overall.

    Returns ``n``, ``mean``, ``std`` and ``skew``, plus the count of positive values
    (``n_positive``) and the skewness of their logarithms (``skew_log``). Skewness is null when
    there are fewer than two distinct values.
    """

    def safe_skewness(column: str) -> Column:
        return when(F.min(column) < F.max(column), skewness(column))

    values = df.dropna(subset=value_col).withColumn("_log", log(value_col))
    segment = when(grouping(group_col) == 1, overall_label).otherwise(col(group_col))
    summary = values.rollup(group_col).agg(
        segment.alias("segment"),
        count("*").alias("n"),
        avg(value_col).alias("mean"),
        stddev_samp(value_col).alias("std"),
        safe_skewness(value_col).alias("skew"),
        count("_log").alias("n_positive"),
        safe_skewness("_log").alias("skew_log"),
    )
    return summary.drop(group_col).filter("segment IS NOT NULL")


def compute_histogram(
    df: DataFrame, value_col: str, bins: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count values (``n``) per equal-width ``bin`` over each group's range, including empty bins.

    Bins include their ``lower_edge`` and exclude their ``upper_edge``; the last includes both.
    A constant value is centred in a range of width 1. ``bins`` may depend on the ``by`` columns.
    """
    frequencies = materialize(count_values(df, value_col, by))
    margin = f"if(min({VALUE_COL}) = max({VALUE_COL}), 0.5D, 0D)"
    low = expr(f"min({VALUE_COL}) - {margin}")
    high = expr(f"max({VALUE_COL}) + {margin}")
    ranges = (
        frequencies.groupBy(*by)
        .agg(low.alias("_low"), high.alias("_high"))
        .filter("_low IS NOT NULL")
        .withColumn("_bins", lit(bins))
        .withColumn("_width", expr("(_high - _low) / _bins"))
    )
    estimated_bin = (
        f"int(least(floor(try_divide({VALUE_COL} - _low, _width)), _bins - 1))"
    )
    # Floating-point division can be off by one bin at an edge, so check against the output edges.
    corrected_bin = f"""
        CASE WHEN {VALUE_COL} < _low + _guess * _width THEN _guess - 1
             WHEN {VALUE_COL} >= _low + (_guess + 1) * _width THEN least(_guess + 1, _bins - 1)
             ELSE _guess END"""
    binned = (
        join_group_summary(frequencies, ranges, by)
        .withColumn("_guess", expr(estimated_bin))
        .select(*ranges.columns, expr(corrected_bin).alias("bin"), COUNT_COL)
    )
    empty_bins = ranges.selectExpr(
        "*", "explode(sequence(0, _bins - 1)) AS bin", f"0L AS {COUNT_COL}"
    )
    counts = (
        binned.unionByName(empty_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum(COUNT_COL).alias("n"))
    )
    return counts.select(
        *by,
        "bin",
        expr("_low + bin * _width").alias("lower_edge"),
        expr("if(bin = _bins - 1, _high, _low + (bin + 1) * _width)").alias(
            "upper_edge"
        ),
        "n",
    )


def compute_cumulative_share(
    owners: DataFrame, owner_col: str, size_col: str
) -> DataFrame:
    """Add ``position``, ``cum_size`` and ``cum_pct``, ordering by descending size, then owner."""
    with_unit_count = owners.withColumn("_owners", lit(1))
    return with_running_totals(
        with_unit_count, [desc(size_col), owner_col], ["_owners", size_col]
    ).select(
        *owners.columns,
        col("_owners_so_far").alias("position"),
        col(f"{size_col}_so_far").alias("cum_size"),
        percent(f"{size_col}_so_far", f"{size_col}_total").alias("cum_pct"),
    )


def compute_concentration(
    owners: DataFrame, size_col: str, top_percent: int = 10
) -> DataFrame:
    """Summarise ownership concentration in one row, given an integer item count per owner.

    Returns ``n_owners``, the count and percentage of single-item owners (``n_single``,
    ``pct_single``), and the percentage of items held by the ``n_top`` largest owners
    (``top_share_pct``), which is null when ``n_top`` is zero.
    """
    size_counts = owners.groupBy(col(size_col).alias("size")).agg(
        count("*").alias("owners")
    )
    n_top = f"owners_total * {int(top_percent)} div 100"
    owners_in_top = f"greatest(least(owners, {n_top} - (owners_so_far - owners)), 0)"
    totals = with_running_totals(size_counts, [desc("size")], ["owners"]).selectExpr(
        "sum(owners) AS n_owners",
        "sum(if(size = 1, owners, 0)) AS n_single",
        f"max({n_top}) AS n_top",
        f"sum({owners_in_top} * size) AS top_items",
        "sum(owners * size) AS items",
    )
    return totals.fillna(0).select(
        "n_owners",
        "n_single",
        percent("n_single", "n_owners").alias("pct_single"),
        "n_top",
        when(col("n_top") > 0, percent("top_items", "items")).alias("top_share_pct"),
    )


def compute_item_prevalence(df: DataFrame, items: Column) -> DataFrame:
    """Return the row count ``n`` and ``prevalence`` of each ``item`` in an array column."""
    exploded = df.select(explode(array_distinct(items)).alias("item"))
    counts = value_counts(exploded, ["item"])
    return counts.withColumn("prevalence", col("n") / df.agg(count("*")).scalar())


def select_high_variance_items(
    prevalence: DataFrame, low: float, high: float, k: int
) -> DataFrame:
    """Flag items within the bounds as ``in_band``, and the ``k`` of those nearest 0.5 as ``selected``.

    A binary feature has the highest variance, and can be most informative, at a prevalence of 0.5.
    """
    flagged = materialize(
        prevalence.withColumn("in_band", col("prevalence").between(low, high))
    )
    top_items = (
        flagged.filter("in_band")
        .orderBy(F.abs(col("prevalence") - 0.5), "item")
        .limit(k)
    )
    selected_items = top_items.agg(collect_list("item")).scalar()
    return flagged.withColumn("selected", array_contains(selected_items, col("item")))
