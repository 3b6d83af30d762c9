"""Deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, max_by, struct, when

from lodgelens.functions.columns import ColumnOrName
from lodgelens.operators.joins import fits_broadcast
from lodgelens.session import materialize


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by`` with nulls first.

    Uses an aggregate instead of a window so hot keys are partially aggregated before the shuffle.
    """
    latest = max_by(struct("*"), struct(*order_by))
    return df.groupBy(*key_cols).agg(latest.alias("_latest")).select("_latest.*")


class MergeResult(NamedTuple):
    """The merged ``rows``, and the ``actions`` (inserted or updated) of the keys that changed."""

    rows: DataFrame
    actions: DataFrame


def upsert_by_version(
    target_df: DataFrame,
    source_df: DataFrame,
    key_col: str,
    version: Column,
    arrival_cols: Sequence[str],
) -> MergeResult:
    """Upsert source records into a target table with unique keys, keeping the highest ``version``.

    Null versions sort lowest. On a version tie, the source record replaces the target row, and
    ``arrival_cols`` break ties between source records. Source records with a null key are ignored.

    Only the target's keys and versions are compared, so its wide rows are not shuffled
    unless there are too many changed keys to broadcast.
    """
    latest_df = latest_per_key(
        source_df.dropna(subset=key_col), [key_col], [version, *arrival_cols]
    )
    target_versions_df = target_df.select(
        key_col, struct(version.alias("version")).alias("_held")
    )
    is_new = col("_held").isNull()
    should_upsert = is_new | (struct(version.alias("version")) >= col("_held"))
    action = when(is_new, "inserted").otherwise("updated")
    changes_df = materialize(
        latest_df.join(target_versions_df, key_col, "left")
        .filter(should_upsert)
        .select(*target_df.columns, action.alias("_action"))
    )
    unchanged_df = target_df.join(
        _select_join_keys(changes_df, [key_col]), key_col, "left_anti"
    )
    return MergeResult(
        rows=changes_df.drop("_action").unionByName(unchanged_df),
        actions=changes_df.select(key_col, col("_action").alias("action")),
    )


def replace_by_key(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    arrival_cols: Sequence[str],
) -> MergeResult:
    """Upsert the latest source record for each key, replacing all target rows with that key.

    Source records with a null in any key column are ignored. Unmatched target rows are unchanged.
    """
    key_cols = list(key_cols)
    latest_df = latest_per_key(
        source_df.dropna(subset=key_cols), key_cols, arrival_cols
    )
    changes_df = materialize(latest_df.select(target_df.columns))
    keys_df = _select_join_keys(changes_df, key_cols)
    matched_df = (
        target_df.select(key_cols).join(keys_df, key_cols, "left_semi").distinct()
    )
    actions_df = changes_df.select(key_cols).join(
        matched_df.withColumn("action", lit("updated")), key_cols, "left"
    )
    return MergeResult(
        rows=changes_df.unionByName(target_df.join(keys_df, key_cols, "left_anti")),
        actions=actions_df.fillna("inserted", "action"),
    )


def _select_join_keys(changes_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    keys_df = changes_df.select(*key_cols)
    return broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
