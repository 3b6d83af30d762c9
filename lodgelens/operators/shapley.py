"""Exact Shapley values for MLlib random forest and gradient-boosted tree predictions.

Uses the value function from Lundberg et al., "From local explanations to global understanding with
explainable AI for trees" (2020): when a feature is absent, both branches of a split are weighted by
their fraction of the training rows. Each leaf then contributes a product with one factor per
feature on its path. The Shapley value of a product is a polynomial integral (Owen, "Multilinear
extensions of games", 1972), which Gauss-Legendre quadrature evaluates exactly. Rows are explained
within their partitions, without a shuffle.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    assert_true,
    avg,
    col,
    covar_pop,
    desc,
    get,
    lit,
    posexplode,
    signum,
)

from lodgelens.operators.ordering import top_k
from lodgelens.operators.prediction import (
    Regressor,
    impute_features,
    with_feature_vector,
)
from lodgelens.session import collect_small

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NODES = 1_000_000
# Matches a split or leaf in the model's debug string, which prints numbers at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
# Adjacent leaves share a lookup table while they have at most this many distinct splits in total.
_SPLITS_PER_TABLE = 8
# Leaves deeper than this are computed per row because their lookup table would be too large.
_MAX_TABULATED_SPLITS = 12


class Split(NamedTuple):
    feature: int
    threshold: float


class Leaf(NamedTuple):
    """A leaf's weighted value and decision path. Each path entry holds the split, whether the
    right branch is taken, and the fraction of that split's training rows on the same branch.
    """

    value: float
    path: tuple[tuple[Split, bool, float], ...]


def explain_trees(
    regressor: Regressor, train_df: DataFrame, rows: DataFrame
) -> DataFrame:
    """Add ``prediction``, ``base_value`` and the arrays ``feature_values`` and ``contributions``.

    Each row's contributions plus the base value (the mean prediction over ``train_df``) sum to
    its prediction. The task closure grows with the model size, not the data size.
    """
    leaves = _leaves(regressor, train_df) if regressor.model else []
    base_value = sum(
        value * math.prod(fraction for _, _, fraction in path) for value, path in leaves
    )
    num_features = len(regressor.fill_values)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = None
        for batch in batches:
            blocks = blocks or _group_leaves_into_blocks(leaves)
            values = (
                batch["feature_values"]
                .flatten()
                .to_numpy()
                .reshape(-1, num_features)
                .T.copy()
            )
            splits = {split for block in blocks for split in block.splits}
            right_masks = {
                split: values[split.feature] > split.threshold for split in splits
            }
            contributions = np.zeros_like(values)
            for block in blocks:
                block.add_contributions(right_masks, contributions)
            offsets = np.arange(0, contributions.size + 1, num_features, dtype=np.int32)
            column = pa.ListArray.from_arrays(offsets, contributions.T.ravel())
            yield batch.append_column("contributions", column)

    scored_df = regressor.predict(rows).withColumn(
        "feature_values", impute_features(regressor.fill_values)
    )
    projected_df = scored_df.drop(*regressor.fill_values)
    explained_df = projected_df.mapInArrow(
        explain_batches, f"{projected_df.schema.toDDL()}, contributions array<double>"
    )
    return explained_df.withColumn("base_value", lit(float(base_value)))


def explode_contributions(
    explained_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per ``feature``, with its ``value`` and ``contribution``."""
    exploded_df = explained_df.select(
        "*", posexplode("contributions").alias("_index", "contribution")
    )
    return exploded_df.withColumns(
        {
            "feature": get(lit(list(features)), "_index"),
            "value": get("feature_values", "_index"),
        }
    ).drop("_index", "feature_values", "contributions")


def validate_additivity(explained_df: DataFrame, tolerance: float) -> DataFrame:
    """Add a lazy assertion that each row's base value and contributions sum to its prediction."""
    total = aggregate("contributions", col("base_value"), lambda acc, x: acc + x)
    is_additive = F.abs(total - col("prediction")) <= tolerance
    return explained_df.filter(
        assert_true(is_additive, "contributions miss the prediction").isNull()
    )


def importance_aggregates() -> list[Column]:
    """Return the per-feature aggregate expressions ``mean_abs_contribution`` and ``direction``.

    ``direction`` is the sign (1, -1 or 0) of the covariance between values and contributions.
    """
    return [
        avg(F.abs("contribution")).alias("mean_abs_contribution"),
        signum(covar_pop("value", "contribution")).cast("int").alias("direction"),
    ]


def feature_importance(contributions_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` features by ``mean_abs_contribution``.

    Expects the output of ``explode_contributions``.
    """
    importance_df = contributions_df.groupBy("feature").agg(*importance_aggregates())
    return top_k(importance_df, [desc("mean_abs_contribution"), "feature"], k)


def _leaves(regressor: Regressor, train_df: DataFrame) -> list[Leaf]:
    """Extract the model's leaves, weighting each branch by its fraction of the training rows."""
    leaf_counts = _count_rows_per_leaf(regressor, train_df)
    weights = np.array(regressor.model.treeWeights)
    if isinstance(regressor.model, RandomForestRegressionModel):
        weights /= weights.sum()
    # The debug string lists each tree's nodes in pre-order, which matches the leaf numbering.
    nodes = _NODE_PATTERN.findall(regressor.model.toDebugString)
    if len(nodes) != 2 * len(leaf_counts) - len(weights):
        raise ValueError(
            "a leaf has no training rows: pass those the model was fitted on"
        )
    nodes, leaf_sizes = iter(nodes), (leaf_counts[leaf] for leaf in sorted(leaf_counts))

    def parse_subtree(weight: float) -> tuple[int, list[Leaf]]:
        feature, threshold, value = next(nodes)
        if value:
            return next(leaf_sizes), [Leaf(weight * float(value), ())]
        split = Split(int(feature), float(threshold))
        children = [parse_subtree(weight), parse_subtree(weight)]
        total_rows = sum(row_count for row_count, _ in children)
        return total_rows, [
            Leaf(
                leaf.value, ((split, bool(branch), row_count / total_rows), *leaf.path)
            )
            for branch, (row_count, child_leaves) in enumerate(children)
            for leaf in child_leaves
        ]

    return [leaf for weight in weights.tolist() for leaf in parse_subtree(weight)[1]]


def _count_rows_per_leaf(
    regressor: Regressor, train_df: DataFrame
) -> dict[tuple[int, int], int]:
    """Recount training rows per leaf, since a forest's stored counts reflect bootstrap samples."""
    model = regressor.model.copy().setLeafCol("leaves")
    scored_df = model.transform(with_feature_vector(train_df, regressor.fill_values))
    leaves_df = scored_df.select(
        posexplode(vector_to_array("leaves")).alias("tree", "leaf")
    )
    counts = collect_small(leaves_df.groupBy("tree", "leaf").count(), _MAX_NODES)
    return {(tree, int(leaf)): count for tree, leaf, count in counts}


def _group_leaves_into_blocks(leaves: Sequence[Leaf]) -> list[_LeafBlock]:
    """Group consecutive leaves, ordered by tree and path, into blocks with few distinct splits."""
    max_depth = max((len(leaf.path) for leaf in leaves), default=0)
    points, weights = np.polynomial.legendre.leggauss(max_depth // 2 + 1)
    quadrature = ((points[:, None, None] + 1) / 2, weights[:, None, None] / 2)
    groups: list[tuple[set[Split], list[Leaf]]] = []
    for leaf in leaves:
        leaf_splits = {split for split, _, _ in leaf.path}
        if groups and len(groups[-1][0] | leaf_splits) <= max(
            len(leaf_splits), _SPLITS_PER_TABLE
        ):
            groups[-1][0].update(leaf_splits)
            groups[-1][1].append(leaf)
        elif leaf_splits:
            groups.append((leaf_splits, [leaf]))
    return [
        _LeafBlock(sorted(splits), block_leaves, quadrature)
        for splits, block_leaves in groups
    ]


class _LeafBlock:
    """A group of leaves whose feature contributions depend only on the outcomes of their splits."""

    def __init__(
        self,
        splits: list[Split],
        leaves: list[Leaf],
        quadrature: tuple[np.ndarray, np.ndarray],
    ) -> None:
        self.splits, self._leaves, (self._points, self._weights) = (
            splits,
            leaves,
            quadrature,
        )
        self._features = sorted({split.feature for split in splits})
        self._table = None
        if len(splits) <= _MAX_TABULATED_SPLITS:
            bitmasks = np.arange(2 ** len(splits))
            self._table = self._solve(
                {split: bitmasks >> bit & 1 for bit, split in enumerate(splits)}
            )

    def _solve(self, right_masks: Mapping[Split, np.ndarray]) -> np.ndarray:
        """Compute Shapley values: one row per block feature, one column per set of split outcomes."""
        shap_values = np.zeros((len(self._features), len(right_masks[self.splits[0]])))
        for value, path in self._leaves:
            # A feature's factor is 1 or 0 if present, or the product of its branch fractions if absent.
            present = np.ones_like(shap_values)
            absent = np.ones((len(shap_values), 1))
            for split, is_right, fraction in path:
                feature_index = self._features.index(split.feature)
                present[feature_index] *= right_masks[split] == is_right
                absent[feature_index] *= fraction
            factors = absent + self._points * (present - absent)
            product_of_others = factors.prod(axis=1, keepdims=True) / factors
            shap_values += (
                value
                * (present - absent)
                * (self._weights * product_of_others).sum(axis=0)
            )
        return shap_values

    def add_contributions(
        self, right_masks: Mapping[Split, np.ndarray], contributions: np.ndarray
    ) -> None:
        if self._table is None:
            contributions[self._features] += self._solve(right_masks)
            return
        bits = (
            right_masks[split] * np.uint16(1 << bit)
            for bit, split in enumerate(self.splits)
        )
        table_indices = sum(bits).astype(np.intp)
        for feature, lookup in zip(self._features, self._table):
            contributions[feature] += lookup[table_indices]
