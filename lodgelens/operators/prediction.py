"""MLlib regressors with imputation: training, out-of-fold prediction and error metrics."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    pmod,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from lodgelens.functions.columns import percent, quoted, sql_double
from lodgelens.operators.joins import join_group_summary
from lodgelens.operators.ordering import with_row_number
from lodgelens.operators.quantiles import (
    COUNT_COL,
    VALUE_COL,
    with_cumulative_counts,
    median,
    count_values,
)
from lodgelens.session import collect_small, map_concurrently, materialize
from lodgelens.sources.files import FileStore

logger = logging.getLogger(__name__)

FillValues = Mapping[str, float]

_ROWS_PER_PARTITION = 50_000
# Approximate cache usage when fitting a tree model: overhead per row, and bytes per feature.
_CACHED_ROW_BYTES, _CACHED_FEATURE_BYTES = 256, 4


@dataclass(frozen=True)
class Regressor:
    """A fitted model with its ordered features and their imputation values.

    If the training set was empty, ``model`` is None and every prediction is null.
    """

    model: Model | None
    fill_values: FillValues

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to every row, imputing missing feature values."""
        if self.model is None:
            return df.withColumn("prediction", lit(None).cast("double"))
        return self.model.transform(with_feature_vector(df, self.fill_values)).drop(
            "features"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        if self.model is not None:
            self.model.save(f"{path}/model")
        metadata = {
            "is_fitted": self.model is not None,
            "fill_values": self.fill_values,
        }
        FileStore(spark).write_text(
            f"{path}/regressor.json", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, model_class: type[Model]
    ) -> Regressor:
        metadata = json.loads(FileStore(spark).read_text(f"{path}/regressor.json"))
        model = model_class.load(f"{path}/model") if metadata["is_fitted"] else None
        return cls(model, metadata["fill_values"])


def impute_features(fill_values: FillValues) -> Column:
    """Return the features as an array of doubles, replacing null and NaN with ``fill_values``."""
    imputed_exprs = (
        f"coalesce(nanvl(double({quoted(name)}), NULL), {sql_double(fill_value)})"
        for name, fill_value in fill_values.items()
    )
    return expr(f"array({', '.join(imputed_exprs)})")


def with_feature_vector(df: DataFrame, fill_values: FillValues) -> DataFrame:
    return df.withColumn("features", array_to_vector(impute_features(fill_values)))


def checkpoint_training_data(df: DataFrame, row_id: str) -> DataFrame:
    """Checkpoint training data with deterministic partitioning for reuse across fits.

    MLlib samples per partition. Deriving partitioning and sort order from the data alone ensures
    that a given seed produces the same model on any cluster and for any input order.
    """
    materialized_df = materialize(df)
    n_partitions = max(math.ceil(materialized_df.count() / _ROWS_PER_PARTITION), 1)
    return materialize(
        materialized_df.repartition(n_partitions, row_id).sortWithinPartitions(row_id)
    )


def max_concurrent_fits(
    table: DataFrame, n_features: int, cache_mb_per_core: float
) -> int:
    """Estimate how many concurrent fits can each cache ``table`` within the budget (minimum 1)."""
    budget_bytes = (
        cache_mb_per_core * 2**20 * table.sparkSession.sparkContext.defaultParallelism
    )
    bytes_per_fit = table.count() * (
        _CACHED_ROW_BYTES + _CACHED_FEATURE_BYTES * n_features
    )
    return max(int(budget_bytes // max(bytes_per_fit, 1)), 1)


def assign_fold(row_id: str, folds: int, seed: int) -> Column:
    """Assign folds by hashing the row ID, so they are stable across models and row orders."""
    return pmod(xxhash64(lit(seed), row_id), lit(folds)).cast("int")


def fit_regressor(
    table: DataFrame, estimator: Estimator, features: Sequence[str], target: str
) -> Regressor:
    """Fit on all rows of a table from ``checkpoint_training_data``, using median imputation."""
    counts_df = _count_feature_values(table.withColumn("fold", lit(0)), features)
    medians = _medians_by_fold(counts_df, features)
    return _fit_regressor(table, estimator, features, medians.get(0), target)


def out_of_fold_predictions(
    df: DataFrame,
    estimators: Mapping[str, Estimator],
    features: Sequence[str],
    target: str,
    row_id: str,
    folds: int = 5,
    seed: int = 42,
    parallel_fits: int = 10,
    cache_mb_per_core: float = 256,
    fold_features: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return each row once per ``model``, with its ``fold`` and out-of-fold ``prediction``.

    Both the model and its imputation values use only the training folds. Up to ``parallel_fits``
    fits run concurrently, provided their cached data stays within ``cache_mb_per_core``.
    ``fold_features`` maps models to extra features: array columns with one value per held-out fold.
    """
    table = checkpoint_training_data(
        df.withColumn("fold", assign_fold(row_id, folds, seed)), row_id
    )
    medians = _out_of_fold_medians(table, features, folds)

    def predict_fold(job: tuple[str, int]) -> DataFrame:
        model_name, fold = job
        is_held_out = col("fold") == fold
        estimator = estimators[model_name].copy()
        fold_cols = {
            f"_{array_col}": col(array_col)[fold]
            for array_col in (fold_features or {}).get(model_name, ())
        }
        model_df = table.withColumns({"model": lit(model_name)} | fold_cols)
        train_df = model_df.filter(~is_held_out)
        regressor = _fit_regressor(
            train_df, estimator, [*features, *fold_cols], medians.get(fold), target
        )
        return regressor.predict(model_df.filter(is_held_out)).drop(*fold_cols)

    jobs = product(estimators, range(folds))
    max_workers = min(
        parallel_fits, max_concurrent_fits(table, len(features), cache_mb_per_core)
    )
    return reduce(
        DataFrame.union,
        map_concurrently(df.sparkSession, predict_fold, jobs, max_workers),
    )


def _out_of_fold_medians(
    table: DataFrame, features: Sequence[str], folds: int
) -> dict[int, FillValues]:
    """For each ``fold``, compute the feature medians over all other folds."""
    other_folds = explode(array_remove(lit(list(range(folds))), col("fold")))
    counts_df = (
        _count_feature_values(table, features)
        .withColumn("fold", other_folds)
        .groupBy("fold", "feature", VALUE_COL)
        .agg(F.sum(COUNT_COL).alias(COUNT_COL))
    )
    return _medians_by_fold(counts_df, features)


def _fit_regressor(
    rows: DataFrame,
    estimator: Estimator,
    features: Sequence[str],
    medians: FillValues | None,
    target: str,
) -> Regressor:
    """Fit with median imputation. All-null features have no median and are filled with 0."""
    fill_values = dict.fromkeys(features, 0.0) | dict(medians or {})
    if not medians:
        logger.warning("There are no rows to learn from, so predictions will be null")
        return Regressor(None, fill_values)
    labelled_df = with_feature_vector(rows, fill_values).withColumn(
        "label", col(target)
    )
    return Regressor(
        estimator.fit(labelled_df.select("features", "label")), fill_values
    )


def _count_feature_values(table: DataFrame, features: Sequence[str]) -> DataFrame:
    values_sql = ", ".join(f"double({quoted(name)})" for name in features)
    unpivoted_df = table.selectExpr(
        "fold", f"posexplode(array({values_sql})) AS (feature, value)"
    )
    return count_values(unpivoted_df, "value", ["fold", "feature"])


def _medians_by_fold(
    counts_df: DataFrame, features: Sequence[str]
) -> dict[int, FillValues]:
    by = ["fold", "feature"]
    medians: dict[int, dict[str, float]] = {}
    for fold, feature_index, value in collect_small(
        with_cumulative_counts(counts_df, by).groupBy(by).agg(median())
    ):
        medians.setdefault(fold, {})[features[feature_index]] = value
    return medians


def percentage_error(actual_col: str, log_prediction_col: str = "prediction") -> Column:
    """Return the absolute percentage error of a log-scale prediction, on the original scale."""
    return percent(F.abs(col(actual_col) - exp(log_prediction_col)), actual_col)


def compare_models(predictions_df: DataFrame, actual_col: str) -> DataFrame:
    """Compute error metrics per ``model`` for predictions of ``ln(actual_col)``, pooling all folds.

    ``mae_log``, ``rmse_log`` and ``r_squared`` are on the log scale, ``mae`` and ``mape_pct`` on
    the original scale. ``is_best`` marks the lowest ``mae_log``, with ties broken by model name.
    """
    log_actual = log(actual_col)
    abs_error = F.abs(log_actual - col("prediction"))
    variance = when(F.min(actual_col) < F.max(actual_col), var_pop(log_actual))
    metrics_df = predictions_df.groupBy("model").agg(
        count("*").alias("n"),
        avg(abs_error).alias("mae_log"),
        sqrt(avg(abs_error * abs_error)).alias("rmse_log"),
        (1 - try_divide(avg(abs_error * abs_error), variance)).alias("r_squared"),
        avg(F.abs(col(actual_col) - exp("prediction"))).alias("mae"),
        avg(percentage_error(actual_col)).alias("mape_pct"),
    )
    ranked_df = with_row_number(
        metrics_df, [asc_nulls_last("mae_log"), "model"], "_rank"
    )
    return ranked_df.withColumn("is_best", col("_rank") == 1).drop("_rank")


def error_by_segment(df: DataFrame, error: Column, segment_col: str) -> DataFrame:
    """Compare each segment's ``n`` and ``mean_error`` with the other rows and the overall mean."""
    sums_df = materialize(
        df.groupBy(segment_col).agg(count("*").alias("n"), F.sum(error).alias("_sum"))
    )
    totals_df = sums_df.selectExpr("sum(n) AS _all_rows", "sum(_sum) AS _all_sum")
    return join_group_summary(sums_df, totals_df).selectExpr(
        quoted(segment_col),
        "n",
        "_all_rows - n AS n_others",
        "_sum / n AS mean_error",
        "try_divide(_all_sum - _sum, _all_rows - n) AS others_mean_error",
        "_all_sum / _all_rows AS overall_mean_error",
    )
