"""Log-price regression models: comparison, error analysis, explainability and scoring."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    GBTRegressor,
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    corr,
    count,
    desc,
    exp,
    first,
    floor,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    try_divide,
    var_pop,
    when,
)

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.functions.labels import band
from lodgelens.operators import prediction, shapley
from lodgelens.operators.joins import join_group_summary
from lodgelens.operators.spatial import has_valid_coordinates
from lodgelens.operators.target_encoding import target_encode
from lodgelens.plans.features import (
    FEATURES,
    build_listing_features,
    build_training_set,
)
from lodgelens.plans.listing_rules import HOTEL_ROOM, SHARED_ROOM
from lodgelens.plans.market import Market
from lodgelens.session import map_concurrently, materialize, ensure_min_partitions

RIDGE = "ridge"
FOREST = "random_forest"
BOOSTED = "boosted_trees"

OUT_OF_FOLD_TABLE = "out_of_fold_predictions"
FEATURE_STUDY_TABLE = "feature_set_predictions"
CONTRIBUTIONS_TABLE = "tree_contributions"
MODEL_POINTER = "price_model.json"

_PRICE_CUTS = (100, 200, 300, 500)
_PRICE_BANDS = ("under_100", "100_200", "200_300", "300_500", "500_plus")
_TOP_FEATURES = 15
_ADDITIVITY_TOLERANCE = 1e-6
# Room types too rare for a model to learn their prices well.
_RARE_ROOM_TYPES = (HOTEL_ROOM, SHARED_ROOM)
_TEXT_COLUMNS = ("description", "neighborhood_overview")
# Grid cell sizes in degrees for target-encoded location features: block, district and town.
_GRID_CELL_SIZES = {"block_level": 0.004, "quarter_level": 0.016, "town_level": 0.064}


def _build_estimator(family: str, settings: Settings) -> Estimator:
    config = settings.model
    if family == RIDGE:
        return LinearRegression(
            regParam=config.ridge_penalty, elasticNetParam=0.0, solver="normal"
        )
    tree_params = {"minInstancesPerNode": config.min_leaf_rows, "seed": settings.seed}
    if family == FOREST:
        return RandomForestRegressor(
            numTrees=config.forest_trees, maxDepth=config.forest_depth, **tree_params
        )
    return GBTRegressor(
        maxIter=config.boosting_trees,
        maxDepth=config.boosting_depth,
        stepSize=config.boosting_step,
        **tree_params,
    )


def _cross_validate(
    rows: DataFrame,
    model_families: Mapping[str, str],
    settings: Settings,
    fold_features: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    predictions_df = prediction.out_of_fold_predictions(
        rows,
        {
            model: _build_estimator(family, settings)
            for model, family in model_families.items()
        },
        FEATURES,
        target="log_price",
        row_id="id",
        folds=settings.model.folds,
        seed=settings.seed,
        parallel_fits=settings.model.parallel_fits,
        cache_mb_per_core=settings.model.cache_mb_per_core,
        fold_features=fold_features,
    )
    return predictions_df.drop(*FEATURES)


def _predict_out_of_fold(market: Market, *families: str) -> DataFrame:
    return _cross_validate(
        build_training_set(market), dict(zip(families, families)), market.settings
    )


def _get_held_out_predictions(market: Market, family: str) -> DataFrame:
    return _predict_out_of_fold(market, family).select(
        "id", "fold", "log_price", "prediction"
    )


def cv_ridge_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each listing's out-of-fold log-price prediction from ridge regression."""
    return _get_held_out_predictions(Market(spark, data_dir, settings), RIDGE)


def cv_forest_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each listing's out-of-fold log-price prediction from a random forest."""
    return _get_held_out_predictions(Market(spark, data_dir, settings), FOREST)


def cv_boosted_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each listing's out-of-fold log-price prediction from gradient-boosted trees."""
    return _get_held_out_predictions(Market(spark, data_dir, settings), BOOSTED)


def price_model_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate three model families on the same folds, and flag the most accurate.

    Predictions are written to the table ``out_of_fold_predictions`` for error analysis.
    """
    market = Market(spark, data_dir, settings)
    predictions_df = market.warehouse.write(
        OUT_OF_FOLD_TABLE, _predict_out_of_fold(market, BOOSTED, FOREST, RIDGE)
    )
    return prediction.compare_models(predictions_df, "price").withColumnRenamed(
        "mae", "mae_price"
    )


def text_and_location_price_study(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how much text and location features reduce the ridge model's out-of-fold error.

    The features are target encodings of a listing's area, its grid cells and the tokens in its
    two text columns, all fitted without the held-out fold. Predictions are written to
    ``feature_set_predictions``.
    """
    market = Market(spark, data_dir, settings)
    n_folds = settings.model.folds
    raw_cols = ("neighbourhood_cleansed", "latitude", "longitude", *_TEXT_COLUMNS)
    location_features = {
        name: array(_grid_cell(size)) for name, size in _GRID_CELL_SIZES.items()
    }
    location_features["area_level"] = array("neighbourhood_cleansed")
    text_features = {f"{column}_level": _tokenize(column) for column in _TEXT_COLUMNS}
    feature_sets = {
        "base": [],
        "location": [*location_features],
        "text": [*text_features],
        "both": [*location_features, *text_features],
    }

    fold = prediction.assign_fold("id", n_folds, settings.seed)
    training_df = ensure_min_partitions(
        materialize(build_training_set(market, *raw_cols).withColumn("fold", fold))
    )
    encoded_df = target_encode(
        training_df, location_features | text_features, "log_price", "id", n_folds
    )
    predictions_df = _cross_validate(
        encoded_df.drop(*raw_cols),
        dict.fromkeys(feature_sets, RIDGE),
        settings,
        feature_sets,
    )
    output_cols = (
        "model AS feature_set",
        "id",
        "fold",
        "price",
        "log_price",
        "prediction",
    )
    stored_df = market.warehouse.write(
        FEATURE_STUDY_TABLE, predictions_df.selectExpr(*output_cols)
    )
    metrics_df = prediction.compare_models(
        stored_df.withColumnRenamed("feature_set", "model"), "price"
    )
    base_df = stored_df.filter("feature_set = 'base'")
    deviations_df = base_df.select(
        F.abs(col("log_price") - base_df.agg(avg("log_price")).scalar())
    )
    base_mae = metrics_df.filter("model = 'base'").select("mae_log").scalar()
    return metrics_df.select(
        col("model").alias("feature_set"),
        "n",
        deviations_df.toDF("miss").agg(avg("miss")).scalar().alias("baseline_mae_log"),
        "mae_log",
        "rmse_log",
        "r_squared",
        (100 * (1 - try_divide("mae_log", base_mae))).alias("gain_pct"),
    )


def _tokenize(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _grid_cell(cell_size: float) -> Column:
    indices = (floor(col(axis) / cell_size) for axis in ("latitude", "longitude"))
    return when(has_valid_coordinates(), concat_ws(" ", *indices))


def _get_forest_predictions(market: Market) -> DataFrame:
    """Read the model comparison's random forest predictions, or recompute if missing or stale."""
    if market.has_current(OUT_OF_FOLD_TABLE):
        return market.warehouse.read(OUT_OF_FOLD_TABLE).filter(col("model") == FOREST)
    return _predict_out_of_fold(market, FOREST)


def prediction_error_by_room_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the random forest's out-of-fold MAPE per room type, excluding it, and overall."""
    predictions_df = _get_forest_predictions(Market(spark, data_dir, settings))
    errors_df = prediction.error_by_segment(
        predictions_df.fillna("(none)", "room_type"),
        prediction.percentage_error("price"),
        "room_type",
    )
    return errors_df.withColumnsRenamed(
        {
            "mean_error": "mape_pct",
            "others_mean_error": "mape_without_pct",
            "overall_mean_error": "overall_mape_pct",
        }
    )


def prediction_error_by_price_band(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the random forest's out-of-fold MAPE per price band."""
    predictions_df = _get_forest_predictions(Market(spark, data_dir, settings))
    return predictions_df.groupBy(
        band("price", _PRICE_CUTS, _PRICE_BANDS).alias("band")
    ).agg(
        count("*").alias("n"),
        avg("price").alias("mean_price"),
        avg(prediction.percentage_error("price")).alias("mape_pct"),
    )


def _build_training_table(market: Market) -> DataFrame:
    training_df = build_training_set(market).select("id", "log_price", *FEATURES)
    return prediction.checkpoint_training_data(training_df, "id")


def _fit_full_model(
    market: Market, table: DataFrame, family: str
) -> prediction.Regressor:
    estimator = _build_estimator(family, market.settings)
    return prediction.fit_regressor(table, estimator, FEATURES, "log_price")


def _compute_shapley_values(market: Market) -> DataFrame:
    training_df = _build_training_table(market)
    model = _fit_full_model(market, training_df, market.settings.model.explained_family)
    shapley_df = shapley.explain_trees(
        model, training_df, ensure_min_partitions(training_df.drop("log_price"))
    )
    return shapley.explode_contributions(shapley_df, FEATURES)


def shapley_contributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each predicted log price into a base value plus a Shapley value per feature.

    Uses the random forest, unless the ``explained_family`` setting selects gradient-boosted trees.
    """
    contributions_df = _compute_shapley_values(Market(spark, data_dir, settings))
    return contributions_df.select(
        "id", "feature", "contribution", "base_value", "prediction"
    )


def shapley_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 15 features by Shapley importance, with the direction of each effect."""
    contributions_df = _compute_shapley_values(Market(spark, data_dir, settings))
    return shapley.feature_importance(contributions_df, _TOP_FEATURES)


def tree_model_explanation_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report random forest and boosted-tree feature importances, and their rank correlation.

    Per-listing Shapley values are written to the table ``tree_contributions``. If any listing
    fails the additivity check, the job fails and leaves the existing table unchanged.
    """
    market = Market(spark, data_dir, settings)
    warehouse = market.warehouse
    training_df = _build_training_table(market)

    def explain_model(family: str) -> DataFrame:
        shapley_df = shapley.explain_trees(
            _fit_full_model(market, training_df, family),
            training_df,
            ensure_min_partitions(training_df),
        )
        validated_df = shapley.validate_additivity(shapley_df, _ADDITIVITY_TOLERANCE)
        return shapley.explode_contributions(validated_df, FEATURES).withColumn(
            "model", lit(family)
        )

    contributions_df = DataFrame.unionByName(
        *map_concurrently(spark, explain_model, (FOREST, BOOSTED))
    )
    stored_df = warehouse.write(CONTRIBUTIONS_TABLE, contributions_df)
    variance = when(F.min("log_price") < F.max("log_price"), var_pop("log_price"))
    mse = avg(F.pow(col("log_price") - col("prediction"), 2))
    importance_df = stored_df.groupBy("model", "feature").agg(
        count("*").alias("n"),
        *shapley.importance_aggregates(),
        (1 - try_divide(mse, variance)).alias("r_squared"),
        avg(F.abs(col("prediction") - col("base_value"))).alias("mean_abs_shift"),
    )
    rank_window = Window.partitionBy("model").orderBy(
        desc("mean_abs_contribution"), "feature"
    )
    # Every feature group covers all listings, so take the model-level metrics from the first one.
    ranked_df = materialize(
        importance_df.select(
            *importance_df.columns[:-2],
            row_number().over(rank_window).alias("position"),
            *(
                first(name).over(rank_window).alias(name)
                for name in importance_df.columns[-2:]
            ),
        )
    )
    pivoted_df = (
        ranked_df.groupBy("feature").pivot("model", [FOREST, BOOSTED]).max("position")
    )
    return join_group_summary(
        ranked_df, pivoted_df.select(corr(FOREST, BOOSTED).alias("rank_agreement"))
    )


def _score_listings(market: Market) -> DataFrame:
    warehouse = market.warehouse
    model_path = warehouse.path(warehouse.read_json(MODEL_POINTER)["folder"])
    model = prediction.Regressor.load(
        market.spark, model_path, RandomForestRegressionModel
    )
    return model.predict(build_listing_features(market)).select(
        "id",
        "in_training",
        when(col("in_training"), col("price")).alias("price"),
        exp("prediction").alias("predicted_price"),
        col("room_type")
        .isin(*_RARE_ROOM_TYPES)
        .eqNullSafe(True)
        .alias("low_confidence"),
    )


def score_listing_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save the random forest, then load it to score all listings, priced or not."""
    market = Market(spark, data_dir, settings)
    model = _fit_full_model(market, _build_training_table(market), FOREST)
    model_dir = f"price_model/{uuid.uuid4().hex[:12]}"
    model.save(spark, market.warehouse.path(model_dir))
    market.warehouse.write_json(MODEL_POINTER, {"family": FOREST, "folder": model_dir})
    return _score_listings(market)


def rescore_listing_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score a snapshot's listings with the model saved to the warehouse by a previous run."""
    return _score_listings(Market(spark, data_dir, settings))
