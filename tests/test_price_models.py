"""Tests for cross-validation, Shapley values and scoring."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from lodgelens import DEFAULT_SETTINGS, ModelSettings
from lodgelens.operators import prediction, shapley
from lodgelens.operators.target_encoding import target_encode
from lodgelens.plans import price_models as jobs
from lodgelens.plans.features import FEATURES
from lodgelens.plans.features_sql import PRICE_FEATURE_MATRIX
from lodgelens.session import clone_session
from lodgelens.sources.warehouse import Warehouse
from tests.markets import write_market
from tests.support import LARGE_DATA_CONF, close, create_df, query_duckdb

SMALL_MODEL_SETTINGS = replace(
    DEFAULT_SETTINGS,
    model=ModelSettings(forest_trees=3, forest_depth=3, boosting_trees=2),
)


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def compared(spark, sample_market, tmp_path_factory):
    """Run the model comparison once and return its settings, results and stored predictions."""
    settings = replace(
        DEFAULT_SETTINGS, output_dir=str(tmp_path_factory.mktemp("models"))
    )
    rows = jobs.price_model_comparison(spark, sample_market, settings).collect()
    stored = to_pandas(
        Warehouse(spark, settings.output_dir).read(jobs.OUT_OF_FOLD_TABLE)
    )
    stored["error"] = 100 * abs(stored.price - np.exp(stored.prediction)) / stored.price
    return settings, rows, stored


def test_all_models_beat_mean_baseline_out_of_fold(sample_market, compared):
    _, rows, stored = compared
    ids = sorted(query_duckdb(sample_market, PRICE_FEATURE_MATRIX)["id"].to_pylist())
    assert sorted(row.model for row in rows) == [
        "boosted_trees",
        "random_forest",
        "ridge",
    ]
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.mae_log)
    ]
    for row in rows:
        preds = stored[stored.model == row.model]
        errors = preds.log_price - preds.prediction
        assert sorted(preds.id) == ids
        assert row[1:4] == close(
            (len(preds), abs(errors).mean(), math.sqrt((errors**2).mean()))
        )
        assert row.r_squared == close(
            1 - (errors**2).mean() / preds.log_price.var(ddof=0)
        )
        assert row[5:7] == close(
            ((preds.error * preds.price).mean() / 100, preds.error.mean())
        )
        assert row.mae_log < 0.8 * abs(preds.log_price - preds.log_price.mean()).mean()
    assert stored.groupby("id").fold.nunique().max() == 1
    assert stored.fold.value_counts(normalize=True).between(0.15, 0.25).sum() == 5


def test_errors_by_room_type(spark, sample_market, compared):
    settings, _, stored = compared
    forest = stored[stored.model == "random_forest"].fillna({"room_type": "(none)"})
    rows = jobs.prediction_error_by_room_type(spark, sample_market, settings).collect()
    assert {row.room_type for row in rows} == set(forest.room_type)
    for row in rows:
        mask = forest.room_type == row.room_type
        errors = (
            forest.error[mask].mean(),
            forest.error[~mask].mean(),
            forest.error.mean(),
        )
        assert row[1:] == close((mask.sum(), (~mask).sum(), *errors))


def test_errors_by_price_band(spark, sample_market, compared):
    settings, _, stored = compared
    forest = stored[stored.model == "random_forest"]
    for row in jobs.prediction_error_by_price_band(
        spark, sample_market, settings
    ).collect():
        low, high = map(
            float, row.band.replace("under", "0").replace("plus", "inf").split("_")
        )
        band_rows = forest[forest.price.between(low, high, inclusive="left")]
        assert row[1:] == close(
            (len(band_rows), band_rows.price.mean(), band_rows.error.mean())
        )
        forest = forest.drop(band_rows.index)
    assert forest.empty


@pytest.mark.parametrize(
    "job",
    [
        jobs.cv_ridge_predictions,
        jobs.cv_forest_predictions,
        jobs.cv_boosted_predictions,
    ],
)
def test_edge_case_listings_get_finite_predictions(spark, odd_market, job):
    actual = to_pandas(job(spark, odd_market, SMALL_MODEL_SETTINGS)).sort_values("id")
    expected = query_duckdb(odd_market, PRICE_FEATURE_MATRIX).sort_by("id")
    assert list(actual.id) == expected["id"].to_pylist()
    np.testing.assert_allclose(actual.log_price, expected["log_price"])
    assert np.isfinite(actual.prediction).all()


def predict_ridge_out_of_fold(df):
    ridge = {"ridge": LinearRegression(regParam=0.01)}
    predictions = prediction.out_of_fold_predictions(
        df, ridge, ["x", "empty"], "y", "id"
    )
    return to_pandas(predictions).set_index("id").sort_index()


def test_held_out_fold_does_not_leak_into_training(spark):
    schema = "id int, x double, empty double, y double"
    rows = [
        (i, None if i % 4 == 0 else i % 17, None, i % 17 + i % 3) for i in range(200)
    ]
    before = predict_ridge_out_of_fold(create_df(spark, schema, rows))
    corrupted = [
        (i, x and 1e6, e, -y) if before.fold[i] == 0 else (i, x, e, y)
        for i, x, e, y in rows
    ]
    after = predict_ridge_out_of_fold(create_df(spark, schema, corrupted[::-1]))
    imputed = (before.fold == 0) & before.x.isna()
    assert imputed.any() and list(after.fold) == list(before.fold)
    np.testing.assert_allclose(after.prediction[imputed], before.prediction[imputed])


@pytest.mark.parametrize("rows", [[], [(1, 1.0, None, 1.0)]])
def test_insufficient_training_data_gives_null_predictions(spark, rows):
    actual = predict_ridge_out_of_fold(
        create_df(spark, "id int, x double, empty double, y double", rows)
    )
    assert actual.prediction.isna().sum() == len(actual) == len(rows)


def test_seeded_forest_is_independent_of_partitioning(spark):
    def fit_forest(session, num_partitions):
        df = session.range(12_000).selectExpr(
            "id", "id % 31 AS x", "double(id % 7) AS y"
        )
        train_df = prediction.checkpoint_training_data(
            df.repartition(num_partitions), "id"
        )
        forest = RandomForestRegressor(numTrees=2, seed=1)
        model = prediction.fit_regressor(train_df, forest, ["x"], "y").model
        return [tree.toDebugString.partition("\n")[2] for tree in model.trees]

    assert fit_forest(spark, 1) == fit_forest(clone_session(spark, LARGE_DATA_CONF), 5)


@pytest.mark.parametrize("job", [jobs.shapley_importance, jobs.score_listing_prices])
def test_empty_market_returns_no_rows(spark, empty_market, job):
    assert job(spark, empty_market).collect() == []


def compute_conditional_expectation(nodes, node, samples, row, coalition):
    """Return a tree's expected output for ``row`` given only the features in ``coalition``.

    Splits on other features are averaged over ``samples``, the training rows that reach ``node``.
    """
    if node["leftChild"] < 0:
        return node["prediction"]
    feature, (threshold,) = (
        node["split"]["featureIndex"],
        node["split"]["leftCategoriesOrThreshold"],
    )
    left_mask = samples[:, feature] <= threshold
    left_weight = (
        float(row[feature] <= threshold) if feature in coalition else left_mask.mean()
    )
    branches = (
        (left_weight, "leftChild", left_mask),
        (1 - left_weight, "rightChild", ~left_mask),
    )
    return sum(
        weight
        * compute_conditional_expectation(
            nodes, nodes[node[child]], samples[mask], row, coalition
        )
        for weight, child, mask in branches
        if weight
    )


@pytest.mark.parametrize("tabulated", [12, 1], ids=["from tables", "per row"])
@pytest.mark.parametrize("family", ["forest", "boosted"])
def test_shapley_values_match_brute_force(
    spark, tmp_path, monkeypatch, family, tabulated
):
    monkeypatch.setattr(shapley, "_MAX_TABULATED_SPLITS", tabulated)
    rng = np.random.default_rng(8)
    x = np.column_stack(
        [rng.normal(size=(150, 2)), rng.integers(0, 2, 150), np.zeros(150)]
    )
    y = x[:, 0] * x[:, 2] + abs(x[:, 1])
    schema = "id int, a double, b double, c double, unused double, y double"
    df = create_df(spark, schema, [(i, *x[i], y[i]) for i in range(150)])
    estimators = {
        "forest": RandomForestRegressor(numTrees=3),
        "boosted": GBTRegressor(maxIter=3),
    }
    regressor = prediction.fit_regressor(df, estimators[family], df.columns[1:5], "y")
    regressor.model.save(str(tmp_path / "model"))
    trees = [{}, {}, {}]
    for node in pq.read_table(tmp_path / "model" / "data").to_pylist():
        trees[node["treeID"]][node["nodeData"]["id"]] = node["nodeData"]

    def coalition_value(row, coalition):
        outputs = [
            compute_conditional_expectation(nodes, nodes[0], x, row, coalition)
            for nodes in trees
        ]
        return np.dot(regressor.model.treeWeights, outputs) / (
            3 if family == "forest" else 1
        )

    explained = shapley.explain_trees(regressor, df, df).collect()
    assert explained[0].base_value == close(
        np.mean([row.prediction for row in explained])
    )
    for row in explained[::15]:
        expected = [
            sum(
                (
                    coalition_value(x[row.id], {*subset, j})
                    - coalition_value(x[row.id], subset)
                )
                / math.comb(3, size)
                / 4
                for size in range(4)
                for subset in combinations({0, 1, 2, 3} - {j}, size)
            )
            for j in range(4)
        ]
        np.testing.assert_allclose(row.contributions, expected, atol=1e-12)
        assert row.contributions[3] == 0


def test_contributions_sum_to_prediction_and_match_importance(spark, sample_market):
    actual = to_pandas(jobs.shapley_contributions(spark, sample_market))
    features = (
        query_duckdb(sample_market, PRICE_FEATURE_MATRIX)
        .to_pandas()
        .set_index("id")
        .sort_index()
    )
    wide = actual.pivot(index="id", columns="feature", values="contribution")
    predictions = actual.groupby("id").prediction.first()
    (base_value,) = set(actual.base_value)
    assert (list(wide.index), set(wide.columns)) == (
        list(features.index),
        set(FEATURES),
    )
    np.testing.assert_allclose(wide.sum(axis=1) + base_value, predictions, atol=1e-9)
    assert 1 - (features.log_price - predictions).var() / features.log_price.var() > 0.3

    importance = abs(wide).mean().nlargest(15)
    imputed = features.fillna(features.median())
    assert jobs.shapley_importance(spark, sample_market).collect() == [
        (rank, name, close(score), np.sign(imputed[name].cov(wide[name])))
        for rank, (name, score) in enumerate(importance.items(), 1)
    ]


def test_saved_model_scores_all_listings_in_any_snapshot(
    spark, sample_market, odd_market, settings, monkeypatch
):
    scores = to_pandas(jobs.score_listing_prices(spark, sample_market, settings))
    train = scores[scores.in_training]
    assert set(train.id) == set(
        query_duckdb(sample_market, PRICE_FEATURE_MATRIX)["id"].to_pylist()
    )
    assert (scores.price.notna() == scores.in_training).all()
    assert (
        np.log(train.price / train.predicted_price).var()
        < 0.7 * np.log(train.price).var()
    )

    monkeypatch.delattr(prediction, "fit_regressor")
    rescored = to_pandas(jobs.rescore_listing_prices(spark, odd_market, settings))
    rare = query_duckdb(
        odd_market, "FROM listings WHERE room_type IN ('Hotel room', 'Shared room')"
    )
    assert len(rescored) == 360
    assert rescored.predicted_price.between(1, 10_000).all()
    assert set(rescored.id[rescored.low_confidence]) == set(rare["id"].to_pylist())


def test_max_concurrent_fits_decreases_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    sizes = (1024, 4096, 100_000)
    assert [
        prediction.max_concurrent_fits(spark.range(n * cores), 64, 4) for n in sizes
    ] == [8, 2, 1]


def test_explanation_report_matches_stored_contributions(
    spark, sample_market, settings
):
    report = jobs.tree_model_explanation_report(
        spark, sample_market, settings
    ).toPandas()
    stored = (
        Warehouse(spark, settings.output_dir).read(jobs.CONTRIBUTIONS_TABLE).toPandas()
    )
    ranks = report.pivot(index="feature", columns="model", values="position")
    assert set(report.rank_agreement.round(9)) == {ranks.corr().iloc[0, 1].round(9)}
    for model, rows in stored.groupby("model"):
        model_report = report[report.model == model].sort_values("position")
        importance = rows.contribution.abs().groupby(rows.feature).mean()
        assert list(model_report.mean_abs_contribution) == close(
            list(importance.sort_values(ascending=False))
        )
        listings = rows.groupby("id").first()
        shifts = listings.prediction - listings.base_value
        np.testing.assert_allclose(
            rows.groupby("id").contribution.sum(), shifts, atol=1e-9
        )
        residuals = listings.log_price - listings.prediction
        r_squared = 1 - (residuals**2).mean() / listings.log_price.var(ddof=0)
        (summary,) = set(
            zip(model_report.n, model_report.r_squared, model_report.mean_abs_shift)
        )
        assert list(summary) == close([len(listings), r_squared, shifts.abs().mean()])
        assert r_squared > 0.3 and list(model_report.position) == list(range(1, 23))


def test_target_encoding_excludes_held_out_fold_and_own_fold(spark, either_size):
    rows = [
        (1, 0, 100, ["a", "a"]),
        (2, 1, 4, ["a", "b"]),
        (3, 1, 2, ["b"]),
        (4, 2, 9, None),
    ]
    df = create_df(spark, "id int, fold int, y double, words array<string>", rows)
    encoded = target_encode(df, {"level": df.words}, "y", "id", folds=3, prior_rows=1)
    encodings = dict(encoded["id", "level"].collect())
    # Row 1 shares "a" only with row 2. Its eligible training rows have target means
    # 5, 9 and 3, one per held-out fold.
    assert encodings[1] == [(4 - 5) / 2, 0, (4 - 3) / 2]
    assert encodings[3] == [0, 0, 0] and encodings[4] is None


def test_text_and_location_features_help_only_when_predictive(
    spark, tmp_path, settings
):
    rng = np.random.default_rng(0)
    listings = [
        {
            "id": n,
            "bedrooms": 1,
            "bathrooms": 1.0,
            "description": f"{'filler ' * 200} own{n} {['PLAIN', 'Luxury'][n % 2]}",
            "latitude": [47.1, 47.2, None][n % 3],
            "longitude": -31.0,
            "price": str(np.exp(4 + n % 2 + n % 3 / 2 + rng.normal(0, 0.1))),
        }
        for n in range(600)
    ]
    market = write_market(tmp_path / "market", listings=listings)
    study = jobs.text_and_location_price_study(spark, market, settings)
    gains = dict(study["feature_set", "gain_pct"].collect())
    assert gains["base"] == 0 and 30 < gains["text"] < gains["both"]
    stored = Warehouse(spark, settings.output_dir).read(jobs.FEATURE_STUDY_TABLE)
    assert stored.count() == 4 * stored["id", "fold"].distinct().count() == 2400


@pytest.mark.parametrize(
    "job", [jobs.text_and_location_price_study, jobs.tree_model_explanation_report]
)
def test_studies_handle_empty_market(spark, empty_market, job):
    assert all(row.n == 0 for row in job(spark, empty_market).collect())
