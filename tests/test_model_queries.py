"""Tests for the training queries at their default hyperparameters, validated on held-out data or by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskloom.concurrency import map_concurrently
from riskloom.models import classifiers
from riskloom.queries import refresh
from riskloom.queries import training as queries
from riskloom.queries.features import ENTITY_FEATURES_SQL
from riskloom.queries.labels import SPLIT_BY_CUSTOMER_SQL
from riskloom.schema import CATEGORICAL, CONTINUOUS, ColumnRoles
from tests.compare import brute_force_auc, run_sql

TREE_PARAMS = {"maxDepth": 5, "maxBins": 32, "minInstancesPerNode": 1, "seed": 2024}
LINEAR_PARAMS = {"regParam": 0.0, "maxIter": 100, "tol": 1e-6, "fitIntercept": True}
DEFAULT_MODEL_PARAMS = {
    "boosted_trees": TREE_PARAMS
    | {"maxIter": 20, "stepSize": 0.1, "lossType": "logistic", "subsamplingRate": 1.0},
    "linear_svm": LINEAR_PARAMS,
    "logistic": LINEAR_PARAMS,
    "decision_tree": TREE_PARAMS | {"impurity": "gini"},
    "random_forest": TREE_PARAMS
    | {
        "numTrees": 20,
        "bootstrap": True,
        "impurity": "gini",
        "featureSubsetStrategy": "auto",
    },
    "perceptron": {
        "maxIter": 100,
        "blockSize": 128,
        "seed": 2024,
        "layers": [73, 37, 19, 2],
    },
}


@pytest.fixture(scope="module")
def standard_fits(spark, medium_dir):
    """Map each family name to the model fitted by its ``train_`` query and the query result sorted by example ID."""
    models, original_fit = {}, classifiers.fit

    def run_train_query(name):
        result_pdf = (
            getattr(queries, f"train_{name}")(spark, medium_dir)
            .toArrow()
            .sort_by("example_id")
            .to_pandas()
        )
        return models[name].model, result_pdf

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            classifiers,
            "fit",
            lambda family, training_set: models.setdefault(
                family.name, original_fit(family, training_set)
            ),
        )
        return dict(
            zip(
                DEFAULT_MODEL_PARAMS,
                map_concurrently(spark, run_train_query, DEFAULT_MODEL_PARAMS),
                strict=True,
            )
        )


@pytest.fixture
def quick_grids(monkeypatch, quick_families):
    """Limit the grid search queries to a few candidates instead of dozens."""
    for family in quick_families:
        monkeypatch.setattr(queries, family.name.upper(), family)
    monkeypatch.setattr(queries, "VOTING_FAMILIES", quick_families[:5])


@pytest.fixture(scope="module")
def train(medium_dir):
    """Return the training feature matrix and its targets."""
    train_pdf = run_sql("FROM train_vectors", medium_dir).to_pandas()
    return np.stack(train_pdf.features), train_pdf.target.to_numpy()


def standardise(x):
    non_constant = x.min(axis=0) < x.max(axis=0)
    return (x[:, non_constant] - x[:, non_constant].mean(axis=0)) / x[
        :, non_constant
    ].std(axis=0, ddof=1), non_constant


@pytest.mark.parametrize("name", DEFAULT_MODEL_PARAMS)
def test_each_family_uses_default_params_and_meets_auc_threshold(standard_fits, name):
    model, result_pdf = standard_fits[name]
    assert {
        param: model.getOrDefault(param) for param in DEFAULT_MODEL_PARAMS[name]
    } == DEFAULT_MODEL_PARAMS[name]
    assert list(result_pdf) == [
        "example_id",
        "target",
        *["width"] * (name == "perceptron"),
        "score",
        "prediction",
    ]
    assert brute_force_auc(result_pdf.target, result_pdf.score) > 0.8


def test_param_grids_have_expected_values():
    tree_grid = {"depth": (2, 5, 10), "bins": (10, 20, 40)}
    linear_grid = {"iterations": (10, 100, 1000), "reg": (0.1, 0.01)}
    assert {family.name: family.grid for family in classifiers.MODEL_FAMILIES} == {
        "boosted_trees": tree_grid,
        "linear_svm": linear_grid,
        "logistic": linear_grid | {"l1_share": (0, 0.5, 1)},
        "decision_tree": tree_grid,
        "random_forest": tree_grid | {"trees": (10, 50, 100)},
        "perceptron": {"iterations": (100, 200, 300), "block_size": (128, 256)},
    }


@pytest.mark.usefixtures("quick_grids")
@pytest.mark.parametrize(
    ("query", "settings", "n_candidates", "n_folds", "floor"),
    [
        (
            queries.tune_linear_models,
            ["model", "iterations", "reg", "l1_share"],
            4,
            2,
            0.78,
        ),
        (queries.tune_tree_models, ["model", "depth", "bins", "trees"], 8, 2, 0.78),
        (queries.tune_perceptron, ["iterations", "block_size"], 2, 3, 0.74),
    ],
)
def test_grid_search_returns_all_candidates_and_flags_best(
    spark, medium_dir, train, query, settings, n_candidates, n_folds, floor
):
    result_pdf = query(spark, medium_dir).toArrow().to_pandas()
    assert list(result_pdf) == [*settings, "n_rows", "fold_f1", "mean_f1", "is_best"]
    assert np.stack(result_pdf.fold_f1).shape == (n_candidates, n_folds) and set(
        result_pdf.n_rows
    ) == {len(train[1])}
    assert list(result_pdf.mean_f1) == pytest.approx(
        np.stack(result_pdf.fold_f1).mean(axis=1)
    )
    assert result_pdf.mean_f1.max() >= floor
    for _, model_pdf in result_pdf.groupby(
        "model" if "model" in result_pdf else "n_rows"
    ):
        assert list(model_pdf.mean_f1[model_pdf.is_best]) == [model_pdf.mean_f1.max()]


def test_refreshed_scores_meet_auc_threshold_on_labelled_customers(spark, medium_dir):
    scores_pdf = refresh.scores_refresh(spark, medium_dir).toArrow().to_pandas()
    assert list(scores_pdf) == [
        "customer_id",
        "n_rows",
        "refreshed",
        "old_score",
        "score",
    ]
    assert (scores_pdf.refreshed | (scores_pdf.score == scores_pdf.old_score)).all()
    labelled_pdf = scores_pdf.merge(
        run_sql(SPLIT_BY_CUSTOMER_SQL, medium_dir).to_pandas(), on="customer_id"
    )
    assert brute_force_auc(labelled_pdf.target, labelled_pdf.score) >= 0.85


def test_all_models_beat_baseline_and_score_identically_after_saving(
    spark, medium_dir, standard_fits
):
    scores_pdf = (
        queries.saved_models_batch_score(spark, medium_dir).toArrow().to_pandas()
    )
    assert scores_pdf.model.nunique() == 6
    assert (scores_pdf.score == scores_pdf.fresh_score).all()
    for name, model_pdf in scores_pdf.groupby("model"):
        assert model_pdf.example_id.is_unique and len(model_pdf) == len(
            run_sql("FROM test_vectors", medium_dir)
        )
        assert (
            model_pdf.prediction
            == (model_pdf.score > (0 if name == "linear_svm" else 0.5))
        ).all()
        assert brute_force_auc(model_pdf.target, model_pdf.score) > 0.8
        assert (
            model_pdf.prediction == model_pdf.target
        ).mean() > 1 - model_pdf.target.mean()
        assert list(model_pdf.sort_values("example_id").prediction) == list(
            standard_fits[name][1].prediction
        )


def test_logistic_weights_satisfy_optimality_conditions(spark, medium_dir, train):
    x, target = train
    z, non_constant = standardise(x)
    rows = queries.logistic_penalty_path(spark, medium_dir).collect()
    assert len({(row.reg, row.l1_share) for row in rows}) == 6
    for row in rows:
        weights = np.array(row.weights)
        w_scaled = (weights * x.std(axis=0, ddof=1))[non_constant]
        margin = row.intercept + x @ weights
        l1 = row.reg * row.l1_share
        l2 = row.reg * (1 - row.l1_share)
        loss = np.logaddexp(0, -(2 * target - 1) * margin).mean()
        assert row.objective == pytest.approx(
            loss + l1 * np.abs(w_scaled).sum() + l2 / 2 * w_scaled @ w_scaled
        )
        assert not weights[~non_constant].any()

        gradient = z.T @ (1 / (1 + np.exp(-margin)) - target) / len(x) + l2 * w_scaled
        violation = np.where(
            w_scaled == 0,
            np.maximum(np.abs(gradient) - l1, 0),
            np.abs(gradient + l1 * np.sign(w_scaled)),
        )
        assert violation.max() < 1e-3


def svm_lower_bound(z, y, reg):
    """Return a dual lower bound on the SVM objective, computed by SMO with maximal violating pair selection."""
    alpha = np.zeros(len(y))
    max_alpha = 1 / (reg * len(y))
    w = np.zeros(z.shape[1])
    for _ in range(20_000):
        residual = y - z @ w
        max_increase = np.where(y > 0, max_alpha - alpha, alpha)
        max_decrease = np.where(y > 0, alpha, max_alpha - alpha)
        i = np.where(max_increase > 1e-12, residual, -np.inf).argmax()
        j = np.where(max_decrease > 1e-12, residual, np.inf).argmin()
        direction = z[i] - z[j]
        step = max(
            0,
            min(
                (residual[i] - residual[j]) / max(direction @ direction, 1e-12),
                max_increase[i],
                max_decrease[j],
            ),
        )
        alpha[i] += y[i] * step
        alpha[j] -= y[j] * step
        w += step * direction
    return reg * (alpha.sum() - w @ w / 2)


def test_svm_objective_is_within_one_percent_of_dual_bound(spark, medium_dir, train):
    x, y = train[0], 2 * train[1] - 1
    rows = queries.linear_svm_weights(spark, medium_dir).collect()
    assert sorted(row.reg for row in rows) == [0.01, 0.1]
    for row in rows:
        w_scaled = row.weights * x.std(axis=0, ddof=1)
        loss = np.maximum(0, 1 - y * (row.intercept + x @ row.weights)).mean()
        assert row.objective == pytest.approx(loss + row.reg / 2 * w_scaled @ w_scaled)
        assert (
            1 <= row.objective / svm_lower_bound(standardise(x)[0], y, row.reg) < 1.01
        )


def test_tree_rules_reproduce_node_class_counts(spark, medium_dir, train):
    x, target = train
    nodes = sorted(queries.decision_tree_rules(spark, medium_dir).collect())
    node_masks = {1: np.ones(len(x), bool)}
    n_correct = 0
    for node in nodes:
        mask = node_masks.pop(node.node_id)
        assert [node.n_class_0, node.n_class_1] == list(
            np.bincount(target[mask], minlength=2)
        )
        if node.slot is None:
            n_correct += (target[mask] == node.prediction).sum()
            continue
        values = x[:, node.slot]
        left_mask = (
            np.isin(values, node.left_codes)
            if node.slot < 11
            else values <= node.threshold
        )
        node_masks |= {
            2 * node.node_id: mask & left_mask,
            2 * node.node_id + 1: mask & ~left_mask,
        }
    assert not node_masks
    assert n_correct > 0.83 * len(x)


def test_forest_importances_favour_predictive_features(spark, medium_dir):
    importances = dict(
        queries.forest_feature_importance(spark, medium_dir)
        .select("feature", "importance")
        .collect()
    )
    customers_pdf = run_sql(ENTITY_FEATURES_SQL, medium_dir).to_pandas()
    roles = ColumnRoles(CONTINUOUS, CATEGORICAL)
    top_feature_values = np.stack(customers_pdf.stats)[
        :, roles.stat_names.index(max(importances, key=importances.get))
    ]
    assert importances.keys() == set(roles.slot_names)
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["r_28_mean"] == importances["r_28_std"] == 0
    assert abs(brute_force_auc(customers_pdf.target, top_feature_values) - 0.5) > 0.2


def test_only_row_level_split_leaks_customers_between_train_and_test(spark, medium_dir):
    by_customer, by_row = sorted(
        queries.split_unit_comparison(spark, medium_dir).collect()
    )
    splits = run_sql(SPLIT_BY_CUSTOMER_SQL, medium_dir)["split"].to_pylist()
    assert by_customer[1:4] == (splits.count("train"), splits.count("test"), 0)
    assert by_row.n_both == by_row.n_train + by_row.n_test - len(splits) > 0
    assert min(by_row.auc, by_customer.auc) > 0.75


def test_samples_have_expected_sizes_and_full_data_beats_smallest_sample(
    spark, medium_dir, train
):
    results = {
        (row.model, row.percent): row
        for row in queries.sample_size_comparison(spark, medium_dir).collect()
    }
    assert len(results) == 6
    for (model, percent), row in results.items():
        assert row.n_train == sum(
            math.ceil(class_size * percent / 100)
            for class_size in np.bincount(train[1])
        )
        assert results[model, 100].auc > max(0.8, results[model, 1].auc)
