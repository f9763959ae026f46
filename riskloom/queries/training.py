"""Queries that fit, tune and inspect classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import classifiers, inspection
from riskloom.models.classifiers import (
    BOOSTED_TREES,
    DECISION_TREE,
    MODEL_FAMILIES,
    LINEAR_SVM,
    LOGISTIC,
    PERCEPTRON,
    RANDOM_FOREST,
    VOTING_FAMILIES,
    Family,
)
from riskloom.models.store import ModelStore
from riskloom.models.training_set import TrainingSet
from riskloom.operators.labels import label_statements
from riskloom.plans import studies
from riskloom.plans.featurize import build_labelled_features
from riskloom.plans.train import fit_and_save, tune_and_save
from riskloom.schema import ColumnRoles
from riskloom.sources.tables import read_table, write_parquet
from riskloom.sources.workspace import new_folder

_SCORED_COLUMNS = ("example_id", "target", "score", "prediction")


def _fit_and_score(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    training_set = TrainingSet.of(read_table(spark, data_dir, "train_vectors"))
    scores = classifiers.score(
        read_table(spark, data_dir, "test_vectors"),
        [classifiers.fit(family, training_set)],
    )
    return scores.withColumn("width", F.lit(training_set.width))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test vectors with 20 gradient-boosted trees of depth 5."""
    return _fit_and_score(spark, data_dir, BOOSTED_TREES).select(*_SCORED_COLUMNS)


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test vectors with the margin of an unregularised linear support vector machine."""
    return _fit_and_score(spark, data_dir, LINEAR_SVM).select(*_SCORED_COLUMNS)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test vectors with an unregularised logistic regression."""
    return _fit_and_score(spark, data_dir, LOGISTIC).select(*_SCORED_COLUMNS)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test vectors with a Gini decision tree of depth 5. The score is the default rate of the row's leaf."""
    return _fit_and_score(spark, data_dir, DECISION_TREE).select(*_SCORED_COLUMNS)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test vectors with a random forest of 20 trees of depth 5."""
    return _fit_and_score(spark, data_dir, RANDOM_FOREST).select(*_SCORED_COLUMNS)


def train_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test vectors with a multilayer perceptron whose layers are sized from the vector ``width``."""
    return _fit_and_score(spark, data_dir, PERCEPTRON).select(
        "example_id", "target", "width", "score", "prediction"
    )


def saved_models_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload all six classifiers, then score the test vectors with the reloaded models.

    Returns one row per model and test row, and also writes the result as Parquet. ``fresh_score`` comes from the
    in-memory model before saving and should equal ``score``.
    """
    output_dir = new_folder(spark, "saved_models_batch_score")
    store = ModelStore(spark, f"{output_dir}/models")
    fitted_models = fit_and_save(
        read_table(spark, data_dir, "train_vectors"), MODEL_FAMILIES, store
    )
    test_df = read_table(spark, data_dir, "test_vectors")
    scores = classifiers.score_with_baselines(
        test_df, store.load_all(MODEL_FAMILIES), fitted_models, "fresh_score"
    )
    columns = "model", "example_id", "target", "fresh_score", "score", "prediction"
    return write_parquet(scores.select(*columns), f"{output_dir}/scores")


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularisation path of the logistic regression over the tuning grid.

    Fits one model to convergence per penalty, and returns its coefficients on the input feature scale along with
    its regularised loss.
    """
    return inspection.penalty_path(
        LOGISTIC, TrainingSet.of(read_table(spark, data_dir, "train_vectors"))
    )


def linear_svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the separating hyperplane of the linear SVM for each penalty in the tuning grid.

    Fits one model to convergence per penalty, and returns its coefficients on the input feature scale along with
    its regularised hinge loss.
    """
    training_set = TrainingSet.of(read_table(spark, data_dir, "train_vectors"))
    return inspection.penalty_path(LINEAR_SVM, training_set).drop("l1_share")


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree with the default parameters and return it as human-readable rules.

    Returns one row per node, with its split condition and training row count per class. The children of node ``i``
    are ``2i`` and ``2i + 1``.
    """
    store = ModelStore(spark, new_folder(spark, "decision_tree_rules"))
    fit_and_save(read_table(spark, data_dir, "train_vectors"), [DECISION_TREE], store)
    return inspection.tree_rules(store)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature importances of a random forest fitted on all labelled customers.

    Returns one row per named feature. Importances are based on impurity decrease and normalised to sum to 1.
    """
    statements = read_table(spark, data_dir, "statements")
    labels = read_table(spark, data_dir, "customer_labels")
    roles = ColumnRoles.of(statements)
    return studies.forest_importances(
        build_labelled_features(statements, labels, roles), roles
    )


def param_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all tuning candidates, checked against the training data's categories without fitting any model."""
    return inspection.grid_table(
        read_table(spark, data_dir, "train_vectors"), MODEL_FAMILIES
    )


def _tune(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[Family],
    n_folds: int,
    *shown: str,
) -> DataFrame:
    """Tune and save each model family, and return the ``shown`` SQL expressions and scores for every candidate."""
    train_df = read_table(spark, data_dir, "train_vectors")
    results = tune_and_save(
        train_df,
        families,
        ModelStore(spark, new_folder(spark, "tuned_models")),
        n_folds,
    )
    candidates = inspection.candidate_table(spark, results)
    return candidates.selectExpr(
        *shown, f"{train_df.count()}L AS n_rows", "fold_f1", "mean_f1", "is_best"
    )


def tune_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2-fold weighted F1 of every logistic regression and linear SVM candidate, and save the best models."""
    select_exprs = "model", "iterations", "reg", "zeroifnull(l1_share) AS l1_share"
    return _tune(spark, data_dir, [LINEAR_SVM, LOGISTIC], 2, *select_exprs)


def tune_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2-fold weighted F1 of every tree, boosting and forest candidate, and save the best models.

    The search fails before any fitting if a candidate has too few bins for a categorical feature.
    """
    trees = f"coalesce(trees, IF(model = '{BOOSTED_TREES.name}', {BOOSTED_TREES.defaults['stages']}, 1)) AS trees"
    return _tune(
        spark,
        data_dir,
        [BOOSTED_TREES, RANDOM_FOREST, DECISION_TREE],
        2,
        "model",
        "depth",
        "bins",
        trees,
    )


def tune_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3-fold weighted F1 of every perceptron candidate, and save the best model."""
    return _tune(spark, data_dir, [PERCEPTRON], 3, "iterations", "block_size")


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save the five ensemble members, and return all parameters of the reloaded models.

    Returns one row per model and MLlib parameter. ``is_tuned`` flags the parameters set by the grid search.
    """
    store = ModelStore(spark, new_folder(spark, "best_params"))
    tune_and_save(
        read_table(spark, data_dir, "train_vectors"), VOTING_FAMILIES, store, n_folds=2
    )
    return inspection.parameter_table(spark, store.load_all(VOTING_FAMILIES))


def ensemble_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold votes on the training rows, to evaluate the ensemble without the test set.

    Customers are split into three folds, and each row is predicted by five models fitted on the other two folds.
    """
    return studies.vote_out_of_fold(
        read_table(spark, data_dir, "train_vectors"), n_folds=3
    ).drop("vote_mean")


def split_unit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data leakage by comparing a random forest's test metrics under row-level and customer-level splits.

    ``n_both`` counts the customers that appear in both the training and test sets.
    """
    statements = read_table(spark, data_dir, "statements")
    labels = read_table(spark, data_dir, "customer_labels")
    return studies.compare_split_units(statements, labels)


def sample_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve to check whether the 1% sample is large enough for development.

    Logistic regression and a random forest are fitted on nested stratified samples of 1%, 10% and 100%, and
    evaluated on the full test set.
    """
    train_df = read_table(spark, data_dir, "train_vectors")
    test_df = read_table(spark, data_dir, "test_vectors")
    return studies.compare_sample_sizes(
        train_df, test_df, [LOGISTIC, RANDOM_FOREST], percents=[1, 10, 100]
    )


def metrics_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five members' test metrics at customer and statement grain, to show how long histories skew them."""
    statements = read_table(spark, data_dir, "statements")
    labels = read_table(spark, data_dir, "customer_labels")
    return studies.compare_grains(label_statements(statements, labels))
