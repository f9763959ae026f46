"""Train and save classifiers from vector tables, and write a model comparison report."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import PARALLELISM, map_concurrently
from riskloom.functions.metrics import CONFUSION_COLUMNS, METRIC_NAMES
from riskloom.models.classifiers import VOTING_FAMILIES, Classifier, Family, fit, score
from riskloom.models.inspection import GRID_TYPES, chosen_settings
from riskloom.models.store import ModelStore
from riskloom.models.training_set import TrainingSet
from riskloom.models.tuning import SearchResult, tune
from riskloom.operators.evaluation import quality, compute_metrics_with_auc
from riskloom.operators.profiles import VectorShape
from riskloom.sources import reports
from riskloom.sources.tables import read_examples
from riskloom.sources.workspace import materialize

_log = logging.getLogger(__name__)


def fit_and_save(
    examples: DataFrame,
    families: Sequence[Family],
    store: ModelStore,
    *,
    widen_bins: bool = False,
    shape: VectorShape | None = None,
) -> list[Classifier]:
    """Fit the model families concurrently with default hyperparameters, saving each as soon as it is fitted."""
    training_set = TrainingSet.of(examples, shape)

    def train_family(family: Family) -> Classifier:
        classifier = fit(family, training_set, widen_bins=widen_bins)
        store.save(classifier)
        return classifier

    return map_concurrently(store.spark, train_family, families)


def tune_and_save(
    examples: DataFrame,
    families: Sequence[Family],
    store: ModelStore,
    n_folds: int,
    parallelism: int = PARALLELISM,
    *,
    skip_narrow: bool = False,
) -> list[SearchResult]:
    """Grid search the model families concurrently, saving each best model as soon as it is refitted."""
    training_set = TrainingSet.of(examples)
    return tune(
        training_set,
        families,
        n_folds,
        skip_narrow=skip_narrow,
        on_winner=store.save,
        parallelism=parallelism,
    )


def load_or_train(
    examples: DataFrame,
    families: Sequence[Family],
    store: ModelStore,
    n_folds: int | None = None,
    parallelism: int = PARALLELISM,
    *,
    skip_narrow: bool = False,
) -> dict[Classifier, str]:
    """Load the fully saved models and train the rest, tuning them if ``n_folds`` is given.

    Returns a mapping from each family's classifier to the action taken, ``loaded`` or ``trained``. If every model
    is already saved, the examples are not read.
    """
    missing = [family for family in families if not store.has(family)]
    actions = dict.fromkeys(
        store.load_all([family for family in families if family not in missing]),
        "loaded",
    )
    if missing and n_folds:
        results = tune_and_save(
            examples, missing, store, n_folds, parallelism, skip_narrow=skip_narrow
        )
        actions |= {result.winner: "trained" for result in results}
    elif missing:
        actions |= dict.fromkeys(fit_and_save(examples, missing, store), "trained")
    for classifier, action in actions.items():
        _log.info("%s %s", action, classifier.name)
    return actions


def evaluate_and_report(
    test_df: DataFrame,
    classifiers: Sequence[Classifier],
    report_path: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Score the test examples with all models in one pass, write the report, and return one row per model."""
    metrics = compute_metrics_with_auc(
        score(test_df.select("features", "target"), classifiers), ["model"]
    )
    results = materialize(
        chosen_settings(test_df.sparkSession, classifiers).join(
            metrics, "model", "left"
        )
    )
    results = results.fillna(0, [*CONFUSION_COLUMNS, *METRIC_NAMES])
    paragraph = reports.model_paragraph(results.columns, F.col("parameters"))
    reports.write_report(results, paragraph, report_path, overwrite=overwrite)
    return results.selectExpr(
        "model",
        *GRID_TYPES,
        "tn + fp + fn + tp AS n_test",
        "tp + fn AS n_positive",
        *CONFUSION_COLUMNS,
        *METRIC_NAMES,
        "auc",
    )


def train_evaluate(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    report_path: str,
    model_path: str,
    *,
    n_folds: int = 2,
    parallelism: int = PARALLELISM,
    overwrite_report: bool = False,
    skip_narrow: bool = False,
    families: Sequence[Family] = VOTING_FAMILIES,
) -> DataFrame:
    """Tune, save and evaluate five classifiers on train and test vector tables, and write a comparison report.

    Saved models are reused, so an interrupted run resumes where it stopped and a rerun does no fitting.
    Tree candidates with fewer bins than a feature has categories raise an error, unless ``skip_narrow`` is set to
    skip them. Returns each model's best hyperparameters and its test metrics.
    """
    if not overwrite_report:
        reports.refuse_existing(spark, report_path)
    train_df = read_examples(spark, train_path)
    test_df = read_examples(spark, test_path)
    store = ModelStore(spark, model_path)
    classifiers = load_or_train(
        train_df, families, store, n_folds, parallelism, skip_narrow=skip_narrow
    )
    return evaluate_and_report(
        test_df, list(classifiers), report_path, overwrite=overwrite_report
    )


def train_missing(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_path: str,
    *,
    families: Sequence[Family] = VOTING_FAMILIES,
) -> DataFrame:
    """Fit the models that are missing or partially written in ``model_path``, using default hyperparameters.

    Returns each model's ``action`` and, as a sanity check, its positive and correct prediction counts on the test set.
    """
    actions = load_or_train(
        read_examples(spark, train_path), families, ModelStore(spark, model_path)
    )
    test_df = read_examples(spark, test_path).select("features", "target")
    trained_names = [
        classifier.name for classifier, action in actions.items() if action == "trained"
    ]
    return (
        quality(score(test_df, list(actions)), ["model"])
        .withColumn(
            "action",
            F.when(F.col("model").isin(trained_names), "trained").otherwise("loaded"),
        )
        .selectExpr(
            "model",
            "action",
            "tn + fp + fn + tp AS n_test",
            "tp + fp AS n_flagged",
            "tn + tp AS n_correct",
        )
    )
