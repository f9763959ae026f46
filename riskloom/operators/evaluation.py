"""Confusion counts and derived metrics, computed for any number of models in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.metrics import (
    CONFUSION_COLUMNS,
    METRIC_NAMES,
    confusion_counts,
    is_binary,
    is_number,
    classification_metrics,
    safe_divide,
)
from riskloom.operators.roc import roc_area
from riskloom.sources.workspace import materialize


def get_logged_outcomes(score_log: DataFrame, *columns: str) -> DataFrame:
    """Return ``model``, ``target`` and the given columns for deduplicated log records with a known outcome."""
    return (
        score_log.where(is_binary("target"))
        .select("score_id", "model", "target", *columns)
        .distinct()
        .drop("score_id")
    )


def get_logged_predictions(score_log: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`get_logged_outcomes`, restricted to records with a binary ``prediction``."""
    return get_logged_outcomes(
        score_log.where(is_binary("prediction")), "prediction", *columns
    )


def quality(
    predictions: DataFrame,
    group_columns: Sequence[str],
    weight: Column | int = 1,
    **aggregates: Column,
) -> DataFrame:
    """Compute ``tn, fp, fn, tp, accuracy, precision_0, recall_0, weighted_f1`` and any extra aggregates per group."""
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    counts = predictions.groupBy(*group_columns).agg(
        *confusion_counts(weight), *extra_aggs
    )
    return counts.withColumns(classification_metrics()).select(
        *group_columns, *CONFUSION_COLUMNS, *METRIC_NAMES, *aggregates
    )


def compute_metrics_with_auc(
    scores: DataFrame, group_columns: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Compute the :func:`quality` metrics and the exact ROC ``auc`` of ``score``, evaluating the input only once."""
    scores = materialize(
        scores.select(
            *group_columns,
            "target",
            "prediction",
            "score",
            F.lit(weight).alias("weight"),
        )
    )
    auc_df = roc_area(scores, group_columns, F.col("weight")).select(
        *group_columns, "auc"
    )
    return quality(scores, group_columns, F.col("weight")).join(
        auc_df, list(group_columns), "left"
    )


def compute_metrics_by_class(
    predictions: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute counts, precision, recall and F1, with one row per group and class."""
    stack_expr = "stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp)"
    return (
        predictions.groupBy(*group_columns)
        .agg(*confusion_counts())
        .selectExpr(
            *group_columns,
            f"{stack_expr} AS (class_label, n_actual, n_predicted, n_correct)",
        )
        .withColumns(
            {
                "class_precision": safe_divide("n_correct", "n_predicted"),
                "class_recall": safe_divide("n_correct", "n_actual"),
                "class_f1": safe_divide(
                    F.expr("2 * n_correct"), F.expr("n_actual + n_predicted")
                ),
            }
        )
    )


def compute_calibration(
    outcomes: DataFrame, group_columns: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """Compare the mean probability with the observed default rate per group and ``probability`` band.

    ``brier`` and ``calibration_error`` (the row-weighted mean absolute error) are per group and repeat in each band.
    """
    probability = F.col("probability")
    target = F.col("target")
    band = (
        F.least(F.floor(n_bands * probability), F.lit(n_bands - 1))
        .cast("int")
        .alias("band")
    )
    bands = outcomes.where(probability.between(0, 1)).groupBy(*group_columns, band)
    bands = bands.agg(
        F.count("*").alias("n_rows"),
        F.sum(target).alias("n_positive"),
        F.avg(probability).alias("mean_probability"),
        F.avg(target).alias("default_rate"),
        F.avg((probability - target) ** 2).alias("brier"),
    )

    def weighted_mean(value: Column) -> Column:
        window = Window.partitionBy(*group_columns)
        return F.sum(value * F.col("n_rows")).over(window) / F.sum("n_rows").over(
            window
        )

    abs_error = F.abs(F.col("mean_probability") - F.col("default_rate"))
    return bands.withColumns(
        {
            "brier": weighted_mean(F.col("brier")),
            "calibration_error": weighted_mean(abs_error),
        }
    )


def get_paired_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest raw scores per customer and model pair as ``model_a, model_b, target, score_a, score_b``.

    Only customers with exactly one distinct outcome are included. The collected list holds one score per model,
    regardless of how often the customer was scored.
    """
    outcome = F.when(is_binary("target"), F.col("target"))
    latest_score = F.max(
        F.when(is_number("raw_score"), F.struct("scored_at", "score_id", "raw_score"))
    )["raw_score"]
    model_score = F.when(F.isnotnull("score"), F.struct("model", "score"))
    return (
        score_log.where("customer_id IS NOT NULL")
        .groupBy("customer_id", "model")
        .agg(
            latest_score.alias("score"),
            F.min(outcome).alias("lowest"),
            F.max(outcome).alias("highest"),
        )
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(model_score)).alias("scores"),
            F.when(F.min("lowest") == F.max("highest"), F.min("lowest")).alias(
                "target"
            ),
        )
        .where("target IS NOT NULL")
        .select("*", F.posexplode("scores").alias("position", "a"))
        .withColumn("b", F.explode(F.expr("slice(scores, position + 2, size(scores))")))
        .selectExpr(
            "a.model AS model_a",
            "b.model AS model_b",
            "target",
            "a.score AS score_a",
            "b.score AS score_b",
        )
    )
