"""Classification metrics as column expressions. Class 1 (credit default) is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cells of the confusion matrix, as (target, prediction).
_CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

CONFUSION_COLUMNS = tuple(_CONFUSION_CELLS)
METRIC_NAMES = ("accuracy", "precision_0", "recall_0", "weighted_f1")


def is_binary(column: str) -> Column:
    """Check whether a target or prediction is 0 or 1."""
    return F.col(column).isin(0, 1)


def is_number(column: str) -> Column:
    """Check whether a value is neither null nor NaN."""
    return F.col(column).isNotNull() & ~F.isnan(column)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_where(condition: Column, value: Column | int = 1) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def confusion_counts(weight: Column | int = 1) -> list[Column]:
    """Return the aggregate expressions ``tn, fp, fn, tp`` over the ``target`` and ``prediction`` columns."""
    return [
        sum_where(
            F.expr(f"target = {target} AND prediction = {prediction}"), weight
        ).alias(cell)
        for cell, (target, prediction) in _CONFUSION_CELLS.items()
    ]


def classification_metrics() -> dict[str, Column]:
    """Compute accuracy, class 0 precision and recall, and support-weighted F1 from ``tn, fp, fn, tp``."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COLUMNS)
    errors = fp + fn
    total = tn + tp + errors
    f1_0 = safe_divide(2 * tn, 2 * tn + errors)
    f1_1 = safe_divide(2 * tp, 2 * tp + errors)
    return {
        "accuracy": safe_divide(tn + tp, total),
        "precision_0": safe_divide(tn, tn + fn),
        "recall_0": safe_divide(tn, tn + fp),
        "weighted_f1": safe_divide(f1_0 * (tn + fp) + f1_1 * (tp + fn), total),
    }
