"""Queries that evaluate models from a prediction log. Duplicate log entries are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.metrics import METRIC_NAMES
from riskloom.operators import roc
from riskloom.operators.evaluation import (
    compute_calibration,
    get_logged_outcomes,
    get_logged_predictions,
    get_paired_scores,
    quality,
    compute_metrics_by_class,
    compute_metrics_with_auc,
)
from riskloom.queries import sql_parts as sql
from riskloom.sources import reports
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize, new_folder

_THRESHOLDS_CTE = """cut_offs AS (
    SELECT DISTINCT model, raw_score AS threshold,
        count(*) FILTER (target = 1) OVER at_or_above AS tp, count(*) FILTER (target = 0) OVER at_or_above AS fp,
        count(*) FILTER (target = 1) OVER (PARTITION BY model) - tp AS fn,
        count(*) FILTER (target = 0) OVER (PARTITION BY model) - fp AS tn
    FROM (SELECT DISTINCT * FROM model_scores WHERE target IN (0, 1) AND NOT isnan(raw_score))
    WINDOW at_or_above AS (PARTITION BY model ORDER BY raw_score DESC)
)"""


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _read_raw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_logged_outcomes(
        _read_score_log(spark, data_dir), "raw_score"
    ).withColumnRenamed("raw_score", "score")


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for the logged models.

    Returns one row per model, with its confusion matrix counts, accuracy, precision and recall of class 0, and F1
    weighted by class size.
    """
    return quality(get_logged_predictions(_read_score_log(spark, data_dir)), ["model"])


MODEL_METRICS_SQL = f"WITH {sql.PREDICTIONS_CTE} SELECT model, {sql.CLASSIFICATION_METRICS} FROM predictions GROUP BY model"


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class. Overall metrics hide minority class performance."""
    return compute_metrics_by_class(
        get_logged_predictions(_read_score_log(spark, data_dir)), ["model"]
    )


CLASS_METRICS_SQL = f"""
WITH {sql.PREDICTIONS_CTE}
SELECT model, class_label,
    count(*) FILTER (target = class_label) AS n_actual, count(*) FILTER (prediction = class_label) AS n_predicted,
    count(*) FILTER (target = class_label AND prediction = class_label) AS n_correct,
    coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
    coalesce(n_correct / nullif(n_actual, 0), 0) AS class_recall,
    coalesce(2 * n_correct / nullif(n_actual + n_predicted, 0), 0) AS class_f1
FROM (SELECT *, unnest([0, 1]) AS class_label FROM predictions) GROUP BY model, class_label
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC.

    AUC is reported for both the raw score and the probability. A tree's raw score is a leaf's row count, which ranks
    differently and usually worse.
    """
    score_cols = ["raw_score", "probability"]
    scores = get_logged_outcomes(_read_score_log(spark, data_dir), *score_cols).unpivot(
        ["model", "target"], score_cols, "score_kind", "score"
    )
    return roc.roc_area(scores, ["model", "score_kind"])


ROC_AUC_SQL = f"""
WITH scores AS (
    UNPIVOT (SELECT DISTINCT * FROM model_scores WHERE target IN (0, 1))
    ON raw_score, probability INTO NAME score_kind VALUE score
), {sql.build_auc_cte("scores", "model, score_kind")}
SELECT * FROM areas
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve: the true and false positive rates at every threshold.

    Returns one row per model and distinct raw score, counting the rows at or above that score as predicted positive.
    """
    return roc.roc_points(_read_raw_scores(spark, data_dir), ["model"])


ROC_CURVE_SQL = f"""
WITH {_THRESHOLDS_CTE}
SELECT model, threshold, tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr FROM cut_offs
"""


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute downsampled ROC curves that are small enough to plot, regardless of the log size.

    Returns one row per model that has both classes, with at most 1,000 points of the exact curve and their AUC,
    which is within 0.002 of the exact value.
    """
    return roc.binned_roc(_read_raw_scores(spark, data_dir), ["model"])


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw score threshold that maximizes each model's weighted F1, with its confusion matrix counts.

    Ties are broken by the highest threshold, which flags the fewest customers.
    """
    return roc.best_cut_off(_read_raw_scores(spark, data_dir), ["model"])


BEST_THRESHOLD_SQL = f"""
WITH {_THRESHOLDS_CTE}, rated AS (SELECT model, threshold, tn, fp, fn, tp, {sql.WEIGHTED_F1} FROM cut_offs)
SELECT * FROM (FROM rated QUALIFY weighted_f1 >= max(weighted_f1) OVER (PARTITION BY model) - 1e-12)
QUALIFY threshold = max(threshold) OVER (PARTITION BY model)
"""


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report comparing the logged models.

    Writes one line per model to a new report directory, and returns each line with its metrics.
    """
    scores = get_logged_predictions(
        _read_score_log(spark, data_dir), "raw_score"
    ).withColumnRenamed("raw_score", "score")
    results = compute_metrics_with_auc(scores, ["model"]).select(
        "model", *METRIC_NAMES, "auc"
    )
    results = materialize(
        results.withColumn("line", reports.metrics_line(results.columns))
    )
    reports.write_report(results, F.col("line"), new_folder(spark, "model_report"))
    return results


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether pairwise differences in ROC AUC are statistically significant (DeLong's test).

    Each pair of models is compared on the customers that both scored. A difference is significant if its 95%
    confidence interval excludes 0.
    """
    return roc.area_differences(
        materialize(get_paired_scores(_read_score_log(spark, data_dir))),
        ["model_a", "model_b"],
    )


AUC_DIFFERENCE_TEST_SQL = """
WITH outcomes AS (
    SELECT customer_id, min(target) AS target FROM model_scores WHERE target IN (0, 1)
    GROUP BY customer_id HAVING count(DISTINCT target) = 1
), latest AS (
    SELECT customer_id, model, raw_score FROM model_scores WHERE NOT isnan(raw_score)
    QUALIFY row_number() OVER (PARTITION BY customer_id, model ORDER BY scored_at DESC, score_id DESC) = 1
), shared AS (
    SELECT a.model AS model_a, b.model AS model_b, customer_id, target, a.raw_score AS a, b.raw_score AS b
    FROM latest a JOIN latest b USING (customer_id) JOIN outcomes USING (customer_id) WHERE a.model < b.model
), placements AS (
    SELECT model_a, model_b, own.customer_id, own.target,
        avg(sign(own.a - other.a) * (own.target - other.target) + 1) / 2 AS a,
        avg(sign(own.b - other.b) * (own.target - other.target) + 1) / 2 AS b
    FROM shared own JOIN shared other USING (model_a, model_b) WHERE own.target <> other.target GROUP BY ALL
)
SELECT model_a, model_b, count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
    avg(a) FILTER (target = 1) AS auc_a, avg(b) FILTER (target = 1) AS auc_b, auc_a - auc_b AS difference,
    sqrt(
        var_samp(a - b) FILTER (target = 1) / n_positive + var_samp(a - b) FILTER (target = 0) / n_negative
    ) AS std_error,
    difference - 1.96 * std_error AS ci_low, difference + 1.96 * std_error AS ci_high
FROM placements GROUP BY model_a, model_b HAVING least(n_positive, n_negative) >= 2
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's calibration by comparing predicted and observed default rates in ten probability bins."""
    return compute_calibration(
        get_logged_outcomes(_read_score_log(spark, data_dir), "probability"), ["model"]
    )


SCORE_CALIBRATION_SQL = """
WITH used AS (
    SELECT DISTINCT * FROM model_scores WHERE target IN (0, 1) AND probability BETWEEN 0 AND 1
), bands AS (
    SELECT model, least(floor(10 * probability), 9)::INTEGER AS band, count(*) AS n_rows,
        count(*) FILTER (target = 1) AS n_positive, avg(probability) AS mean_probability, avg(target) AS default_rate
    FROM used GROUP BY ALL
)
FROM bands
JOIN (SELECT model, avg((probability - target) ** 2) AS brier FROM used GROUP BY model) USING (model)
JOIN (
    SELECT model, sum(abs(mean_probability - default_rate) * n_rows) / sum(n_rows) AS calibration_error
    FROM bands GROUP BY model
) USING (model)
"""
