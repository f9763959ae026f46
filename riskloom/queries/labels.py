"""Queries that join labels to the statement history and split it for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.draws import assign_fold, assign_sample_split, assign_split
from riskloom.operators.history import pack_feature_columns
from riskloom.operators.labels import (
    audit_labels,
    label_statements,
    monthly_class_balance,
)
from riskloom.operators.layout import repartition_small_scan
from riskloom.operators.splits import split_with_exact_quota
from riskloom.plans.prepare import write_sample, write_split
from riskloom.queries import sql_parts as sql
from riskloom.sources.tables import read_table, write_parquet
from riskloom.sources.workspace import new_folder


def _read_statements_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "statements"), read_table(
        spark, data_dir, "customer_labels"
    )


def _read_labelled_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    statements, labels = _read_statements_and_labels(spark, data_dir)
    return label_statements(repartition_small_scan(statements, "statement_id"), labels)


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label validation status of each customer.

    Returns one row per customer ID in the history or labels, with null IDs grouped together. ``status`` is one of
    ``ok``, ``no_id``, ``unlabelled``, ``invalid``, ``conflict`` or ``no_history``.
    """
    return audit_labels(*_read_statements_and_labels(spark, data_dir))


LABEL_AUDIT_SQL = """
WITH history AS (SELECT customer_id, count(*) AS n FROM statements GROUP BY ALL),
given AS (
    SELECT customer_id, count(*) AS n, list(DISTINCT target) FILTER (target IN (0, 1)) AS targets
    FROM customer_labels GROUP BY ALL
)
SELECT coalesce(history.customer_id, given.customer_id) AS customer_id,
    coalesce(history.n, 0) AS n_statements, coalesce(given.n, 0) AS n_label_rows,
    CASE WHEN coalesce(history.customer_id, given.customer_id) IS NULL THEN 'no_id'
        WHEN given.n IS NULL THEN 'unlabelled' WHEN targets IS NULL THEN 'invalid'
        WHEN len(targets) = 2 THEN 'conflict' WHEN history.n IS NULL THEN 'no_history' ELSE 'ok' END AS status,
    CASE WHEN status IN ('ok', 'no_history') THEN targets[1] END AS target
FROM history FULL JOIN given ON history.customer_id IS NOT DISTINCT FROM given.customer_id
"""


def label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join statements to customer labels and write the result partitioned by ``target``.

    Statement values are unchanged, and duplicate labels do not produce duplicate rows.
    """
    labelled = _read_labelled_statements(spark, data_dir)
    return pack_feature_columns(
        write_parquet(
            labelled, new_folder(spark, "label_join"), partition_by=["target"]
        ),
        after=["target"],
    )


LABEL_JOIN_SQL = f"WITH {sql.LABELS_CTE} SELECT {sql.PACKED_STATEMENT_COLUMNS}, target FROM statements JOIN labels USING (customer_id)"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly class distribution (default vs. non-default) of the statement history.

    Returns one row per month and target. A null target represents statements that have no valid label and would be
    excluded from training.
    """
    return monthly_class_balance(*_read_statements_and_labels(spark, data_dir))


CLASS_BALANCE_SQL = f"""
WITH {sql.LABELS_CTE}, counts AS (
    SELECT date_trunc('month', s_2)::DATE AS statement_month, target,
        count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
    FROM statements LEFT JOIN labels USING (customer_id) GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY statement_month) AS row_share FROM counts
"""


def split_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an 80/20 train/test split that keeps each customer's statements together.

    Writes both splits and returns one row per labelled customer. Assignment depends only on a hash of the customer
    ID, so it is stable as the history grows and can be reproduced outside Spark.
    """
    output_dir = new_folder(spark, "split_by_customer")
    labelled = _read_labelled_statements(spark, data_dir)
    split_statements = write_split(
        labelled,
        assign_split("customer_id"),
        f"{output_dir}/train",
        f"{output_dir}/test",
    )
    counts = split_statements.groupBy("customer_id", "target", "split").agg(
        F.count("*").alias("n_rows")
    )
    return counts.select("customer_id", "target", "n_rows", "split")


SPLIT_BY_CUSTOMER_SQL = f"""
WITH {sql.LABELS_CTE}
SELECT customer_id, target, count(*) AS n_rows, {sql.CUSTOMER_SPLIT_EXPR} AS split
FROM statements JOIN labels USING (customer_id) GROUP BY ALL
"""


def split_exact_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a stratified random split of the labelled statements with exact per-class counts.

    Assigns 80% of each class, rounded down, to train. Assignment is independent of row order and partitioning.
    """
    statements, labels = _read_statements_and_labels(spark, data_dir)
    labelled = label_statements(
        statements.select("statement_id", "customer_id"), labels
    )
    return split_with_exact_quota(labelled.drop("customer_id"), "statement_id")


SPLIT_EXACT_QUOTA_SQL = f"""
WITH {sql.LABELS_CTE}
SELECT statement_id, target, if(
    row_number() OVER (PARTITION BY target ORDER BY md5('quota:2024:' || statement_id)[:8], statement_id)
        <= 4 * count(*) OVER (PARTITION BY target) // 5, 'train', 'test') AS split
FROM statements JOIN labels USING (customer_id)
"""


def sample_customer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample complete customer histories to build a small development dataset.

    Samples about 1% of labelled customers and splits them 80/20. Writes one CSV file per split and returns one row
    per sampled statement.
    """
    output_dir = new_folder(spark, "sample_customer_histories")
    statements, labels = _read_statements_and_labels(spark, data_dir)
    split_expr = assign_sample_split("customer_id")
    # Sample the labels first so that only about 1% of them are joined.
    labelled = label_statements(statements, labels.where(split_expr.isNotNull()))
    sample = write_sample(
        labelled, split_expr, f"{output_dir}/train_small", f"{output_dir}/test_small"
    )
    return sample.select("statement_id", "customer_id", "s_2", "target", "small_split")


SAMPLE_CUSTOMER_HISTORIES_SQL = f"""
WITH {sql.LABELS_CTE}
SELECT statement_id, customer_id, s_2, target, {sql.CUSTOMER_SPLIT_EXPR} || '_small' AS small_split
FROM statements JOIN labels USING (customer_id)
WHERE ('0x' || md5('sample:2024:' || customer_id)[:8])::BIGINT < 0.01 * 4294967296
"""


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to a cross-validation fold for ``k`` = 2 and 3.

    Hyperparameter tuning uses the same folds. They are assigned by customer so that duplicate vectors cannot leak
    between the training and validation sets.
    """
    examples = read_table(spark, data_dir, "train_vectors")
    examples_by_k = examples.select(
        "example_id", F.explode(F.lit([2, 3])).alias("k"), "customer_id", "target"
    )
    return examples_by_k.withColumn("fold", assign_fold("customer_id", F.col("k")))


KFOLD_ASSIGN_SQL = """
SELECT *, (('0x' || md5('fold:2024:' || customer_id)[:8])::BIGINT * k // 4294967296)::INTEGER AS fold
FROM (SELECT example_id, unnest([2, 3]) AS k, customer_id, target FROM train_vectors)
"""
