"""Clean the label table and join labels to statements and customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.metrics import is_binary
from riskloom.operators.joins import lookup_join_without_shuffle, with_join_hint


def unambiguous_target() -> Column:
    """Aggregate a group to its single distinct binary target, otherwise null. Non-binary targets are ignored."""
    valid_target = F.when(is_binary("target"), F.col("target"))
    return F.when(F.min(valid_target) == F.max(valid_target), F.min(valid_target)).cast(
        "int"
    )


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one ``customer_id, target`` row per customer, excluding customers with conflicting labels."""
    candidates = labels.where(F.col("customer_id").isNotNull() & is_binary("target"))
    return (
        candidates.groupBy("customer_id")
        .agg(unambiguous_target().alias("target"))
        .where("target IS NOT NULL")
    )


def label_statements(statements: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the statements of labelled customers with ``target`` appended. Duplicate labels never fan out rows."""
    return lookup_join_without_shuffle(
        statements, get_valid_labels(labels), ["customer_id"]
    ).select(*statements.columns, "target")


def label_customers(
    customers: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Append ``target`` to a table with one row per customer, which needs no skew handling."""
    return customers.join(with_join_hint(get_valid_labels(labels)), "customer_id", how)


def audit_labels(statements: DataFrame, labels: DataFrame) -> DataFrame:
    """Return row counts and a label status for each customer in either table.

    Aggregating the union of both tables avoids a full outer join and groups null ids into one row.
    """
    combined = statements.selectExpr("customer_id", "false AS is_label").unionByName(
        labels.selectExpr("customer_id", "true AS is_label", "target"),
        allowMissingColumns=True,
    )
    counts = combined.groupBy("customer_id").agg(
        F.count_if(~F.col("is_label")).alias("n_statements"),
        F.count_if("is_label").alias("n_label_rows"),
        F.count_if(is_binary("target")).alias("n_valid"),
        unambiguous_target().alias("target"),
    )
    status = (
        F.when(F.isnull("customer_id"), "no_id")
        .when(F.col("n_label_rows") == 0, "unlabelled")
        .when(F.col("n_valid") == 0, "invalid")
        .when(F.isnull("target"), "conflict")
        .when(F.col("n_statements") == 0, "no_history")
        .otherwise("ok")
    )
    target = F.when(F.isnotnull("customer_id"), F.col("target"))
    return counts.select(
        "customer_id",
        "n_statements",
        "n_label_rows",
        status.alias("status"),
        target.alias("target"),
    )


def monthly_class_balance(statements: DataFrame, labels: DataFrame) -> DataFrame:
    """Count rows and customers per month and class, with a null target for unlabelled history.

    Pre-aggregating by customer and month removes key skew from the join.
    """
    monthly_counts = statements.groupBy(
        "customer_id", F.trunc("s_2", "month").alias("statement_month")
    ).count()
    return (
        monthly_counts.join(get_valid_labels(labels), "customer_id", "left")
        .groupBy("statement_month", "target")
        .agg(
            F.sum("count").alias("n_rows"), F.count("customer_id").alias("n_customers")
        )
        .withColumn(
            "row_share",
            F.col("n_rows")
            / F.sum("n_rows").over(Window.partitionBy("statement_month")),
        )
    )
