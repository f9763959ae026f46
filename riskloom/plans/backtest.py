"""Monthly backtest on held-out customers, to measure how early a model would have predicted default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED, assign_split
from riskloom.models.classifiers import RANDOM_FOREST, score
from riskloom.models.store import ModelStore
from riskloom.operators.labels import label_customers
from riskloom.operators.layout import repartition_small_scan
from riskloom.operators.rollup import build_cumulative_features
from riskloom.plans.featurize import build_labelled_features
from riskloom.plans.scoring import fit_on_customers
from riskloom.schema import ColumnRoles
from riskloom.sources.tables import read_parquet, read_statements, write_parquet
from riskloom.sources.workspace import materialize


def build_monthly_features(statements: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return customer features as of the end of each ``statement_month`` in which the customer has a statement.

    Statements with a null date are excluded.
    """
    dated_statements = statements.where("s_2 IS NOT NULL").withColumn(
        "statement_month", F.trunc("s_2", "month")
    )
    return build_cumulative_features(dated_statements, roles, "statement_month")


def monthly_backtest(
    spark: SparkSession,
    statements_path: str,
    labels_path: str,
    model_path: str,
    scores_path: str,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a random forest on the training customers, then score each test customer month by month.

    Overwrites and returns a Parquet table with one row per customer and month. ``first_alert`` marks the earliest
    month in which a customer is flagged, and ``vector_sum`` is a checksum of the scored feature vector.
    """
    statements = read_statements(spark, statements_path)
    labels = read_parquet(spark, labels_path)
    roles = ColumnRoles.of(statements)
    split = assign_split("customer_id", seed)
    train_features = materialize(
        build_labelled_features(statements.where(split == "train"), labels, roles)
    )
    transform, model = fit_on_customers(
        train_features, roles, [RANDOM_FOREST], ModelStore(spark, model_path)
    )

    test_statements = repartition_small_scan(statements, "statement_id").where(
        split == "test"
    )
    vectors = transform.apply(build_monthly_features(test_statements, roles))
    vectors = vectors.withColumn(
        "vector_sum", F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x)
    )
    first_alert_month = F.min(F.expr("if(prediction = 1, statement_month, NULL)")).over(
        Window.partitionBy("customer_id")
    )
    scores = label_customers(score(vectors, model), labels).select(
        *(
            "customer_id",
            "statement_month",
            "target",
            "n_rows",
            "vector_sum",
            "score",
            "prediction",
        ),
        first_alert_month.eqNullSafe(F.col("statement_month")).alias("first_alert"),
    )
    return write_parquet(scores, scores_path)
