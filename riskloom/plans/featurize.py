"""Feature pipelines that convert labelled statements into vector tables for the classifiers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.functions.draws import SEED, assign_split
from riskloom.models.training_set import TrainingSet
from riskloom.operators.encoding import FeatureTransform
from riskloom.operators.joins import with_join_hint
from riskloom.operators.labels import get_valid_labels
from riskloom.operators.layout import (
    get_max_cells_per_task,
    get_shuffle_partitions,
    num_tasks_for_training,
)
from riskloom.operators.profiles import VectorShape
from riskloom.operators.rollup import build_customer_features
from riskloom.plans.prepare import write_split
from riskloom.schema import (
    METADATA_COLUMN_ROLES,
    CATEGORICAL,
    EXAMPLE_TYPES,
    HISTORY_ORDER,
    ColumnRoles,
    quoted,
)
from riskloom.sources.tables import (
    read_parquet,
    read_statements,
    union_with_source,
    ensure_statement_ids,
    write_parquet,
)
from riskloom.sources.workspace import materialize

# Chunks are hash-partitioned, so having many per task balances the load.
_CHUNKS_PER_TASK = 16


def build_labelled_features(
    statements: DataFrame, labels: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Return features and ``target`` per labelled customer. Joining labels after aggregation avoids key skew."""
    return build_customer_features(
        statements, roles, attach=get_valid_labels(labels)
    ).where("target IS NOT NULL")


def _build_labelled_features_bounded(
    statements: DataFrame, labels: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Like :func:`build_labelled_features`, but with partitions small enough to sort in memory.

    Counts the statements to size the partitions, so use it only on a history that is cheap to count.
    """
    spark = statements.sparkSession
    num_tasks = math.ceil(
        statements.count() * len(roles.columns) / get_max_cells_per_task(spark)
    )
    if num_tasks <= get_shuffle_partitions(spark):
        return build_labelled_features(statements, labels, roles)

    def repartition(df: DataFrame) -> DataFrame:
        return df.repartition(num_tasks, "customer_id")

    # Co-partition the labels; otherwise the join would revert the history to the session's shuffle partition count.
    features = build_customer_features(
        statements,
        roles,
        attach=repartition(get_valid_labels(labels)),
        shuffle=repartition,
    )
    return features.where("target IS NOT NULL")


def build_customer_examples(vectors: DataFrame) -> DataFrame:
    """Convert labelled customer vectors to the vector table schema."""
    return vectors.withColumn("example_id", F.xxhash64("customer_id")).select(
        *EXAMPLE_TYPES
    )


def build_statement_examples(
    statements: DataFrame, vectors: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Build a vector table with one row per statement, holding its target and its customer's vector.

    ``vectors`` is one split from :func:`vectorize_splits`. Statements are counted rather than joined, and vectors
    are only replicated after the last shuffle. Only the vectors of customers with many statements are shuffled:
    their copies are distributed in chunks, so that all tasks write about the same number of rows.
    """
    n_rows = vectors.agg(F.sum("n_rows")).first()[0] or 0
    num_tasks = num_tasks_for_training(
        vectors.sparkSession, n_rows, len(roles.slot_names)
    )
    chunk_size = max(1, n_rows // (num_tasks * _CHUNKS_PER_TASK))
    chunks = _build_example_chunks(statements, vectors, chunk_size)
    is_large = F.col("n_rows") > chunk_size
    return _explode_example_chunks(
        chunks.where(~is_large).union(
            chunks.where(is_large).repartition(num_tasks, "customer_id", "first_copy")
        )
    )


def build_statement_training_set(
    statements: DataFrame, vectors: DataFrame, roles: ColumnRoles
) -> TrainingSet:
    """Build a training set with the same rows as :func:`build_statement_examples`.

    If the rows exceed one task's capacity, only the chunks are shuffled and materialized. They are exploded lazily
    during fitting, so the model still sees every row.
    """
    spark = vectors.sparkSession
    n_rows = vectors.agg(F.sum("n_rows")).first()[0] or 0
    n_features = len(roles.slot_names)
    if n_rows * n_features <= get_max_cells_per_task(spark):
        return TrainingSet.of(
            build_statement_examples(statements, vectors, roles),
            VectorShape(n_rows, n_features),
        )
    num_tasks = num_tasks_for_training(spark, n_rows, n_features)
    chunks = (
        _build_example_chunks(
            statements, vectors, max(1, n_rows // (num_tasks * _CHUNKS_PER_TASK))
        )
        .repartition(num_tasks, "customer_id", "first_copy")
        .sortWithinPartitions("customer_id", "target", "first_copy")
        .withColumn("features", array_to_vector("features"))
    )
    return TrainingSet.as_laid_out(
        _explode_example_chunks(materialize(chunks)),
        n_rows,
        n_features,
        len(roles.categorical),
    )


def _build_example_chunks(
    statements: DataFrame, vectors: DataFrame, chunk_size: int
) -> DataFrame:
    """Return one vector row per customer, target and chunk of statements, spanning ``first_copy`` to ``last_copy``."""
    counts = statements.groupBy("customer_id", "target").agg(
        F.count("*").alias("n_copies")
    )
    counts = counts.groupBy("customer_id").agg(
        F.collect_list(F.struct("target", "n_copies")).alias("by_target")
    )
    # The vector row already has the target and count, unless the customer's statements have different targets.
    target_counts_expr = (
        "inline(coalesce(by_target, array(struct(target, n_rows AS n_copies))))"
    )
    return (
        vectors.join(
            with_join_hint(materialize(counts.where("size(by_target) > 1"))),
            "customer_id",
            "left",
        )
        .selectExpr("customer_id", "n_rows", "features", target_counts_expr)
        .withColumn(
            "first_copy", F.explode(F.expr(f"sequence(1L, n_copies, {chunk_size}L)"))
        )
        .withColumn(
            "last_copy", F.expr(f"least(first_copy + {chunk_size - 1}L, n_copies)")
        )
    )


def _explode_example_chunks(chunks: DataFrame) -> DataFrame:
    exploded = chunks.withColumn(
        "copy", F.explode(F.sequence("first_copy", "last_copy"))
    )
    return exploded.withColumn(
        "example_id", F.xxhash64("customer_id", "target", "copy")
    ).select(*EXAMPLE_TYPES)


def vectorize_splits(
    splits: Mapping[str, DataFrame],
    categorical: Sequence[str] = CATEGORICAL,
    fitted_transform: FeatureTransform | None = None,
) -> tuple[FeatureTransform, dict[str, DataFrame]]:
    """Aggregate each split's labelled statements separately and encode them with a transform fitted on ``train``.

    Category frequencies weight each customer's last value by their statement count, to match a table with one row
    per statement. Fitting is skipped if ``fitted_transform`` is given. Returns the transform and each split's
    ``customer_id, n_rows, target, features``.
    """
    roles = (
        fitted_transform.roles
        if fitted_transform
        else ColumnRoles.of(splits["train"], categorical)
    )
    for name, statements in splits.items():
        if set(ColumnRoles.of(statements, roles.categorical).columns) != set(
            roles.columns
        ):
            raise ValueError(
                f"the {name} statements do not have the same feature columns as the training ones"
            )

    def aggregate_features(statements: DataFrame) -> DataFrame:
        return materialize(build_customer_features(statements, roles, carry=["target"]))

    features = dict(
        zip(
            splits,
            map_concurrently(
                splits["train"].sparkSession, aggregate_features, splits.values()
            ),
        )
    )
    transform = fitted_transform or FeatureTransform.fit(
        features["train"], roles, weight="n_rows"
    )
    return transform, {name: transform.apply(df) for name, df in features.items()}


def featurize(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    train_vectors_path: str,
    test_vectors_path: str,
    *,
    transform_path: str | None = None,
    categorical: Sequence[str] = CATEGORICAL,
) -> DataFrame:
    """Convert labelled train and test statements into vector tables with one row per statement.

    Encoding and scaling are fitted on train only, and saved if ``transform_path`` is given. Returns each split's
    customers with their vector and the number of ``copies`` written.
    """
    splits = {
        "train": read_statements(spark, train_path),
        "test": read_statements(spark, test_path),
    }
    paths = {"train": train_vectors_path, "test": test_vectors_path}
    transform, vectors = vectorize_splits(splits, categorical)
    if transform_path:
        transform.save(transform_path)

    def write_examples(name: str) -> None:
        examples = build_statement_examples(
            splits[name], vectors[name], transform.roles
        )
        # Use zstd: Snappy's window spans only a few vectors, so it compresses repeated vectors poorly.
        write_parquet(examples, paths[name], compression="zstd")

    map_concurrently(spark, write_examples, splits)
    return union_with_source(vectors, "split").selectExpr(
        "split", "customer_id", "target", "n_rows AS copies", "features"
    )


def vectorize_customers(
    statements: DataFrame,
    labels: DataFrame,
    split_col: Column,
    categorical: Sequence[str] = CATEGORICAL,
) -> tuple[FeatureTransform, DataFrame]:
    """Fit a transform on the train split and return it with one example per labelled customer, from all splits."""
    roles = ColumnRoles.of(statements, categorical)
    features = materialize(_build_labelled_features_bounded(statements, labels, roles))
    transform = FeatureTransform.fit(features.where(split_col == "train"), roles)
    return transform, build_customer_examples(transform.apply(features))


def featurize_by_customer(
    spark: SparkSession,
    statements_path: str,
    labels_path: str,
    train_vectors_path: str,
    test_vectors_path: str,
    transform_path: str,
    *,
    seed: int = SEED,
    categorical: Sequence[str] = CATEGORICAL,
) -> DataFrame:
    """Build vector tables with one row per labelled customer, split by customer to prevent train/test leakage.

    Encoding and scaling are fitted on the training customers only, and saved. Returns the written rows.
    """
    statements = read_statements(spark, statements_path)
    split_col = assign_split("customer_id", seed)
    transform, examples = vectorize_customers(
        statements, read_parquet(spark, labels_path), split_col, categorical
    )
    _, written = run_concurrently(
        spark,
        lambda: transform.save(transform_path),
        lambda: write_split(
            examples,
            split_col,
            train_vectors_path,
            test_vectors_path,
            compression="zstd",
        ),
    )
    return written.select("customer_id", "split", "target", "features")


def featurize_table(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    train_vectors_path: str,
    test_vectors_path: str,
    *,
    key: str = "customer_id",
    order: Sequence[str] = HISTORY_ORDER,
    categorical: Sequence[str] = (),
    label: str = "target",
    transform_path: str | None = None,
) -> DataFrame:
    """Convert arbitrary labelled train and test histories into vector tables with one row per ``key``.

    ``order`` determines each key's latest row, with nulls sorted first. Any column not named in the arguments is a
    continuous feature and must be numeric; missing and infinite values are treated as 0. Keys without exactly one
    distinct 0/1 ``label`` are dropped. Encoding and scaling are fitted on train only. The output tables keep the
    original key and label column names. Returns their rows with a ``split`` column.
    """
    histories = map(spark.read.parquet, (train_path, test_path))
    splits = [
        _to_statement_schema(history, key, order, categorical, label)
        for history in histories
    ]
    roles = ColumnRoles.of(splits[0], list(map(_normalize_feature_name, categorical)))
    train, test = map_concurrently(
        spark, lambda df: materialize(build_labelled_features(df, df, roles)), splits
    )
    transform = FeatureTransform.fit(train, roles)
    if transform_path:
        transform.save(transform_path)

    def write_vectors(features: DataFrame, path: str) -> DataFrame:
        columns = (
            F.col("customer_id").alias(key),
            F.col("target").alias(label),
            "features",
        )
        return write_parquet(transform.apply(features).select(*columns), path)

    return union_with_source(
        {
            "train": write_vectors(train, train_vectors_path),
            "test": write_vectors(test, test_vectors_path),
        },
        "split",
    )


def _normalize_feature_name(column: str) -> str:
    """Lowercase a feature name, replace dots with underscores, and prefix it if it collides with a metadata column."""
    name = column.lower().replace(".", "_")
    return f"feature_{name}" if name in METADATA_COLUMN_ROLES else name


def _to_statement_schema(
    history: DataFrame,
    key: str,
    order: Sequence[str],
    categorical: Sequence[str],
    label: str,
) -> DataFrame:
    """Map a labelled history to the statement schema. Ties in ``order`` are broken by a hash of the values."""
    dtypes = {name.lower(): dtype for name, dtype in history.dtypes}
    if missing := [
        name
        for name in (key, label, *order, *categorical)
        if name.lower() not in dtypes
    ]:
        raise ValueError(f"the history lacks the columns {', '.join(missing)}")

    def build_feature_column(name: str) -> Column:
        value = F.col(quoted(name))
        finite_value = (
            F.when(F.abs(value) < math.inf, value)
            if dtypes[name] in ("float", "double")
            else value
        )
        return finite_value.alias(_normalize_feature_name(name))

    non_feature_columns = {name.lower() for name in (key, label, *order)}
    statements = history.select(
        F.col(quoted(key)).alias("customer_id"),
        F.struct(*map(quoted, order)).alias("s_2"),
        F.col(quoted(label)).try_cast("double").alias("target"),
        *(
            build_feature_column(name)
            for name in dtypes
            if name not in non_feature_columns
        ),
    )
    return ensure_statement_ids(statements)
