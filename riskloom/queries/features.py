"""Queries that aggregate statement history into customer features and fit the feature encoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import encoding, feature_checks, history, rollup
from riskloom.operators.encoding import FeatureTransform
from riskloom.plans.featurize import build_labelled_features
from riskloom.plans.studies import rank_features_by_auc
from riskloom.queries import sql_parts as sql
from riskloom.schema import CATEGORICAL, ColumnRoles
from riskloom.sources.tables import read_table, write_parquet
from riskloom.sources.workspace import materialize, new_folder


def _read_statements_and_roles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ColumnRoles]:
    statements = read_table(spark, data_dir, "statements")
    return statements, ColumnRoles.of(statements)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement history with missing numeric feature values imputed as 0.

    Integer categorical columns are also imputed, so a missing value is indistinguishable from category 0. Nulls in
    string, ID and date columns are preserved.
    """
    statements, roles = _read_statements_and_roles(spark, data_dir)
    return history.pack_feature_columns(history.fill_missing(statements, roles.columns))


FILL_MISSING_SQL = f"""
SELECT statement_id, customer_id, s_2, {sql.FILLED_CONTINUOUS_VALUES} AS measures, {sql.FILLED_CATEGORICAL_VALUES} AS codes FROM statements
"""


def latest_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest statement by date, breaking ties by the highest statement ID.

    Values are returned unchanged. Missing values are never forward-filled from earlier statements.
    """
    return history.get_latest_statements(
        history.pack_feature_columns(read_table(spark, data_dir, "statements"))
    )


LATEST_STATEMENT_SQL = f"""
SELECT {sql.PACKED_STATEMENT_COLUMNS} FROM statements WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id {sql.ORDER_BY_LATEST}) = 1
"""


def rollup_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the continuous columns, returning one row per customer and column.

    Computes the mean, sample standard deviation, minimum, maximum and last value, with missing values imputed as 0.
    """
    statements, roles = _read_statements_and_roles(spark, data_dir)
    return rollup.compute_continuous_stats(statements, roles.continuous).drop(
        "n_observed", "n_missing"
    )


ROLLUP_CONTINUOUS_SQL = f"""
WITH {sql.build_rollup_ctes("statements")}
SELECT customer_id, {sql.CONTINUOUS_NAMES}[i] AS column_name, mean_value, std_value, min_value, max_value, last_value
FROM measure_stats
"""


def rollup_without_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the continuous columns without imputation, for comparison with the imputed features.

    Returns one row per customer and column, including observed and missing value counts. A statistic is null if
    there are too few observed values to compute it.
    """
    statements, roles = _read_statements_and_roles(spark, data_dir)
    return rollup.compute_continuous_stats(statements, roles.continuous, fill=False)


ROLLUP_WITHOUT_FILL_SQL = f"""
WITH ordered AS (
    SELECT customer_id, list_transform({sql.CONTINUOUS_VALUES}, lambda x: if(isnan(x), NULL, x)) AS measures,
        row_number() OVER (PARTITION BY customer_id {sql.ORDER_BY_LATEST}) = 1 AS is_last
    FROM statements WHERE customer_id IS NOT NULL
)
SELECT customer_id, column_name, count(x) AS n_observed, count(*) - count(x) AS n_missing,
    favg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value,
    max(x) FILTER (is_last) AS last_value
FROM (SELECT customer_id, is_last, unnest({sql.CONTINUOUS_NAMES}) AS column_name, unnest(measures) AS x FROM ordered)
GROUP BY ALL
"""


def rollup_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the categorical columns, returning one row per customer and column.

    Computes the non-null count after imputation, the value on the latest statement and the exact distinct count.
    """
    statements, roles = _read_statements_and_roles(spark, data_dir)
    return rollup.compute_categorical_stats(statements, roles.categorical)


ROLLUP_CATEGORICAL_SQL = f"""
WITH {sql.build_rollup_ctes("statements")}
SELECT customer_id, {sql.CATEGORICAL_NAMES}[i] AS column_name, n_values, last_code, n_unique FROM code_stats
"""


def entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with the unscaled features and target of each labelled customer.

    Writes a wide table with one column per feature for analysts. The returned DataFrame holds the same values in
    the ``stats`` and ``last_codes`` arrays.
    """
    statements, roles = _read_statements_and_roles(spark, data_dir)
    features = build_labelled_features(
        statements, read_table(spark, data_dir, "customer_labels"), roles
    )
    features = materialize(
        features.select("customer_id", "stats", "last_codes", "target")
    )
    wide_features = rollup.expand_feature_columns(
        features, roles, dict(statements.dtypes)
    )
    write_parquet(wide_features, new_folder(spark, "entity_features"))
    return features


ENTITY_FEATURES_SQL = f"""
WITH {sql.LABELS_CTE}, {sql.build_rollup_ctes("statements")}
SELECT customer_id, stats, last_codes, target FROM features JOIN labels USING (customer_id)
"""


def category_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the category-to-index mappings from the statement history.

    Category frequencies are counted over each customer's latest statement. The most frequent category gets index 0,
    and ties are broken lexicographically.
    """
    statements, roles = _read_statements_and_roles(spark, data_dir)
    category_mappings = encoding.fit_dictionaries(
        history.last_codes(statements, roles.categorical)
    )
    return write_parquet(category_mappings, new_folder(spark, "category_index_fit"))


CATEGORY_INDEX_FIT_SQL = f"""
WITH {sql.build_rollup_ctes("statements")}, {sql.encode()}
SELECT {sql.CATEGORICAL_NAMES}[i] AS column_name, last_code AS code, n_customers, code_index FROM dictionaries
"""


def category_index_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed's customers using category mappings fitted on the statement history.

    Returns one row per customer and categorical column, using the customer's latest statement in the deduplicated
    feed. Null and unseen categories (``known`` is false) get the first unused index.
    """
    statements, roles = _read_statements_and_roles(spark, data_dir)
    category_mappings = encoding.fit_dictionaries(
        history.last_codes(statements, roles.categorical)
    )
    latest_messages = history.get_latest_messages(
        read_table(spark, data_dir, "statement_feed")
    )
    return encoding.index_codes(
        history.last_codes(latest_messages, roles.categorical), category_mappings
    )


CATEGORY_INDEX_APPLY_SQL = f"""
WITH {sql.LATEST_MESSAGES_CTE}, everyone AS (FROM statements UNION ALL BY NAME FROM messages),
{sql.build_rollup_ctes("everyone", split="if(delivery_id IS NULL, 'train', 'feed')")}, {sql.encode()}
SELECT customer_id, {sql.CATEGORICAL_NAMES}[i] AS column_name, last_code AS code, known, code_index
FROM indexed WHERE split = 'feed'
"""


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the min-max scaling ranges on all customers and save them.

    Returns one row per numeric feature, where ``slot`` is its index in the feature vector.
    """
    statements, roles = _read_statements_and_roles(spark, data_dir)
    ranges = encoding.fit_ranges(
        rollup.build_customer_features(statements, roles), roles
    )
    return write_parquet(ranges, new_folder(spark, "minmax_fit"))


MINMAX_FIT_SQL = f"""
WITH {sql.build_rollup_ctes("statements")}, {sql.encode()}
SELECT feature, (i - 1 + {len(CATEGORICAL)})::INTEGER AS slot, min_value, max_value
FROM unnest({sql.STAT_NAMES}) WITH ORDINALITY AS names(feature, i) LEFT JOIN ranges USING (i)
"""


def saved_transform_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for customers who appear in the feed but not in the history.

    The transform is fitted on the history, saved and reloaded, so new customers are encoded exactly as at training
    time and never affect the fit.
    """
    statements, roles = _read_statements_and_roles(spark, data_dir)
    path = new_folder(spark, "saved_transform_apply")
    FeatureTransform.fit(
        materialize(rollup.build_customer_features(statements, roles)), roles
    ).save(path)

    transform = FeatureTransform.load(spark, path)
    new_statements = history.get_new_customer_statements(
        statements, read_table(spark, data_dir, "statement_feed")
    )
    return transform.apply(
        rollup.build_customer_features(new_statements, transform.roles)
    ).select("customer_id", "features")


SAVED_TRANSFORM_APPLY_SQL = f"""
WITH {sql.LATEST_MESSAGES_CTE},
everyone AS (FROM statements UNION ALL BY NAME FROM messages ANTI JOIN statements USING (customer_id)),
{sql.build_rollup_ctes("everyone", split="if(delivery_id IS NULL, 'train', 'new')")}, {sql.encode()}
SELECT customer_id, features FROM vectors WHERE split = 'new'
"""


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by exact univariate ROC AUC as an initial check of predictive power.

    An AUC far below 0.5 is as informative as one far above it, so ``feature_rank`` uses the distance from 0.5.
    """
    statements, roles = _read_statements_and_roles(spark, data_dir)
    features = build_labelled_features(
        statements, read_table(spark, data_dir, "customer_labels"), roles
    )
    return rank_features_by_auc(features, roles)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations over all customers to identify redundant numeric features."""
    statements, roles = _read_statements_and_roles(spark, data_dir)
    return feature_checks.correlate_features(
        materialize(rollup.build_customer_features(statements, roles)), roles
    )


def feed_range_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed customers outside each feature's historical range, to check whether the scaler needs refitting.

    Covers customers with a statement in the deduplicated feed, using each customer's full merged history.
    """
    statements, roles = _read_statements_and_roles(spark, data_dir)
    ranges = materialize(
        encoding.fit_ranges(rollup.build_customer_features(statements, roles), roles)
    )
    changes = materialize(
        history.get_latest_messages(read_table(spark, data_dir, "statement_feed"))
    )
    merged = history.merge_customer_history(
        changes.select("customer_id").distinct(), statements, changes
    )
    return feature_checks.count_out_of_range(
        rollup.build_customer_features(merged, roles), ranges, roles
    )


FEED_RANGE_OVERFLOW_SQL = f"""
WITH {sql.MERGED_HISTORY_CTE}, everyone AS (
    SELECT *, 'train' AS side FROM statements
    UNION ALL BY NAME
    SELECT *, 'feed' AS side FROM merged SEMI JOIN messages USING (customer_id)
), {sql.build_rollup_ctes("everyone", split="side")}, {sql.encode()}
SELECT feature, (i - 1 + {len(CATEGORICAL)})::INTEGER AS slot, min_value, max_value,
    count(x) AS n_customers, min(x) AS feed_min, max(x) AS feed_max,
    count(*) FILTER (min_value - x > 1e-9 * (1 + abs(min_value))) AS n_below,
    count(*) FILTER (x - max_value > 1e-9 * (1 + abs(max_value))) AS n_above
FROM unnest({sql.STAT_NAMES}) WITH ORDINALITY AS names(feature, i)
LEFT JOIN ranges USING (i) LEFT JOIN (FROM stats WHERE split = 'feed') USING (i)
GROUP BY ALL
"""
