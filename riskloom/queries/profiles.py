"""Queries that profile the statement history and feature vector tables before fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.classifiers import DECISION_TREE
from riskloom.operators import profiles
from riskloom.operators.history import find_date_conflicts
from riskloom.queries import sql_parts as sql
from riskloom.schema import CATEGORICAL, CONTINUOUS, TEXT_CATEGORICAL, ColumnRoles
from riskloom.sources.tables import read_table

QUANTILE_LEVELS = (0.01, 0.25, 0.5, 0.75, 0.99)

_NUMERIC_COLUMNS = [
    name for name in CONTINUOUS + CATEGORICAL if name not in TEXT_CATEGORICAL
]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and ranges of the feature columns to assess the impact of zero imputation.

    Returns one row per column, computed over all statements. The minimum, maximum and mean exclude null and NaN,
    and are null for string columns.
    """
    statements = read_table(spark, data_dir, "statements")
    return profiles.profile_columns(statements, ColumnRoles.of(statements))


COLUMN_PROFILE_SQL = f"""
WITH numbers AS (
    SELECT statement_id, unnest({sql.string_list_literal(_NUMERIC_COLUMNS)}) AS column_name, unnest([{", ".join(_NUMERIC_COLUMNS)}]) AS x
    FROM statements
), texts AS (
    SELECT statement_id, unnest(['d_63', 'd_64']) AS column_name, unnest([d_63, d_64]) AS text FROM statements
)
SELECT column_name, if(column_name IN {sql.CATEGORICAL_NAMES}, 'categorical', 'continuous') AS role,
    count(statement_id) - count(x) - count(text) AS n_null,
    count(*) FILTER (isnan(x)) AS n_nan, count(*) FILTER (x = 0) AS n_zero,
    min(x) FILTER (NOT isnan(x)) AS min_value, max(x) FILTER (NOT isnan(x)) AS max_value,
    favg(x) FILTER (NOT isnan(x)) AS mean_value,
    count(DISTINCT x) FILTER (NOT isnan(x)) + count(DISTINCT text) <= 1 AS is_constant
FROM (SELECT unnest({sql.CONTINUOUS_NAMES} || {sql.CATEGORICAL_NAMES}) AS column_name)
LEFT JOIN (FROM numbers UNION ALL BY NAME FROM texts) USING (column_name)
GROUP BY column_name
"""


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each statement column to distinguish categorical from continuous columns.

    ``n_values`` is exact and ``n_distinct`` is accurate to within a few percent. ``few_values`` flags columns whose
    estimated cardinality is below the decision tree's default bin count.
    """
    counts = profiles.estimate_cardinalities(read_table(spark, data_dir, "statements"))
    return counts.withColumn(
        "few_values", F.col("n_distinct") < DECISION_TREE.defaults["bins"]
    )


def column_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 1st/99th percentiles of continuous columns to find ranges dominated by outliers.

    Returns one row per column and quantile level, excluding null and NaN. Each estimate is an observed value with
    a rank error of at most 0.1%.
    """
    statements = read_table(spark, data_dir, "statements")
    return profiles.estimate_quantiles(
        statements, ColumnRoles.of(statements).continuous, QUANTILE_LEVELS
    )


def statement_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a customer has more than one statement.

    ``n_versions`` counts distinct combinations of feature values, and ``winning_id`` is the statement treated as the
    latest. ``affects_last`` flags conflicts where this tie-break changes the customer's last values.
    """
    return find_date_conflicts(read_table(spark, data_dir, "statements"))


STATEMENT_DATE_CONFLICTS_SQL = f"""
SELECT customer_id, s_2, count(*) AS n_rows, count(DISTINCT (measures, codes)) AS n_versions,
    max(statement_id) AS winning_id, n_versions > 1 AND s_2 = max(last_day) AS affects_last
FROM (SELECT {sql.PACKED_STATEMENT_COLUMNS}, max(s_2) OVER (PARTITION BY customer_id) AS last_day FROM statements)
WHERE customer_id IS NOT NULL AND s_2 IS NOT NULL
GROUP BY customer_id, s_2 HAVING count(*) > 1
"""


def vector_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each slot of the train and test feature vectors before model fitting.

    ``n_outside`` counts test values outside the training range. Fails if the vectors do not all have the same
    length.
    """
    train = read_table(spark, data_dir, "train_vectors")
    test = read_table(spark, data_dir, "test_vectors")
    return profiles.profile_vector_slots(train, test)


VECTOR_SLOT_PROFILE_SQL = """
WITH slots AS (
    SELECT split, (generate_subscripts(features, 1) - 1)::INTEGER AS slot, len(features)::INTEGER AS width,
        unnest(features) AS x
    FROM (SELECT 'train' AS split, features FROM train_vectors UNION ALL SELECT 'test', features FROM test_vectors)
), ranges AS (SELECT slot, min(x) AS low, max(x) AS high FROM slots WHERE split = 'train' GROUP BY slot)
SELECT split, slot, width, count(*) AS n_rows, min(x) AS min_value, max(x) AS max_value, favg(x) AS mean_value,
    count(*) FILTER (x NOT BETWEEN low AND high) AS n_outside
FROM slots LEFT JOIN ranges USING (slot) GROUP BY ALL
"""
