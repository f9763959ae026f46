"""Queries that measure monthly score and feature drift against a first-month baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.operators.layout import repartition_small_scan
from riskloom.operators.stability import compute_psi
from riskloom.queries import sql_parts as sql
from riskloom.schema import ColumnRoles, quoted
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize


def _build_psi_sql(group: str) -> str:
    """Build the CTEs and final ``SELECT`` that compute the population stability index (PSI).

    Must follow ``observed`` and ``baseline`` CTEs that both have the ``group`` column, ``month`` and ``x``.
    """
    return f"""steps AS (
    SELECT {group}, x, count(*) AS n, sum(n) OVER (PARTITION BY {group} ORDER BY x) AS so_far,
        sum(n) OVER (PARTITION BY {group}) AS total
    FROM baseline WHERE x IS NOT NULL GROUP BY {group}, x
), deciles AS (
    SELECT {group}, list(x) AS edges FROM steps WHERE so_far * 10 // total > (so_far - n) * 10 // total GROUP BY ALL
), counts AS (
    SELECT {group}, month, count(*) AS n,
        if(x IS NULL, 0, 1 + len(list_filter(coalesce(edges, []), lambda edge: edge < x))) AS bin
    FROM observed LEFT JOIN deciles USING ({group}) GROUP BY ALL
), expected AS (
    SELECT {group}, months.month, bin, n AS usual FROM (SELECT DISTINCT {group}, month FROM counts) months
    JOIN (FROM counts SEMI JOIN baseline USING ({group}, month)) USING ({group})
), shares AS (
    SELECT {group}, month, bin, n, coalesce(n, 0.5) / sum(n) OVER one_month AS p,
        coalesce(usual, 0.5) / sum(usual) OVER one_month AS q
    FROM counts FULL JOIN expected USING ({group}, month, bin) WINDOW one_month AS (PARTITION BY {group}, month)
)
SELECT {group}, month, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (bin = 0), 0)::BIGINT AS n_missing,
    sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each model's raw scores per UTC month, against that model's first month.

    PSI needs no labels, so it detects drift long before defaults are known. Duplicate log entries are counted once.
    """
    month = F.trunc(
        F.expr("date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400)))"),
        "month",
    ).alias("month")
    score_log = read_table(spark, data_dir, "model_scores").withColumnRenamed(
        "raw_score", "value"
    )
    scores = (
        score_log.select("score_id", "model", month, "value")
        .distinct()
        .drop("score_id")
    )
    first_months = materialize(
        score_log.groupBy("model").agg(F.min(month).alias("month"))
    )
    return compute_psi(
        lookup_join(scores, first_months, ["model", "month"]),
        scores,
        ["model"],
        "month",
    )


SCORE_DRIFT_SQL = f"""
WITH observed AS (
    SELECT model, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month,
        if(isnan(raw_score), NULL, raw_score) AS x
    FROM (SELECT DISTINCT * FROM model_scores)
), baseline AS (FROM observed QUALIFY month = min(month) OVER (PARTITION BY model)), {_build_psi_sql("model")}
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each continuous feature per statement month, against the history's first month.

    Use it to identify the features behind score drift. Statements with a null date are excluded.
    """
    statements = read_table(spark, data_dir, "statements").where("s_2 IS NOT NULL")
    first_month_end = statements.agg(F.last_day(F.min("s_2"))).first()[0]
    feature_cols = [
        F.col(quoted(name)).cast("double").alias(name)
        for name in ColumnRoles.of(statements).continuous
    ]

    def unpivot_features(df: DataFrame) -> DataFrame:
        month = F.trunc("s_2", "month").alias("month")
        return repartition_small_scan(df, "statement_id").unpivot(
            [month], feature_cols, "column_name", "value"
        )

    baseline = unpivot_features(statements.where(F.col("s_2") <= first_month_end))
    return compute_psi(baseline, unpivot_features(statements), ["column_name"], "month")


FEATURE_DRIFT_SQL = f"""
WITH observed AS (
    SELECT date_trunc('month', s_2)::DATE AS month, unnest({sql.CONTINUOUS_NAMES}) AS column_name,
        unnest(list_transform({sql.CONTINUOUS_VALUES}, lambda x: if(isnan(x), NULL, x))) AS x
    FROM statements WHERE s_2 IS NOT NULL
), baseline AS (FROM observed WHERE month = (SELECT min(month) FROM observed)), {_build_psi_sql("column_name")}
"""
