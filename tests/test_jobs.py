"""End-to-end tests for the batch jobs, from input directories to written output."""

from __future__ import annotations

import re
import shutil

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from riskloom.functions.draws import assign_systematic_split
from riskloom.models.classifiers import score
from riskloom.operators.labels import label_statements
from riskloom.operators.rollup import build_customer_features
from riskloom.plans.backtest import monthly_backtest, build_monthly_features
from riskloom.plans.featurize import featurize, featurize_table
from riskloom.plans.prepare import prepare, write_split
from riskloom.plans.train import train_evaluate, train_missing
from riskloom.schema import ColumnRoles
from riskloom.sources.tables import create_small_dataframe
from tests import samples
from tests.compare import assert_same_rows, modification_times, read_report_lines

OUTPUTS = ("train", "test", "train_small", "test_small")


@pytest.fixture
def at(tmp_path):
    """Return a function that resolves names to paths under the test's temporary directory."""
    return lambda *names: [str(tmp_path / name) for name in names]


@pytest.fixture
def portfolio(spark):
    statements, labels = samples.generate_narrow_dataset(120)
    labels += [{"customer_id": "c0", "target": 1 - labels[0]["target"]}, labels[1]]
    return samples.make_df(spark, statements, samples.NARROW_TYPES), samples.make_df(
        spark, labels, samples.LABEL_TYPES
    )


def parse_metric_values(line):
    return [float(text) for text in re.findall(r": ([0-9][^,]*)", line)]


def test_write_split_computes_input_once_and_allows_empty_split(spark, at):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = spark.range(100).toDF("statement_id")
    written_df = write_split(
        df.mapInArrow(count_rows, df.schema),
        assign_systematic_split(),
        *at("train", "test"),
    )
    assert (
        dict(written_df.groupBy("split").count().collect()) == {"train": 80, "test": 20}
        and rows_computed.value == 100
    )
    write_split(df, F.lit("test"), *at("train", "test"))
    assert [spark.read.parquet(path).count() for path in at("train", "test")] == [
        0,
        100,
    ]


def test_featurize_writes_each_vector_once_per_statement(spark, portfolio, at):
    write_split(
        label_statements(*portfolio), assign_systematic_split(), *at("train", "test")
    )
    customers_df = featurize(
        spark, *at("train", "test", "train_vectors", "test_vectors")
    )
    for split in ("train", "test"):
        counts_df = (
            spark.read.parquet(*at(f"{split}_vectors"))
            .groupBy("customer_id", "target", "features")
            .count()
        )
        expected_df = customers_df.where(customers_df.split == split)
        assert_same_rows(
            counts_df,
            expected_df.selectExpr(
                "customer_id", "target", "features", "copies AS count"
            ),
        )


def test_featurize_rejects_non_numeric_continuous_column(spark, portfolio, at):
    labelled_df = label_statements(*portfolio)
    write_split(
        labelled_df.withColumn("p_1", labelled_df.p_1.cast("string")),
        assign_systematic_split(),
        *at("train", "test"),
    )
    with pytest.raises(TypeError, match="p_1"):
        featurize(spark, *at("train", "test", "train_vectors", "test_vectors"))


def test_featurize_table_supports_custom_column_names(spark, at):
    train_rows = [(1, 1, 1, "a", 0.0, 0), (1, 2, 2, "b", 4.0, 0)]
    train_rows += [(2, 1, 3, "a", 10.0, 1), (2, None, 4, "b", float("inf"), 1)]
    for rows, path in zip(
        (train_rows, [(3, 1, 5, "new", 8.0, 1)]), at("train", "test"), strict=True
    ):
        create_small_dataframe(
            spark,
            rows,
            "Shop int, day int, n int, Kind string, target double, Closed int",
        ).write.parquet(path)
    paths = at("train", "test", "train_vectors", "test_vectors")
    column_args = {"key": "Shop", "label": "Closed"}

    rows = sorted(
        featurize_table(
            spark, *paths, **column_args, order=["day", "n"], categorical=["Kind"]
        ).collect()
    )
    assert spark.read.parquet(paths[2]).columns == ["Shop", "Closed", "features"]
    assert [(row.Shop, row.Closed, row.split) for row in rows] == [
        (1, 0, "train"),
        (2, 1, "train"),
        (3, 1, "test"),
    ]
    assert rows[0].features == pytest.approx([1, 0.1, 0.1, 0.5, 0.1, 0.1, 0.5, 0.5])
    assert rows[2].features == pytest.approx(
        [2, 1.7, 0.1 - 0.8 * 4 / 6, 0.5, *[0.1 + 0.8 * 4 / 6] * 2, 0.5, 0.5]
    )
    with pytest.raises(TypeError, match="kind"):
        featurize_table(spark, *paths, **column_args, order=["day", "n"])


def test_train_evaluate_writes_report_and_reuses_models_on_rerun(
    spark, vector_tables, quick_families, at, tmp_path
):
    def run_job(report_name):
        return train_evaluate(
            spark,
            *vector_tables,
            *at(report_name, "models"),
            families=quick_families[:5],
        )

    results_df = run_job("report")
    lines = read_report_lines(tmp_path / "report")
    assert len(lines) == 15 and lines[2::3] == [""] * 5
    for row, metrics_line, params_line in zip(
        sorted(results_df.collect()), lines[0::3], lines[1::3]
    ):
        assert metrics_line.startswith(f"Model: {row.model}, ")
        assert parse_metric_values(metrics_line) == [
            row.accuracy,
            row.precision_0,
            row.recall_0,
            row.weighted_f1,
            row.auc,
        ]
        assert params_line.startswith("Best Parameters: ")
        assert (
            f"regParam: {row.reg}" if row.depth is None else f"maxDepth: {row.depth}"
        ) in params_line
        assert row.n_test == 100 and row.auc > 0.8

    model_mtimes = modification_times(tmp_path / "models")
    with pytest.raises(FileExistsError):
        run_job("report")
    assert_same_rows(run_job("second report"), results_df)
    assert modification_times(tmp_path / "models") == model_mtimes


@pytest.fixture
def ordinary_csv(tmp_path):
    """Return paths to labelled train and test CSVs with a custom header, a string column and decimal-formatted codes."""
    for split, first_id in [("train", 0), ("test", 100)]:
        statements, labels = samples.generate_narrow_dataset(
            50, seed=first_id, first=first_id
        )
        targets = {label["customer_id"]: label["target"] for label in labels}
        lines = [
            "{customer_id},{s_2},{p_1},{code}.0,{d_63},{target}".format(
                **row, code=row["b_30"] or 0, target=targets[row["customer_id"]]
            )
            for row in statements
        ]
        (tmp_path / f"{split}.csv").write_text(
            "\n".join(["customer_ID,S_2,P_2,B_30,Region,target", *lines])
        )
    return [str(tmp_path / f"{split}.csv") for split in ("train", "test")]


def test_monthly_features_are_point_in_time_correct(spark, portfolio, as_at_scale):
    statements_df = portfolio[0].withColumn(
        "s_2", F.expr("IF(statement_id % 11 = 0, NULL, s_2)")
    )
    statements_df = statements_df.withColumn(
        "customer_id", F.expr("IF(statement_id % 3 = 0, 'large', customer_id)")
    )
    roles = ColumnRoles.of(statements_df)
    march_ids_df = statements_df.where("month(s_2) = 3").select("customer_id")
    expected_df = build_customer_features(
        statements_df.where("month(s_2) <= 3"), roles
    ).join(march_ids_df, "customer_id", "left_semi")
    monthly_df = build_monthly_features(statements_df, roles).where(
        "statement_month = '2022-03-01'"
    )
    assert_same_rows(monthly_df.select(*expected_df.columns), expected_df)


def test_backtest_flags_first_alert_per_customer(spark, portfolio, at):
    for df, path in zip(portfolio, at("history", "labels"), strict=True):
        df.write.parquet(path)
    rows = sorted(
        monthly_backtest(spark, *at("history", "labels", "models", "scores")).collect()
    )
    first_alerts = {
        row.customer_id: row for row in reversed(rows) if row.prediction == 1
    }
    assert [row for row in rows if row.first_alert] == sorted(first_alerts.values())
    assert sum(row.prediction == row.target for row in rows) > 0.85 * len(rows)
