"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from riskloom import cli
from riskloom.queries.evaluation import MODEL_METRICS_SQL
from tests.compare import assert_same_rows, read_report_lines, run_sql


def run(spark, *argv):
    cli.run(spark, **vars(cli.build_parser().parse_args([str(arg) for arg in argv])))


@pytest.mark.parametrize(
    "command", [[], ["query"], *([name] for name in cli.JOBS | cli.STREAMS)], ids=str
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert capsys.readouterr().out.startswith("usage: riskloom")


def test_queries_command_lists_every_query_with_description(capsys):
    cli.main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.available_queries().keys()


def test_option_types_are_inferred_from_defaults():
    args = cli.build_parser().parse_args(
        "prepare a b c d e f --seed 7 --sample-share 0.5 --multiline".split()
    )
    assert (args.test_small_path, args.seed, args.sample_share) == ("f", 7, 0.5)
    assert args.multiline and not args.infer_types


def test_column_options_accept_multiple_names():
    args = cli.build_parser().parse_args(
        "featurize-table a b c d --key shop --order day time".split()
    )
    assert (args.key, args.order, args.categorical) == ("shop", ["day", "time"], ())


def test_job_runs_with_path_arguments(spark, vector_tables, saved_voters, tmp_path):
    run(
        spark,
        "ensemble",
        vector_tables[1],
        tmp_path,
        saved_voters.folder,
        "--overwrite-report",
    )
    assert len(read_report_lines(tmp_path)) == 1


def test_query_writes_result_to_output_path(spark, small_dir, tmp_path):
    run(spark, "query", "model_metrics", small_dir, "--output", tmp_path)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), run_sql(MODEL_METRICS_SQL, small_dir)
    )
