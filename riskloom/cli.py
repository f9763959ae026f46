"""Command-line interface: one subcommand per batch or streaming job, plus ``query`` for the built-in queries.

A subcommand's arguments are derived from its job's signature: paths are positional, and keyword-only parameters
become options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom import queries
from riskloom.plans import (
    backtest,
    chain,
    end_to_end,
    ensemble,
    export,
    featurize,
    load,
    plain_csv,
    prepare,
    refresh,
    scoring,
    train,
)
from riskloom.session import build_session
from riskloom.sources.tables import write_parquet
from riskloom.streaming import features, ingest, scores

JOBS: dict[str, Callable] = {
    "prepare": prepare.prepare,
    "featurize": featurize.featurize,
    "featurize-by-customer": featurize.featurize_by_customer,
    "featurize-table": featurize.featurize_table,
    "train-evaluate": train.train_evaluate,
    "train-missing": train.train_missing,
    "ensemble": ensemble.ensemble,
    "end-to-end": end_to_end.end_to_end,
    "chain": chain.run_chain,
    "train-csv": plain_csv.train_from_csv,
    "score-csv": plain_csv.score_csv,
    "export-vectors": export.export_vectors,
    "export-models": export.export_models,
    "backtest": backtest.monthly_backtest,
    "load-csv": load.load_csv,
    "fit-scorer": scoring.fit_scorer,
    "score-new-customers": scoring.score_new_customers,
    "store-history": refresh.store_history,
    "merge-feed": refresh.merge_feed,
    "store-features": refresh.store_features,
    "refresh-features": refresh.refresh_features,
    "store-scores": refresh.store_scores,
    "refresh-scores": refresh.refresh_scores,
}

STREAMS: dict[str, Callable] = {
    "stream-csv-ingest": ingest.CsvIngest,
    "stream-label-split": ingest.LabelSplit,
    "stream-feed-upsert": ingest.FeedUpsert,
    "stream-customer-features": features.CustomerFeatures,
    "stream-unseen-codes": features.UnseenCodes,
    "stream-ensemble-score": scores.EnsembleScore,
    "stream-majority-vote": scores.MajorityVote,
    "stream-daily-metrics": scores.DailyMetrics,
}

# These jobs return one row per model, which is small enough to print. The others return tables as large as their input.
_JOBS_WITH_PRINTED_OUTPUT = ("train-evaluate", "train-missing", "end-to-end")


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in :mod:`riskloom.queries` that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{m.name}")
        for m in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _get_job_description(job: Callable) -> str:
    return inspect.getdoc(job).replace("``", "")


def _add_command(
    subparsers: argparse.Action, name: str, job: Callable
) -> argparse.ArgumentParser:
    description = _get_job_description(job)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag, default = "--" + parameter.name.replace("_", "-"), parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif default is False:
            parser.add_argument(flag, action="store_true")
        elif default is None:
            parser.add_argument(flag)
        elif isinstance(default, str | int | float):
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        elif all(isinstance(name, str) for name in default):
            parser.add_argument(
                flag,
                nargs="*",
                default=default,
                metavar="COLUMN",
                help="default: %(default)s",
            )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-default modelling on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    for name, stream in STREAMS.items():
        _add_command(subparsers, name, stream).add_argument(
            "--interval",
            help="keep running and look for files this often, as in '1 minute'",
        )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of Parquet tables."
    )
    query_parser.add_argument(
        "name", choices=sorted(available_queries()), metavar="name"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="overwrite this Parquet folder with the result instead of showing its head",
    )
    return parser


def run(spark: SparkSession, command: str, **kwargs: object) -> None:
    """Run a parsed command in the given Spark session."""
    if command == "query":
        result = available_queries()[kwargs["name"]](spark, kwargs["data_dir"])
        if kwargs["output"]:
            write_parquet(result, kwargs["output"])
        else:
            result.show(truncate=40)
    elif command in STREAMS:
        interval = kwargs.pop("interval")
        STREAMS[command](spark, **kwargs).start(interval).awaitTermination()
    else:
        result = JOBS[command](spark, **kwargs)
        if command in _JOBS_WITH_PRINTED_OUTPUT:
            result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in available_queries().items():
            print(f"{name:<28}{_get_job_description(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    with build_session(f"riskloom {args.command}") as spark:
        run(spark, **vars(args))
