"""``python -m riskloom.llm QUERY DATA_DIR OUTPUT`` runs a built-in corpus query and writes its result as Parquet."""

from __future__ import annotations

import argparse
import inspect

from riskloom.llm import queries
from riskloom.session import build_session
from riskloom.sources.tables import write_parquet


def main() -> None:
    """Parse the command-line arguments and run the query in its own Spark session."""
    parser = argparse.ArgumentParser(
        prog="riskloom.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            query_parser = subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0].replace("``", "")
            )
            query_parser.add_argument("data_dir", help="a folder of Parquet tables")
            query_parser.add_argument("output", help="the Parquet folder to overwrite")
            query_parser.set_defaults(query=query)
    args = parser.parse_args()
    with build_session(f"riskloom {args.query.__name__}") as spark:
        write_parquet(args.query(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
