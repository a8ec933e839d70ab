"""Run one corpus query over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from lacuna.llm import queries
from lacuna.session import build_session
from lacuna.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lacuna.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0], description=query.__doc__
            )
            subparser.add_argument(
                "--folder", required=True, help="holds the tables as <name>.parquet"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"lacuna {args.query.__name__}")
    with scratch_scope(spark):
        args.query(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
