"""Run a corpus query on a data folder: ``python -m rolesift.llm QUERY --data FOLDER --output TABLE``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from rolesift.llm.queries import QUERIES
from rolesift.runtime import start_session
from rolesift.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, write its result if an output path is given, and print its first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m rolesift.llm",
        description="Prepare a corpus for model training.",
    )
    parser.add_argument(
        "query", choices=list(QUERIES), metavar="QUERY", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="folder with the input tables as <name>.parquet"
    )
    parser.add_argument("--output", help="folder for the result")
    args = parser.parse_args(argv)
    result = QUERIES[args.query](start_session(args.query), args.data)
    (write_table(result, args.output) if args.output else result).show()


if __name__ == "__main__":
    main()
