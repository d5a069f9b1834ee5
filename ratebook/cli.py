"""Command-line interface with one subcommand per named query and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from ratebook.plans.catalog import QUERIES
from ratebook.session import build_session

# ``parse_log_entries`` depends on this log format.
LOG_FORMAT = "%(asctime)s | %(levelname)-8s | %(name)s | %(message)s"
LOG_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"

Queries = Mapping[str, Callable[..., DataFrame]]


def build_parser(queries: Queries = QUERIES) -> argparse.ArgumentParser:
    """Build the argument parser for ``<query> [options]``."""
    parser = argparse.ArgumentParser(
        "ratebook", description="Run a query or job by name."
    )
    subcommands = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        command = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(query).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty:
                command.add_argument(flag, required=True)
            elif default is None:
                command.add_argument(flag)
            elif isinstance(default, bool):
                command.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            else:
                command.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
        command.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, queries: Queries = QUERIES) -> None:
    """Run the requested query, then save its result or show the first rows."""
    options = vars(build_parser(queries).parse_args(argv))
    query = queries[options.pop("query")]
    output_path = options.pop("save")
    logging.basicConfig(format=LOG_FORMAT, datefmt=LOG_TIME_FORMAT)
    logging.getLogger("ratebook").setLevel(logging.INFO)
    result_df = query(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
