"""Run any of the built-in queries from the command line: ``python -m tillwright --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillwright.queries import (
    analysis,
    changes,
    integrity,
    learning,
    loads,
    prices,
    reports,
    sales,
    streams,
    totals,
)
from tillwright.session import build_session

_QUERY_MODULES = (
    loads,
    reports,
    totals,
    sales,
    changes,
    streams,
    prices,
    integrity,
    analysis,
    learning,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``tillwright.queries``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and a flag for each optional parameter."""
    parser = argparse.ArgumentParser(
        prog="tillwright", description="Sales data jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in get_all_queries().items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder with the input tables or feeds"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result there instead of showing it",
        )
        for param in inspect.signature(query).parameters.values():
            if param.name == "now":
                subparser.add_argument(
                    "--now",
                    type=datetime.fromisoformat,
                    help="the present time unless given",
                )
            elif param.default is not param.empty:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=param.default,
                    **_infer_argument_options(param.default)
                )
    return parser


def _infer_argument_options(default: object) -> dict:
    """Infer ``add_argument`` options from a parameter's default value."""
    if default is False:
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"nargs": "+"}
    if isinstance(default, datetime):
        return {"type": datetime.fromisoformat}
    return {} if default is None else {"type": type(default)}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    query = get_all_queries()[args.pop("query")]
    output_path = args.pop("save")
    result_df = query(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
