"""Command-line interface: ``python -m civicframe {refresh,run,list}``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from civicframe import plans, streaming
from civicframe.plans.combined.refresh import JOBS, refresh, summarise_datasets
from civicframe.session import build_session
from civicframe.sources.formats import COMMA_CSV, SEMICOLON_CSV, replace_parquet

_WRITERS = {
    "parquet": replace_parquet,
    "csv": COMMA_CSV.write,
    "csv2": SEMICOLON_CSV.write,
}


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions that require only ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _numbers(text: str) -> list[int]:
    """Parse comma-separated integers and inclusive ranges, such as ``2015,2020-2023``."""
    ranges = (part.split("-") for part in text.split(","))
    return [
        number
        for bounds in ranges
        for number in range(int(bounds[0]), int(bounds[-1]) + 1)
    ]


_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    str: str,
    datetime: datetime.fromisoformat,
    Sequence[int]: _numbers,
    Sequence[str] | None: lambda text: text.split(","),
}


def _get_configurable_parameters(function: Callable) -> dict[str, object]:
    """Return the parameters that can be set from the command line, with their defaults."""
    _spark, _data_dir, *parameters = inspect.signature(function).parameters.values()
    defaults = {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.annotation in _ARGUMENT_PARSERS
    }
    return {
        name: f"{value[0]}-{value[-1]}" if isinstance(value, range) else value
        for name, value in defaults.items()
    }


def _refresh(arguments: argparse.Namespace) -> int:
    datasets, failures = refresh(
        build_session(arguments.master),
        arguments.input,
        arguments.output,
        arguments.jobs,
    )
    if datasets:
        summarise_datasets(datasets).show(truncate=False)
    return 1 if failures else 0


def _run(arguments: argparse.Namespace) -> int:
    query = discover_entry_points()[arguments.query]
    defaults = _get_configurable_parameters(query)
    signature_params = inspect.signature(query).parameters
    try:
        overrides = dict(setting.split("=", 1) for setting in arguments.set)
        kwargs = {
            name: _ARGUMENT_PARSERS[signature_params[name].annotation](text)
            for name, text in overrides.items()
        }
    except (KeyError, ValueError):
        raise SystemExit(
            f"Cannot set {arguments.set}; the query takes {defaults or 'no parameters'}."
        ) from None
    if "output_dir" in signature_params:
        kwargs["output_dir"] = arguments.output
    result_df = query(build_session(arguments.master), arguments.input, **kwargs)
    if arguments.output:
        _WRITERS[arguments.format](
            result_df, f"{arguments.output}/results/{arguments.query}"
        )
    else:
        result_df.show(truncate=40)
    return 0


def _list(_arguments: argparse.Namespace) -> int:
    lines = []
    for name, query in sorted(discover_entry_points().items()):
        defaults = "".join(
            f" [{parameter}={default}]"
            for parameter, default in _get_configurable_parameters(query).items()
        )
        lines += [
            f"{name}{defaults}\n",
            f"    {inspect.getdoc(query).splitlines()[0]}\n",
        ]
    sys.stdout.write("".join(lines))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="civicframe", description="Spark jobs for municipal open data."
    )
    commands = parser.add_subparsers(required=True)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="folder that holds the input tables"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit gives one")

    command = commands.add_parser(
        "refresh",
        parents=[common],
        help="publish the crime, waste and green-area datasets",
    )
    command.add_argument("--output", required=True, help="folder to publish into")
    command.add_argument(
        "--jobs", nargs="+", choices=list(JOBS), default=list(JOBS), help="default: all"
    )
    command.set_defaults(handler=_refresh)

    command = commands.add_parser("run", parents=[common], help="run one query")
    command.add_argument(
        "query",
        choices=sorted(discover_entry_points()),
        metavar="query",
        help="a name that 'list' shows",
    )
    command.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    command.add_argument(
        "--output",
        help="folder for the result and all that the query keeps; default: show rows",
    )
    command.add_argument(
        "--format",
        choices=list(_WRITERS),
        default="parquet",
        help="csv2: semicolons, decimal comma",
    )
    command.set_defaults(handler=_run)

    commands.add_parser(
        "list", help="show all queries and their parameters"
    ).set_defaults(handler=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.handler(arguments)
    except (AnalysisException, ValueError) as error:
        raise SystemExit(f"civicframe: {error}") from None
