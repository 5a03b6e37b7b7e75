"""Command-line interface. Each job and named query is a subcommand with options derived from its signature."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from cylmart import commands
from cylmart.functions.dates import Month
from cylmart.session import build_session

QUERY_PACKAGES = (
    "landing",
    "orders",
    "complaints",
    "warehouse",
    "exports",
    "reports",
    "audits",
    "models",
    "streaming",
)
MAX_DISPLAY_ROWS = 20

# Maps each parameter type to the function that parses its command-line value.
_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Month: Month.parse,
}


def get_available_commands() -> dict[str, Callable]:
    """Return the jobs in `commands` and the named queries in each package's `queries` module."""
    return discover_commands(
        commands,
        *(import_module(f"cylmart.{package}.queries") for package in QUERY_PACKAGES),
    )


def discover_commands(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules`, keyed by kebab-case name."""
    return {
        name.replace("_", "-"): member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_options(parser: ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    _, *parameters = signature.parameters.values()
    for parameter in parameters:
        parameter_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        is_required = parameter.default is parameter.empty
        # An optional run date defaults to None (today) on the command line, matching the scheduled jobs.
        default = None if parameter.annotation == date | None else parameter.default
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_ARGUMENT_PARSERS[parameter_type],
            required=is_required,
            default=default,
            help=None if is_required or default is None else "default: %(default)s",
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save",
            help=f"write all rows to this new Parquet folder instead of showing {MAX_DISPLAY_ROWS}",
        )


def build_parser(offered: Mapping[str, Callable] | None = None) -> ArgumentParser:
    parser = ArgumentParser(
        "cylmart", description="Dates are written yyyy-MM-dd, and months yyyy-MM."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in (offered or get_available_commands()).items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cylmart").setLevel(logging.INFO)
    result = command(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
