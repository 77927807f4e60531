"""Command-line interface. Each function in ``commands.COMMANDS`` is a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from voxcohort.commands import COMMANDS
from voxcohort.runtime import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "voxcohort", description="Spark jobs for cohort studies of recorded interviews."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _session, *parameters = inspect.signature(
        command, eval_str=True
    ).parameters.values()
    for parameter in parameters:
        origin = typing.get_origin(parameter.annotation)
        type_args = typing.get_args(parameter.annotation)
        if parameter.annotation is bool:
            kwargs = {"action": "store_true"}
        elif origin is typing.Literal:
            kwargs = {"choices": type_args}
        elif origin is Sequence:
            kwargs = {"type": type_args[0], "nargs": "+"}
        else:
            kwargs = {"type": type_args[0] if type_args else parameter.annotation}
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, in the given session or a new one, and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    n_rows = options.pop("show")
    command(spark or build_session(f"voxcohort {command.__name__}"), **options).show(
        n_rows, truncate=60
    )
