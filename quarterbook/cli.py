"""Command-line interface: ``python -m quarterbook COMMAND DATA_DIR [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from typing import get_args

from quarterbook.catalog import Command, jobs, questions
from quarterbook.core.sizing import auto_scale_shuffles
from quarterbook.core.storage import MissingInputError, UnsafeOutputError, scratch_space
from quarterbook.session import build_session


def _add_command(subparsers, name: str, function: Command) -> None:
    """Register a function as a subcommand. Parameters with a default become options."""
    description = inspect.getdoc(function).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(function=function)
    subparser.add_argument("data_dir", help="the folder that holds the input tables")
    for parameter in list(inspect.signature(function).parameters.values())[2:]:
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=arg_type)
        elif Sequence[str] in get_args(parameter.annotation):
            subparser.add_argument(option, nargs="+", metavar="PATH")
        elif arg_type is bool:
            subparser.add_argument(option, action="store_true")
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            subparser.add_argument(
                option, type=arg_type, default=parameter.default, help=help_text
            )
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    subparser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )


def build_parser(
    program: str = "quarterbook", commands: Mapping[str, Command] | None = None
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        program, description="Run one job and show its result."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, function in (commands or jobs() | questions()).items():
        _add_command(subparsers, name, function)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one command. On an invalid path or value, print an error and return exit code 1."""
    options = vars((parser or build_parser()).parse_args(argv))
    function, save_path, show_limit, cores = map(
        options.pop, ("function", "save", "show", "local")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    spark = build_session(cores)
    with scratch_space(spark), auto_scale_shuffles(spark):
        try:
            result = function(spark, **options)
        except (MissingInputError, UnsafeOutputError, ValueError) as error:
            print(f"error: {error}", file=sys.stderr)
            return 1
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(show_limit, truncate=60)
    return 0
