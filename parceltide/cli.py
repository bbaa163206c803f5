"""Command-line interface with a subcommand for each job and each public function in :mod:`parceltide.operations`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from parceltide import operations
from parceltide.operators.reconcile import GateFailed
from parceltide.plans import (
    analytics,
    faults,
    lateness,
    live,
    quality,
    reconciliation,
    store,
    transport,
    views,
)
from parceltide.session import session_builder
from parceltide.sources.replay import Slicing

logger = logging.getLogger(__name__)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = get_public_functions(
    views, transport, live, store, reconciliation, lateness, faults, quality, analytics
)
COMMANDS = get_public_functions(operations) | JOBS


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


def slicing(text: str) -> Slicing:
    """Parse ``SECONDS[,BYTES]`` into the arrival-time span and optional size limit of each replay batch."""
    span, _, max_bytes = text.partition(",")
    return Slicing(seconds(span), int(max_bytes) if max_bytes else None)


_ARG_PARSERS = {
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    timedelta: seconds,
    Slicing: slicing,
}


def _as_typed(value: object) -> str | None:
    """Format a default value in command-line syntax, or return None if its type is unsupported."""
    if isinstance(value, tuple):
        return " ".join(map(_as_typed, value))
    if isinstance(value, Slicing):
        return f"{_as_typed(value.span)}, as SECONDS[,BYTES] per release"
    if isinstance(value, timedelta):
        return f"{value.total_seconds():g}"
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%dT%H:%M}"
    return str(value) if isinstance(value, (int, float, str)) else None


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a function parameter as an option if it has a default, or as a positional argument otherwise."""
    type_hint = parameter.annotation
    flag = f"--{parameter.name.replace('_', '-')}"
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif type_hint is bool:
        parser.add_argument(flag, action="store_true")
    elif origin is typing.Literal:
        parser.add_argument(flag, choices=type_args, default=parameter.default)
    else:
        parser.add_argument(
            flag,
            type=_ARG_PARSERS.get(type_args[0] if type_args else type_hint, str),
            nargs="+" if origin is Sequence else None,
            default=parameter.default,
            help=(default_text := _as_typed(parameter.default))
            and f"default: {default_text}",
        )


def build_parser(
    functions: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, using its parameters as arguments and its docstring as help."""
    epilog = "Durations are in seconds. Times are ISO 8601, and UTC unless they have an offset."
    parser = argparse.ArgumentParser("parceltide", epilog=epilog)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        signature = inspect.signature(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring, epilog=epilog
        )
        subparser.set_defaults(function=function, save=None, show=0)
        for parameter in list(signature.parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write the whole result to this new Parquet folder",
            )
            subparser.add_argument(
                "--show",
                metavar="ROWS",
                type=int,
                default=20,
                help="else print this many rows",
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    functions: Mapping[str, Callable] = COMMANDS,
) -> int:
    """Run one command and return the exit status."""
    arguments = vars(build_parser(functions).parse_args(argv))
    function, output_path, show_rows = (
        arguments.pop(name) for name in ("function", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parceltide").setLevel(logging.INFO)
    try:
        result = function(spark or session_builder().getOrCreate(), **arguments)
    except GateFailed as error:
        logger.error("The gate failed: %s", error)
        return 1
    if output_path:
        result.write.parquet(output_path)
    elif show_rows:
        result.show(show_rows, truncate=60)
    return 0
