"""Command-line interface: each job and query is a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from phaseband import plans, streaming
from phaseband.session import build_session
from phaseband.sources.tables import publish

MAX_DISPLAY_ROWS = 20

_OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime | None: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    dict | None: {"type": json.loads, "metavar": "JSON"},
}


def discover_commands(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Find functions that take a session and return a DataFrame, in all job modules by default."""
    return {
        name.replace("_", "-"): function
        for module in modules or _iter_job_modules()
        for name, function in inspect.getmembers(module, _is_command)
        if function.__module__ == module.__name__
    }


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each job and query."""
    parser = argparse.ArgumentParser(prog="phaseband", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.annotation in _OPTION_TYPES:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_OPTION_TYPES[parameter.annotation],
                )
        subparser.add_argument(
            "--result",
            help="publish the whole result here instead of showing its start",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = (),
) -> None:
    """Run one command, creating a Spark session if none is provided."""
    options = vars(build_parser(modules).parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("phaseband").setLevel(logging.INFO)
    result_df = function(spark or build_session(), **options)
    if output_path:
        publish(result_df, output_path)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if not module_info.name.endswith((".runner", "_sql")):
                yield import_module(module_info.name)


def _is_command(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    annotations = member.__annotations__
    return (
        annotations.get("spark") is SparkSession
        and annotations.get("return") is DataFrame
    )
