"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from clickrank.jobs import (
    conversion,
    deliveries,
    evaluation,
    experiments,
    generations,
    preparation,
    profiling,
    releases,
    requests,
    samples,
    scoring,
    streams,
    training,
    vectors,
)

_MODULES = (
    conversion,
    deliveries,
    generations,
    profiling,
    preparation,
    samples,
    vectors,
    training,
    evaluation,
    experiments,
    releases,
    scoring,
    requests,
    streams,
)

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by command name."""
    return {
        _to_kebab_case(name): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="clickrank", description="Run a clickrank job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to", metavar="PATH", help="store the result as a new table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a job, then either write its result to Parquet or print the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    command, save_to, num_rows = (
        options.pop(name) for name in ("command", "save_to", "show")
    )
    spark = SparkSession.builder.appName(f"clickrank {command}").getOrCreate()
    result_df = discover_jobs(modules)[command](spark, **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(num_rows)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option based on the parameter's type annotation.

    Parameters that are not primitives or sequences of primitives can only be set from Python.
    """
    param_type = parameter.annotation
    default = parameter.default
    if default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": f"default: {default}"}
    if isinstance(param_type, UnionType):
        [param_type] = set(get_args(param_type)) - {NoneType}
    if get_origin(param_type) is Sequence:
        [param_type], kwargs["nargs"] = get_args(param_type), "+"
    flag = f"--{_to_kebab_case(parameter.name)}"
    if param_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif param_type in (str, int, float):
        parser.add_argument(flag, type=param_type, **kwargs)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
