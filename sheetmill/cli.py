"""Run any job from the command line: python -m sheetmill JOB DATA_DIR [options]."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from sheetmill import plans
from sheetmill.session import build_session

Job = Callable[..., DataFrame]


def find_jobs(package: ModuleType = plans) -> dict[str, Job]:
    """Return the package's public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(package: ModuleType = plans) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each keyword argument of a supported type."""
    parser = argparse.ArgumentParser(prog="sheetmill", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(find_jobs(package).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, package: ModuleType = plans) -> None:
    """Run the job selected on the command line, and save or show its result."""
    options = vars(build_parser(package).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    output_dir = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sheetmill").setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.annotation == str | None:
        help_text = (
            f"default: {default}; an empty value means none" if default else None
        )
        parser.add_argument(
            flag, type=lambda text: text or None, default=default, help=help_text
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help=f"default: {default}",
        )
    elif isinstance(default, str | int | float):
        choices = get_args(parameter.annotation) or None
        parser.add_argument(
            flag,
            type=type(default),
            choices=choices,
            default=default,
            help=f"default: {default}",
        )
