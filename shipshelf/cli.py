"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from shipshelf.session import build_session

JOB_PACKAGES = (
    "catalog",
    "changes",
    "plans",
    "results",
    "audit",
    "previews",
    "traces",
    "failures",
    "learning",
    "streaming",
)


def discover_jobs(
    subjects: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"shipshelf.{package}.jobs") for package in subjects]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(subjects: Sequence[str] = JOB_PACKAGES) -> argparse.ArgumentParser:
    """Build the argument parser. Strings are passed as is; numbers, booleans, lists and mappings are parsed as JSON."""
    parser = argparse.ArgumentParser(
        prog="shipshelf", description="Catalogue and delivery analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(subjects).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            is_string = parameter.annotation in (str, str | None)
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=str if is_string else json.loads,
                metavar="TEXT" if is_string else "JSON",
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the returned rows to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="otherwise print this many of them",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, subjects: Sequence[str] = JOB_PACKAGES
) -> None:
    options = vars(build_parser(subjects).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    num_rows = options.pop("show")
    df = discover_jobs(subjects)[job_name](
        build_session(f"shipshelf {job_name}"), **options
    )
    if result_path:
        df.write.parquet(result_path)
    else:
        df.show(num_rows, truncate=60)
