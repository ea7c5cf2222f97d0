"""Command-line interface. Each job in ``bankweave.commands`` is a subcommand, with one option per parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from bankweave import commands
from bankweave.catalog import discover_queries
from bankweave.session import build_session
from bankweave.sinks.files import write_table
from bankweave.workspace import temporary_results

_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "list[str]": {"nargs": "+"},
}


def build_job_parser(
    prog: str, jobs_module: ModuleType
) -> tuple[argparse.ArgumentParser, argparse.Action]:
    """Build a parser for the module's ``COMMANDS``. Also return its subparsers so callers can add more subcommands."""
    parser = argparse.ArgumentParser(
        prog=prog, description=jobs_module.__doc__.replace("``", "'")
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs_module.COMMANDS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        signature = inspect.signature(job)
        _, *parameters = signature.parameters.values()
        for parameter in parameters:
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None"), {}
            )
            job_parser.add_argument(
                f"--{parameter.name}",
                required=parameter.default is parameter.empty,
                **kwargs,
            )
        if signature.return_annotation == "DataFrame":
            job_parser.add_argument(
                "--result",
                help="store the resulting table here as Parquet instead of showing it",
            )
    return parser, subparsers


def main(argv: Sequence[str] | None = None) -> None:
    parser, subparsers = build_job_parser("bankweave", commands)
    subparsers.add_parser("list", help="List the queries.").set_defaults(job=None)
    args = parser.parse_args(argv)
    if args.job:
        run_job(**vars(args))
        return
    for name, query in discover_queries().items():
        print(f"{name:34}{query.__doc__.splitlines()[0]}")


def run_job(job: Callable, result: str | None = None, **job_kwargs) -> None:
    """Run the job and write its output to the ``result`` path, or print it if no path is given."""
    spark = build_session()
    with temporary_results(spark):
        job_output = job(spark, **job_kwargs)
        if result:
            write_table(job_output, result)
        elif isinstance(job_output, DataFrame):
            job_output.show(truncate=40)
        elif job_output:
            print(job_output)
