"""Run jobs by name. A job's docstring is its help text, and its parameters are its CLI options."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelrank.cli.options import (
    ParserFactory,
    add_database_options,
    add_search_options,
    database_from_options,
    search_from_options,
)
from reelrank.sources.warehouse import Warehouse

JOB_PACKAGES = (
    "plans",
    "maintenance",
    "searches",
    "reports",
    "streaming",
    "graph",
    "learning",
    "inspection",
)

Job = Callable[..., DataFrame]


def discover_jobs(package_name: str) -> list[Job]:
    """Return a package's public functions that require only (spark, data_dir), except readers."""
    package = importlib.import_module(f"reelrank.{package_name}")
    module_infos = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    return [
        member
        for module in (importlib.import_module(info.name) for info in module_infos)
        for member in vars(module).values()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    ]


def format_job_list() -> str:
    """List every job with the first line of its docstring, grouped by package."""
    lines = []
    for package in JOB_PACKAGES:
        lines.append(f"{package}:")
        for job in discover_jobs(package):
            lines.append(f"  {job.__name__:31}{inspect.getdoc(job).splitlines()[0]}")
    return "\n".join(lines)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on a directory of input tables."""
    job_kwargs = {}
    for parameter in _get_optional_parameters(options.job):
        if parameter.name == "query":
            job_kwargs["query"] = search_from_options(options)
        elif parameter.name == "database":
            job_kwargs["database"] = database_from_options(spark, options)
        else:
            job_kwargs[parameter.name] = getattr(options, parameter.name)
    result = options.job(spark, options.data_dir, **job_kwargs)
    if options.output_dir:
        warehouse = Warehouse(spark, options.output_dir)
        result = warehouse.publish(f"results/{options.job.__name__}", result)
    result.show()


def add_run_command(add_parser: ParserFactory) -> None:
    """Register the ``run`` command, with one subcommand per job."""
    run_parser = add_parser("run", help=run.__doc__, description=run.__doc__)
    subparsers = run_parser.add_subparsers(
        required=True, metavar="JOB", help="a name that 'jobs' lists"
    )
    for package in JOB_PACKAGES:
        for job in discover_jobs(package):
            parser = subparsers.add_parser(
                job.__name__,
                description=inspect.getdoc(job),
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            parser.set_defaults(command=run, job=job)
            _add_job_options(parser, job)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--output-dir", help="warehouse folder for the job's tables and its result"
    )
    for parameter in _get_optional_parameters(job):
        if parameter.name == "query":
            add_search_options(parser, parameter.default)
        elif parameter.name == "database":
            add_database_options(parser)
        elif parameter.name != "output_dir":
            _add_parameter_option(parser, parameter)


def _add_parameter_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": datetime.fromisoformat if param_type is datetime else param_type
        }
    prefix = "-" if len(parameter.name) == 1 else "--"
    flag = prefix + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _get_optional_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith(
        ("_", "read_")
    )
