"""Run a corpus job from the command line: ``python -m reelrank.llm JOB DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import queries
from reelrank.session import build_session


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the corpus jobs, keyed by name."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {name: job for name, job in functions if job.__module__ == queries.__name__}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and write its result as a new Parquet table."""
    parser = argparse.ArgumentParser(prog="python -m reelrank.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
