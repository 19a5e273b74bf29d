"""CLI for managing and searching a warehouse, and for running jobs on a data directory."""

import argparse
import contextlib
import logging
import sys
from collections.abc import Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

import reelrank
from reelrank.cli.commands import add_warehouse_commands
from reelrank.cli.jobs import add_run_command, format_job_list
from reelrank.session import build_session

log = logging.getLogger("reelrank")

_LOG_FORMAT = "%(asctime)s %(levelname)s %(message)s"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        print(format_job_list())
        return 0
    logging.basicConfig(format=_LOG_FORMAT)
    log.setLevel(logging.INFO if options.verbose else logging.WARNING)
    try:
        with (
            _log_to_file(options.log_file)
            if options.log_file
            else contextlib.nullcontext()
        ):
            options.command(spark or build_session(), options)
    except (AnalysisException, OSError, Py4JJavaError, ValueError) as error:
        if options.verbose:
            raise
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        print(f"reelrank: {reason}", file=sys.stderr)
        return 1
    return 0


@contextlib.contextmanager
def _log_to_file(path: str) -> Iterator[None]:
    """Append log records to a file within the context, including the traceback on failure."""
    with contextlib.closing(logging.FileHandler(path, encoding="utf-8")) as handler:
        handler.setFormatter(logging.Formatter(_LOG_FORMAT))
        file_logger = logging.Logger(log.name)
        file_logger.addHandler(handler)
        log.addHandler(handler)
        try:
            yield
        except Exception:
            file_logger.exception("the command failed")
            raise
        finally:
            log.removeHandler(handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank", description=reelrank.__doc__)
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log writes and tracebacks"
    )
    parser.add_argument(
        "--log-file", metavar="FILE", help="also append warnings and errors to it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    add_warehouse_commands(subparsers.add_parser)
    add_run_command(subparsers.add_parser)
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.").set_defaults(
        command=None
    )
    return parser
