"""Option groups shared by several CLI commands."""

import dataclasses
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from reelrank.plans.search import Search
from reelrank.sources.database import Database

# Read from the environment to keep the password out of the process list and shell history.
PASSWORD_ENV_VAR = "REELRANK_DB_PASSWORD"

ParserFactory = Callable[..., ArgumentParser]


def add_search_options(parser: ArgumentParser, defaults: Search = Search()) -> None:
    """Add one option for each field of a ``Search``."""
    parser.add_argument("-n", type=int, help="hits per genre")
    parser.add_argument(
        "--pattern", help="case-sensitive Java regular expression for the title"
    )
    parser.add_argument("--year-from", type=int, help="earliest release year")
    parser.add_argument("--year-to", type=int, help="latest release year")
    parser.add_argument("--genres", help="genres joined by '|'; empty means all")
    parser.set_defaults(**dataclasses.asdict(defaults))


def search_from_options(options: Namespace) -> Search:
    """Build a ``Search`` from the parsed options."""
    return Search(
        *[getattr(options, field.name) for field in dataclasses.fields(Search)]
    )


def add_database_options(parser: ArgumentParser, required: bool = False) -> None:
    """Add the JDBC connection options."""
    parser.add_argument("--url", required=required, help="JDBC address of the database")
    parser.add_argument("--user", help=f"its password is read from ${PASSWORD_ENV_VAR}")
    parser.add_argument(
        "--connections", type=int, default=4, help="how many to use at once"
    )


def database_from_options(spark: SparkSession, options: Namespace) -> Database | None:
    """Build a ``Database`` from the parsed options, or return None if no URL is set."""
    if not options.url:
        return None
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {key: value for key, value in credentials.items() if value is not None}
    return Database(spark, options.url, options.connections, properties)
