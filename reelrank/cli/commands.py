"""The commands that fill, search and publish a warehouse, starting from ordinary files."""

import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.cli.options import (
    ParserFactory,
    add_database_options,
    add_search_options,
    database_from_options,
    search_from_options,
)
from reelrank.plans.catalog import write_serving
from reelrank.plans.loading import load_movies, load_ratings
from reelrank.plans.rebuild import ResumableRebuild, search_warehouse
from reelrank.plans.relational import load_staging, publish_catalog, search_database
from reelrank.sources.archives import MEMBER_FOLDER, read_zip_files
from reelrank.sources.export import HEADER, CsvExport, format_csv_line
from reelrank.sources.streams import stream_lines
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming.votes import RatingFileMeans


def search(spark: SparkSession, options: Namespace) -> None:
    """Print the best-rated movies of each genre as CSV. What is not given does not filter."""
    archives = (
        read_zip_files(spark, options.rebuild_from) if options.rebuild_from else None
    )
    warehouse = _get_warehouse(spark, options)
    result = search_warehouse(
        warehouse, search_from_options(options), archives, options.member_folder
    )
    _write_result(result, options.output)


def ask(spark: SparkSession, options: Namespace) -> None:
    """Like search, but in a database that the catalog was published to. It is only read."""
    _write_result(
        search_database(
            database_from_options(spark, options), search_from_options(options)
        ),
        options.output,
    )


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Replace the staging and serving tables with what CSV files hold."""
    run_id = options.run_id or uuid.uuid4().hex[:8]
    print(f"run id: {run_id}", flush=True)
    job = ResumableRebuild(_get_warehouse(spark, options), run_id, options.multi_line)
    job.run(options.movies, options.ratings)


def load(spark: SparkSession, options: Namespace) -> None:
    """Add CSV files to the staging tables, skipping the ids that are already there."""
    if not (options.movies or options.ratings):
        raise ValueError("give --movies, --ratings or both")
    warehouse = _get_warehouse(spark, options)
    if options.movies:
        load_movies(warehouse, options.movies, options.strict, options.multi_line)
    if options.ratings:
        load_ratings(warehouse, options.ratings, options.strict, options.multi_line)


def build(spark: SparkSession, options: Namespace) -> None:
    """Build the serving table from the staging tables as they are."""
    warehouse = _get_warehouse(spark, options)
    write_serving(warehouse, options.append, options.strict)
    warehouse.register()


def publish(spark: SparkSession, options: Namespace) -> None:
    """Copy the serving table, and if asked the staging tables, to a relational database."""
    warehouse = _get_warehouse(spark, options)
    database = database_from_options(spark, options)
    publish_catalog(database, warehouse.built_catalog())
    if options.staging:
        load_staging(database, warehouse.movies.read(), warehouse.means.read())


def watch(spark: SparkSession, options: Namespace) -> None:
    """Keep live means from the rating CSV files that arrive in a folder."""
    job = RatingFileMeans(_get_warehouse(spark, options))
    job.process(stream_lines(spark, options.ratings, batches=1), every=options.every)
    print(job.means.path)


def add_warehouse_commands(new_parser: ParserFactory) -> None:
    """Add this module's commands, each under its function's name and with its docstring as help."""

    def add(command: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        parser = new_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parser.add_argument(
            "warehouse", help="folder of the staging and serving tables"
        )
        parser.add_argument(
            "--name", help="start of the database names in Spark's catalog"
        )
        parser.set_defaults(command=command)
        return parser

    parser = add(search)
    add_search_options(parser)
    parser.add_argument(
        "--rebuild-from", metavar="PATH", help="first rebuild from these zip files"
    )
    parser.add_argument(
        "--member-folder", default=MEMBER_FOLDER, help="folder inside the zips"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write CSV files instead of printing"
    )

    parser = add(rebuild)
    _add_file_options(parser, required=True)
    parser.add_argument("--run-id", help="the id of a stopped run, to resume it")

    parser = add(load)
    _add_file_options(parser, required=False)
    parser.add_argument(
        "--strict", action="store_true", help="fail instead of rejecting a file"
    )

    parser = add(build)
    parser.add_argument(
        "--append", action="store_true", help="keep the rows already there"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a row that is too wide"
    )

    parser = add(publish)
    add_database_options(parser, required=True)
    parser.add_argument(
        "--staging", action="store_true", help="also load the staging tables"
    )

    parser = new_parser(ask.__name__, help=ask.__doc__, description=ask.__doc__)
    parser.set_defaults(command=ask)
    add_database_options(parser, required=True)
    add_search_options(parser)
    parser.add_argument(
        "--output", metavar="FOLDER", help="write CSV files instead of printing"
    )

    parser = add(watch)
    parser.add_argument(
        "--ratings", required=True, metavar="FOLDER", help="where files arrive"
    )
    parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )


def _add_file_options(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--movies", required=required, metavar="PATH", help="CSV file or folder"
    )
    parser.add_argument(
        "--ratings", required=required, metavar="PATH", help="CSV file or folder"
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="allow quoted line breaks"
    )


def _write_result(result: DataFrame, folder: str | None) -> None:
    if folder:
        CsvExport(result.sparkSession, folder).write(result)
        print(folder)
        return
    print(HEADER)
    for (line,) in result.select(format_csv_line()).toLocalIterator():
        print(line)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.name)
