"""Full warehouse rebuilds from zip archives or CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_finite
from reelrank.operators.keyed import first_per_key
from reelrank.operators.skew import lookup_join
from reelrank.plans.catalog import (
    catalog_rows,
    cluster_catalog,
    populate_warehouse,
    get_oversized_rows,
)
from reelrank.plans.loading import (
    Files,
    load_movies,
    load_ratings,
    read_movies_from_files,
    read_totals_from_files,
)
from reelrank.plans.search import Search, validate_pattern, search
from reelrank.plans.staging import staged_movies
from reelrank.plans.votes import merge_totals, compute_movie_scores
from reelrank.sources.archives import (
    MEMBER_FOLDER,
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    extract_members,
    read_member_records,
)
from reelrank.sources.csv_files import MOVIES_LAYOUT, RATINGS_LAYOUT
from reelrank.sources.export import CsvExport
from reelrank.sources.inputs import read_input
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import stored

ARCHIVE_ORDER = ("archive_id", "record_no")


def parse_archive_records(
    archives: DataFrame, member_folder: str = MEMBER_FOLDER
) -> DataFrame:
    """Extract and parse the movies and ratings members of every archive in one pass.

    Returns:
        (archive_id, record_no, member, reason, movie, vote). ``movie`` and ``vote`` are structs
        with the typed fields of a movies or ratings record. ``reason`` holds the record-level or
        member-level error, and is null for valid records.
    """
    line_text = F.col("line_text")
    is_movie = F.col("member") == MOVIES_MEMBER
    parse_error = F.when(is_movie, MOVIES_LAYOUT.fault(line_text)).otherwise(
        RATINGS_LAYOUT.fault(line_text)
    )
    is_valid = F.col("reason").isNull()
    records = (
        read_member_records(archives, member_folder)
        .withColumn("reason", F.coalesce("problem", parse_error))
        .withColumn(
            "movie", F.when(is_valid & is_movie, MOVIES_LAYOUT.split(line_text))
        )
        .withColumn(
            "vote", F.when(is_valid & ~is_movie, RATINGS_LAYOUT.split(line_text))
        )
    )
    return records.select(
        *ARCHIVE_ORDER,
        "member",
        "reason",
        F.struct(*MOVIES_LAYOUT.values(F.col("movie"))).alias("movie"),
        F.struct(*RATINGS_LAYOUT.values(F.col("vote"))).alias("vote"),
    )


def read_archive_contents(
    warehouse: Warehouse, archives: DataFrame, member_folder: str = MEMBER_FOLDER
) -> tuple[DataFrame, DataFrame]:
    """Read staged movies and per-movie vote totals from (archive_id, zip_bytes) rows.

    An archive that is corrupt, is missing a member or contains an invalid record is skipped
    entirely and reported in ``quarantine/skipped_archives`` with its first error. Archives are
    extracted only once, and votes are aggregated before anything is materialized.
    """
    is_movie = F.col("member") == MOVIES_MEMBER
    is_invalid = F.col("reason").isNotNull()
    record_no = F.when(is_movie | is_invalid, F.col("record_no")).alias("record_no")
    rating = F.when(is_finite("vote.rating"), F.col("vote.rating"))
    aggregated = stored(
        parse_archive_records(archives, member_folder)
        .groupBy("archive_id", record_no, "member", "reason", "movie", "vote.movie_id")
        .agg(F.count(rating).alias("n_votes"), F.sum(rating).alias("rating_sum"))
    )
    errors = aggregated.filter(is_invalid).select(*ARCHIVE_ORDER, "member", "reason")
    first_errors = first_per_key(errors, ["archive_id"], ["member", "record_no"])
    skipped = warehouse.set_aside("skipped_archives", first_errors)

    valid_rows = lookup_join(
        aggregated, skipped.select("archive_id"), ["archive_id"], "left_anti"
    )
    movies = staged_movies(
        valid_rows.filter(is_movie).select(*ARCHIVE_ORDER, "movie.*"), ARCHIVE_ORDER
    )
    return movies, merge_totals(valid_rows.filter(F.col("n_votes") > 0), "movie_id")


def rebuild_warehouse(
    warehouse: Warehouse, archives: DataFrame, member_folder: str = MEMBER_FOLDER
) -> None:
    """Rebuild the staging and serving tables from ``read_archive_contents`` and register them."""
    movies, totals = read_archive_contents(warehouse, archives, member_folder)
    populate_warehouse(warehouse, movies, compute_movie_scores(totals))
    warehouse.register()


def search_warehouse(
    warehouse: Warehouse,
    query: Search = Search(),
    rebuild_from: DataFrame | None = None,
    member_folder: str = MEMBER_FOLDER,
) -> DataFrame:
    """Search the stored serving table, rebuilding it first if archives are provided."""
    validate_pattern(warehouse.spark, query.pattern)
    if rebuild_from is not None:
        rebuild_warehouse(warehouse, rebuild_from, member_folder)
    return search(warehouse.built_catalog(), query)


class ResumableRebuild:
    """A rebuild from CSV files that can be interrupted at any point and resumed.

    Each stage ends with one atomic table write tagged with ``run_id``, and that tag serves as the
    stage's completion marker. Reusing an id resumes that run; a new id rebuilds from scratch.
    Readers see the previous catalog until the last stage commits.
    """

    def __init__(self, warehouse: Warehouse, run_id: str, multi_line: bool = False):
        if not run_id:
            raise ValueError("a run needs an id")
        self.warehouse = warehouse
        self.run_id = run_id
        self.multi_line = multi_line
        self._targets = {
            "movies": warehouse.movies,
            "means": warehouse.means,
            "catalog": warehouse.catalog,
        }

    def finished_stages(self) -> list[str]:
        """Return the stages (``movies``, ``means``, ``catalog``) that this run has completed."""
        return [
            stage
            for stage, table in self._targets.items()
            if table.versions(self.run_id)
        ]

    def run(
        self, movie_files: Files, rating_files: Files, stop_after: str | None = None
    ) -> None:
        """Run the remaining stages, up to and including ``stop_after`` if it is set."""
        if stop_after not in (None, *self._targets):
            raise ValueError(f"no such stage: {stop_after!r}")
        csv_options = {"multi_line": self.multi_line}
        stage_builders = {
            "movies": lambda: read_movies_from_files(
                self.warehouse, movie_files, **csv_options
            ),
            "means": lambda: compute_movie_scores(
                read_totals_from_files(self.warehouse, rating_files, **csv_options)
            ),
            "catalog": self._catalog,
        }
        finished = self.finished_stages()
        for stage, table in self._targets.items():
            if stage not in finished:
                table.replace(stage_builders[stage](), self.run_id)
            if stage == stop_after:
                return
        self.warehouse.register()

    def _catalog(self) -> DataFrame:
        """Build the catalog from this run's staging versions, ignoring other runs' later writes."""
        movies = self.warehouse.movies.written_as(self.run_id)
        means = self.warehouse.means.written_as(self.run_id)
        self.warehouse.set_aside("too_wide", get_oversized_rows(movies, means))
        return cluster_catalog(catalog_rows(movies, means))


def rebuild_and_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: Search = Search(n=3),
    rebuild: bool = True,
) -> DataFrame:
    """Rebuild the warehouse from the downloaded archives, then list the top movies per genre.

    Valid archives are combined into one dataset, keeping the first record per movie id. Invalid
    archives are skipped entirely. If ``rebuild`` is false, the existing catalog in ``output_dir``
    is searched.

    Writes both staging tables, ``serving/catalog``, ``quarantine/skipped_archives`` and the result
    as CSV in ``exports/search_result``. Registers the tables and routines in the Spark catalog.
    Returns (row_no, genre, title, year, rating).
    """
    warehouse = Warehouse(spark, output_dir)
    archives = read_input(spark, data_dir, "dataset_archives") if rebuild else None
    result = search_warehouse(warehouse, query, archives)
    CsvExport(spark, warehouse.path("exports/search_result")).write(result)
    return result


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each archive's movies and ratings files for loaders that read plain CSV.

    A member's ``status`` is ``ok``, ``missing`` or ``unreadable``. A corrupt archive does not block
    the others. File contents are not validated. A rerun overwrites the files.

    Writes ``landing/<archive_id>/<member>`` and ``reports/archive_manifest``.
    Returns (archive_id, member, status, n_bytes, sha256).
    """
    warehouse = Warehouse(spark, output_dir)
    archives = read_input(spark, data_dir, "dataset_archives")
    manifest = extract_members(archives, warehouse.path("landing"))
    return warehouse.publish("reports/archive_manifest", manifest)


def load_unpacked_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Extract the archives and load their CSV files, in which quoted titles may span lines.

    Each file is accepted or rejected as a whole, independently of the other file in its archive.
    The first record per id is kept, ordered by archive id and then position. Ids that are already
    staged are skipped, so the load is idempotent.

    Writes the outputs of ``unpack_archives``, both staging tables and the rejected-file reports.
    Returns (movie_id, title, genres, rating) for every id in either table.
    """
    warehouse = Warehouse(spark, output_dir)
    extracted = unpack_archives(spark, data_dir, warehouse.folder).filter(
        F.col("status") == "ok"
    )
    path = F.concat_ws("/", F.lit(warehouse.path("landing")), "archive_id", "member")
    for member, load in ((MOVIES_MEMBER, load_movies), (RATINGS_MEMBER, load_ratings)):
        files = extracted.filter(F.col("member") == member).select("archive_id", path)
        load(warehouse, files.toDF("file_no", "file_name"), multi_line=multi_line)
    return warehouse.movies.read().join(warehouse.means.read(), "movie_id", "full")


def resume_stopped_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = "first",
    pause_after: str = "movies",
) -> DataFrame:
    """Exercise failure recovery by interrupting and resuming a rebuild from the input CSV files.

    The first attempt stops after the ``pause_after`` stage. The second recovers its state solely
    from the table versions tagged with ``run_id``, skips the completed stages and publishes the
    serving table atomically.

    Writes both staging tables, ``serving/catalog`` and the rejected-file reports.
    Returns (movie_id, title, year, genre, genre_key, rating), identical to an uninterrupted run.
    """
    warehouse = Warehouse(spark, output_dir)
    files = [
        read_input(spark, data_dir, table) for table in ("movie_lines", "rating_lines")
    ]
    ResumableRebuild(warehouse, run_id).run(*files, stop_after=pause_after)
    ResumableRebuild(warehouse, run_id).run(*files)
    return warehouse.catalog.read()
