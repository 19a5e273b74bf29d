"""Merge multiple sources with overlapping movies and ratings into a single catalog."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.keyed import first_per_key
from reelrank.plans.catalog import catalog_rows, cluster_catalog, get_oversized_rows
from reelrank.plans.loading import read_movies_from_files, read_totals_from_files
from reelrank.plans.rebuild import read_archive_contents
from reelrank.plans.staging import read_staged_movies
from reelrank.plans.votes import (
    merge_totals,
    compute_movie_scores,
    read_ratings,
    compute_vote_totals,
)
from reelrank.sources.inputs import read_input
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import stored

# Maps each quarantine report to its source and the column that identifies the file or archive.
_REJECTION_REPORTS = {
    "movies_files": ("files", "file_name"),
    "ratings_files": ("files", "file_name"),
    "skipped_archives": ("archives", "archive_id"),
}


def merge_deliveries(
    sources: Mapping[str, tuple[DataFrame, DataFrame]],
) -> tuple[DataFrame, DataFrame]:
    """Merge (staged movies, vote totals) pairs, keyed by source name in order of precedence.

    Returns the deduplicated movies, each taken from the first ``source`` that contains it, and the
    result of ``compute_movie_scores`` over the votes from all sources.
    """
    tagged_movies = [
        movies.withColumns({"source": F.lit(name), "precedence": F.lit(precedence)})
        for precedence, (name, (movies, _)) in enumerate(sources.items())
    ]
    movies = first_per_key(
        reduce(DataFrame.unionByName, tagged_movies), ["movie_id"], ["precedence"]
    )
    totals = reduce(DataFrame.unionByName, [totals for _, totals in sources.values()])
    return movies.drop("precedence"), compute_movie_scores(
        merge_totals(totals, "movie_id")
    )


def consolidate_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a single serving table from the parsed rows, the CSV files and the archives.

    Each movie's entire record comes from the first of these sources that contains it, even if that
    record is ineligible for the catalog, and ``source`` identifies which one. Its rating is the
    mean of its votes across all three. The serving table's files include ``n_votes`` and ``source``
    in addition to the standard columns.

    Writes both staging tables, ``serving/catalog`` and ``reports/rejected_deliveries``.
    Returns (movie_id, title, year, genre, genre_key, rating, n_votes, source).
    """
    warehouse = Warehouse(spark, output_dir)
    sources = {
        "rows": (
            read_staged_movies(spark, data_dir),
            compute_vote_totals(read_ratings(spark, data_dir), "movie_id"),
        ),
        "files": (
            read_movies_from_files(
                warehouse, read_input(spark, data_dir, "movie_lines")
            ),
            read_totals_from_files(
                warehouse, read_input(spark, data_dir, "rating_lines")
            ),
        ),
        "archives": read_archive_contents(
            warehouse, read_input(spark, data_dir, "dataset_archives")
        ),
    }
    warehouse.publish("reports/rejected_deliveries", _read_rejections(warehouse))

    movies, scores = map(stored, merge_deliveries(sources))
    warehouse.movies.replace(movies)
    warehouse.means.replace(scores)
    warehouse.set_aside(
        "too_wide", get_oversized_rows(warehouse.movies.read(), warehouse.means.read())
    )
    scores = scores.select("movie_id", "rating", "n_votes")
    catalog = cluster_catalog(catalog_rows(movies, scores, keep=["source"]))
    return spark.read.parquet(
        warehouse.catalog.replace_files(catalog.write.format("parquet"))
    )


def _read_rejections(warehouse: Warehouse) -> DataFrame:
    reports = [
        warehouse.table(f"quarantine/{report}")
        .read()
        .select(F.lit(source), F.lit(report), F.col(id_col).cast("string"), "reason")
        for report, (source, id_col) in _REJECTION_REPORTS.items()
    ]
    return reduce(DataFrame.union, reports).toDF("source", "report", "name", "reason")
