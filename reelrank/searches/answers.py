"""Compute the full result sets for a table of searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import shown_rating
from reelrank.operators.ordered import with_group_row_number
from reelrank.operators.skew import lookup_join
from reelrank.plans.catalog import read_catalog
from reelrank.searches.matching import (
    BLOCK_FILTER_KEYS,
    PATTERN_GENRE_KEYS,
    PATTERN_GENRE_YEAR_KEYS,
    count_block_matches,
    is_truncated,
    has_invalid_pattern,
    get_top_matches,
    match_sort_order,
    normalize_searches,
    match_patterns,
    group_catalog_by_movie,
)
from reelrank.sources.inputs import read_input
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed, stored


def answers(searches: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the result rows of each normalized search, numbered per ``search_id``.

    ``matches`` is the output of ``match_patterns`` for these searches. Untruncated blocks only need
    a join by year. Only blocks truncated by ``top_n`` need ranking before the final sort.
    """
    matches = stored(matches)
    blocks = checkpointed(
        count_block_matches(searches.filter(F.col("top_n") > 0), matches)
    )
    block_keys = ["search_id", "block_no"]

    truncated_blocks = blocks.filter(is_truncated())
    full_blocks = blocks.filter(~is_truncated())
    top_matches = get_top_matches(truncated_blocks, matches)
    ranked_hits = lookup_join(
        top_matches,
        truncated_blocks.select(*block_keys, *BLOCK_FILTER_KEYS, "top_n"),
        BLOCK_FILTER_KEYS,
    )
    full_block_years = full_blocks.select(
        *block_keys, *PATTERN_GENRE_KEYS, F.explode("years").alias("year")
    )
    full_hits = lookup_join(matches, full_block_years, PATTERN_GENRE_YEAR_KEYS)

    hits = full_hits.union(
        ranked_hits.filter(F.col("place") <= F.col("top_n")).select(*full_hits.columns)
    )
    sort_order = ["block_no", "genre_key", *match_sort_order()]
    numbered_hits = with_group_row_number(
        hits.drop("pattern"), ["search_id"], sort_order, "row_no"
    )
    rating = shown_rating(F.col("rating")).alias("rating")
    return numbered_hits.select(
        "search_id", "row_no", "movie_id", "genre", "title", "year", rating
    )


def answer_saved_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all saved searches in one job, instead of scanning the catalog once per search.

    Each search returns the same rows as if run individually. A search with an invalid pattern
    returns no rows and is quarantined without failing the job.

    Writes ``reports/search_answers`` and ``quarantine/invalid_searches``.
    Returns (search_id, row_no, movie_id, genre, title, year, rating).
    """
    warehouse = Warehouse(spark, output_dir)
    searches = checkpointed(
        normalize_searches(read_input(spark, data_dir, "saved_searches"))
    )
    invalid_searches = searches.filter(has_invalid_pattern()).select(
        "search_id", "title_regex"
    )
    warehouse.set_aside("invalid_searches", invalid_searches)
    matches = match_patterns(
        group_catalog_by_movie(read_catalog(spark, data_dir)), searches
    )
    return warehouse.publish("reports/search_answers", answers(searches, matches))
