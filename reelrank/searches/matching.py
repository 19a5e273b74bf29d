"""Match many searches against the catalog without a cross join.

Work is shared at three levels. Titles are tested once per distinct pattern. Matches are aggregated
by pattern, genre and year, which is enough to evaluate any year range. Searches that apply the same
filter to a genre are then evaluated once.

A *block* is the part of one search's results that belongs to one genre: the top-ranked matches of
a pattern in that genre within a year range.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelrank.functions.text import fold, split_genres, is_valid_pattern
from reelrank.operators.ordered import running_sum, scan_groups, top_n
from reelrank.operators.skew import lookup_join
from reelrank.session import rows_per_task, get_shuffle_partitions
from reelrank.sources.tables import FolderTable
from reelrank.workspace import (
    checkpointed,
    iter_row_batches,
    materialize_with_metrics,
    new_scratch_path,
    stored,
)

PATTERN_GENRE_KEYS = ["pattern", "genre_key"]
PATTERN_GENRE_YEAR_KEYS = [*PATTERN_GENRE_KEYS, "year"]
BLOCK_FILTER_KEYS = [*PATTERN_GENRE_KEYS, "year_from", "year_to"]
SEARCH_PARAM_COLUMNS = ["pattern", "year_from", "year_to", "genres", "top_n"]

PATTERNS_PER_SCAN = 256
# A filter with this top_n has at most about half a million candidates.
MAX_SINGLE_TASK_TOP_N = 1000

# Candidates include string columns, so each counts as this many rows toward the per-task limit.
_ROWS_PER_CANDIDATE = 4
_REQUEST_JOIN_KEYS = ["pattern", "asked_for"]
# Wildcard key for searches with no genre list. No genre key can equal it: it is the list delimiter.
_ALL_GENRES_KEY = "|"
_UNLIMITED = 2**63 - 1
_FIRST_YEAR, _LAST_YEAR = 0, 9999


def normalize_searches(searches: DataFrame) -> DataFrame:
    """Replace null search parameters with match-all defaults so they can be used as join keys.

    Adds ``pattern``, which is null if ``title_regex`` is invalid, so such a search never joins.
    """
    regex = F.coalesce("title_regex", F.lit(""))
    return searches.withColumns(
        {
            "pattern": F.when(is_valid_pattern(regex), regex),
            "year_from": F.greatest("year_from", F.lit(_FIRST_YEAR)),
            "year_to": F.least("year_to", F.lit(_LAST_YEAR)),
            "genres": F.coalesce("genres", F.lit("")),
            "top_n": F.greatest(F.coalesce("top_n", F.lit(_UNLIMITED)), F.lit(0)),
        }
    )


def build_unfiltered_searches(patterns: DataFrame) -> DataFrame:
    """Build one search per ``pattern`` that covers all years and genres."""
    default_params = {"year_from": _FIRST_YEAR, "year_to": _LAST_YEAR, "genres": ""}
    return patterns.withColumns(
        {name: F.lit(value) for name, value in default_params.items()}
    )


def has_invalid_pattern() -> Column:
    """Return whether a normalized search has a pattern that does not compile."""
    return F.col("pattern").isNull()


def group_catalog_by_movie(catalog: DataFrame) -> DataFrame:
    """Group catalog rows by movie so that each title is tested once per pattern."""
    return (
        catalog.groupBy("movie_id", "title", "year", "rating")
        .agg(F.collect_list(F.struct("genre", "genre_key")).alias("entries"))
        .withColumn("title_key", fold("title"))
    )


def match_patterns(
    movies: DataFrame, searches: DataFrame, patterns_per_scan: int = PATTERNS_PER_SCAN
) -> DataFrame:
    """Return the catalog rows of the grouped ``movies``, once per search ``pattern`` they match.

    Patterns are inlined in the plan as literals, ``patterns_per_scan`` at a time, so a task compiles
    each only once. A title is tested once per pattern, and only if its year and genres are in scope
    for that pattern's searches. Rows that no search requests may be omitted.
    """
    requested_genres = _explode_genre_lists(searches.filter(~has_invalid_pattern()))
    genre_mask = F.when(F.col("asked_for") == _ALL_GENRES_KEY, -1).otherwise(
        _genre_bitmask(F.col("asked_for"))
    )
    scopes = requested_genres.groupBy("pattern").agg(
        F.min("year_from"), F.max("year_to"), F.bit_or(genre_mask)
    )
    batches = iter_row_batches(scopes, patterns_per_scan)
    first_batch = next(batches, [])
    staging_table = None
    for batch in batches:
        # Materialize each additional batch to keep the plan small for any number of patterns.
        if staging_table is None:
            spark = movies.sparkSession
            movies = stored(movies)
            staging_table = FolderTable(spark, new_scratch_path(spark, "matches"))
        staging_table.append(_match_pattern_batch(movies, batch))
    return (
        _match_pattern_batch(movies, first_batch).union(staging_table.read())
        if staging_table
        else _match_pattern_batch(movies, first_batch)
    )


def _match_pattern_batch(movies: DataFrame, scopes: list[Row]) -> DataFrame:
    match_template = """if(year BETWEEN {1} AND {2} AND genre_bits & {3}L <> 0 AND title RLIKE {0},
                 named_struct('pattern', {0}, 'wanted', {3}L), NULL)"""
    match_exprs = [
        F.expr(match_template.format(f"string(X'{pattern.encode().hex()}')", *scope))
        for pattern, *scope in scopes
    ]
    genre_keys = F.col("entries.genre_key")
    genre_bits = F.aggregate(
        genre_keys, F.expr("0L"), lambda acc, key: acc.bitwiseOR(_genre_bitmask(key))
    )
    match_results = F.array(*match_exprs).cast(
        "array<struct<pattern: string, wanted: long>>"
    )
    evaluated_movies = movies.withColumn("genre_bits", genre_bits).withColumn(
        "outcomes", match_results
    )
    matched_movies = evaluated_movies.select(
        *movies.columns, F.inline(F.array_compact("outcomes"))
    )
    genre_rows = matched_movies.select("*", F.inline("entries"))
    is_requested_genre = (
        _genre_bitmask(F.col("genre_key")).bitwiseAND(F.col("wanted")) != 0
    )
    return genre_rows.filter(is_requested_genre).drop("entries", "wanted")


def _genre_bitmask(genre_key: Column) -> Column:
    """Hash a genre key to one of 64 bits, so any set of genres fits in a fixed-size bitmask."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.hash(genre_key).bitwiseAND(63)
    )


def match_sort_order() -> list[Column | str]:
    """Return the sort order used to rank the output of ``match_patterns``."""
    return [F.desc("rating"), F.desc("year"), "title_key", "movie_id", "genre"]


def summarize_by_year(matches: DataFrame, agg_expr: Column) -> DataFrame:
    """Compute the ``best`` rating, and ``agg_expr`` as ``value``, per pattern, genre and year."""
    return matches.groupBy(*PATTERN_GENRE_YEAR_KEYS).agg(
        F.max("rating").alias("best"), agg_expr.alias("value")
    )


def build_result_blocks(searches: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return one row per normalized search and block with at least one match.

    Search results list blocks by ``block_no``, then ``genre_key``. Each block gets a ``years``
    array: the ``summarize_by_year`` rows within its range, ordered by the rank of their best match.
    Years have four digits, which bounds the array size.
    """
    years = F.sort_array(F.collect_list(F.struct("best", "year", "value")), asc=False)
    genre_summaries = _expand_genre_join_keys(
        summaries.groupBy(*PATTERN_GENRE_KEYS).agg(years.alias("years"))
    )
    # Search rows are small but expensive to process, so partitions must not be coalesced by size.
    partitioned_searches = searches.repartition(
        get_shuffle_partitions(searches.sparkSession), *searches.columns
    )
    blocks = lookup_join(
        _explode_genre_lists(partitioned_searches), genre_summaries, _REQUEST_JOIN_KEYS
    ).drop("asked_for")

    def is_in_year_range(summary: Column) -> Column:
        return summary["year"].between(F.col("year_from"), F.col("year_to"))

    matched_blocks = blocks.filter(F.exists("years", is_in_year_range))
    return matched_blocks.withColumn("years", F.filter("years", is_in_year_range))


def count_block_matches(searches: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``build_result_blocks`` rows with ``n_matches``, and ``years`` as plain integers."""
    n_matches = F.aggregate(
        "years.value", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    blocks = build_result_blocks(searches, summarize_by_year(matches, F.count("*")))
    return blocks.withColumns(
        {"n_matches": n_matches, "years": _top_years(F.col("years.year"))}
    )


def is_truncated() -> Column:
    """Return whether a block from ``count_block_matches`` has more matches than its ``top_n``."""
    return F.col("top_n") < F.col("n_matches")


def get_top_matches(blocks: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the top matches of each distinct filter in ``blocks``, with their rank as ``place``.

    ``blocks`` comes from ``count_block_matches``. A filter's depth is the largest ``top_n`` it is
    used with. A match ranks below the better matches of its own year and the best match of every
    higher-ranked year. It is pruned if those already fill the block, so a top-N block compares at
    most N(N+1)/2 matches, regardless of its year range.

    The remaining *candidates* are ranked in the task that joins them to their filter. They are
    shuffled for ranking only if the filter's depth is too large for a single task.
    """
    depth = F.col("depth")
    fits_single_task = depth <= MAX_SINGLE_TASK_TOP_N
    years_at_max_depth = F.max_by(_top_years(F.col("years")), "top_n").alias("years")
    blocks_by_filter = blocks.groupBy(*BLOCK_FILTER_KEYS, "n_matches")
    filters, (max_depth, max_single_task_depth, n_candidates) = (
        materialize_with_metrics(
            blocks_by_filter.agg(F.max("top_n").alias("depth"), years_at_max_depth),
            deepest=F.zeroifnull(F.max(depth)),
            deepest_fitting=F.zeroifnull(F.max(F.when(fits_single_task, depth))),
            n_candidates=F.zeroifnull(
                F.sum(F.when(fits_single_task, _max_candidates()))
            ),
        )
    )
    top_by_year = top_n(
        matches, PATTERN_GENRE_YEAR_KEYS, match_sort_order(), max_depth, "year_place"
    )

    def rank_candidates(
        filter_matches: DataFrame, keys: list[str], n: int
    ) -> DataFrame:
        candidates = filter_matches.filter(
            F.col("year_place") + F.col("n_ahead") <= depth
        )
        # year_place already breaks the remaining ties, so titles need not be shuffled as sort keys.
        ranked_candidates = top_n(
            candidates, keys, [F.desc("rating"), F.desc("year"), "year_place"], n
        )
        top_candidates = ranked_candidates.filter(F.col("place") <= depth)
        return top_candidates.select(*matches.columns, "year_from", "year_to", "place")

    filter_matches = _join_filters_to_candidates(
        top_by_year, filters.filter(fits_single_task), n_candidates
    )
    top_matches = rank_candidates(
        filter_matches, ["filter_id", "task"], max_single_task_depth
    )
    if max_depth > max_single_task_depth:
        filter_matches = lookup_join(
            top_by_year,
            _explode_filter_years(filters.filter(~fits_single_task)),
            PATTERN_GENRE_YEAR_KEYS,
        )
        top_matches = top_matches.union(
            rank_candidates(filter_matches, BLOCK_FILTER_KEYS, max_depth)
        )
    return top_matches


def _join_filters_to_candidates(
    top_by_year: DataFrame, filters: DataFrame, n_candidates: int
) -> DataFrame:
    """Join each filter, keyed by ``filter_id``, to its years' top matches, partitioned by ``task``.

    Filters on the same pattern and genre share most of their candidates. Filters are therefore
    sorted and split into tasks with equal candidate counts, and each match is shuffled once per
    task that needs it.
    """
    spark = filters.sparkSession
    join_keys = [*PATTERN_GENRE_YEAR_KEYS, "task"]
    min_tasks = math.ceil(_ROWS_PER_CANDIDATE * n_candidates / rows_per_task(spark))
    n_tasks = max(min_tasks, get_shuffle_partitions(spark))
    # Every filter has at least one candidate, so the running total is also a unique filter ID.
    filters = scan_groups(
        filters, [], BLOCK_FILTER_KEYS, filter_id=running_sum(_max_candidates())
    )
    task_id = F.col("filter_id") / (n_candidates + 1) * n_tasks
    filters = checkpointed(filters.withColumn("task", task_id.cast("int")))

    max_year_rank = F.max(F.col("depth") - F.col("n_ahead")).alias("reach")
    task_routes = _explode_filter_years(filters).groupBy(*join_keys).agg(max_year_rank)
    routed_matches = lookup_join(
        top_by_year, task_routes, PATTERN_GENRE_YEAR_KEYS
    ).filter("year_place <= reach")
    routed_matches, filters = (
        df.repartitionById(n_tasks, F.col("task")) for df in (routed_matches, filters)
    )
    # A task has no more filter-year rows than candidates, which bounds the size of its hash table.
    return routed_matches.join(
        _explode_filter_years(filters).hint("shuffle_hash"), join_keys
    )


def _max_candidates() -> Column:
    """Return an upper bound on the number of matches that a filter compares."""
    n_years = F.size("years")
    return F.least(
        "n_matches", n_years * F.col("depth") - F.floor(n_years * (n_years - 1) / 2)
    )


def _explode_filter_years(filters: DataFrame) -> DataFrame:
    """Return one row per filter and ``year``, with ``n_ahead`` counting the higher-ranked years."""
    return filters.select("*", F.posexplode("years").alias("n_ahead", "year")).drop(
        "years"
    )


def _top_years(years: Column) -> Column:
    """Return a block's first ``top_n`` years, since lower-ranked years cannot contribute a hit."""
    return F.slice(years, 1, F.least("top_n", F.lit(_LAST_YEAR + 1)).cast("int"))


def _explode_genre_lists(searches: DataFrame) -> DataFrame:
    """Return one row per entry in a search's genre list, or one wildcard row if it has no list."""
    genre_names = F.posexplode(F.sort_array(split_genres("genres"))).alias(
        "block_no", "name"
    )
    join_key = F.when(F.col("genres") == "", _ALL_GENRES_KEY).otherwise(fold("name"))
    return (
        searches.select("*", genre_names).withColumn("asked_for", join_key).drop("name")
    )


def _expand_genre_join_keys(df: DataFrame) -> DataFrame:
    """Emit each row under two join keys: its ``genre_key`` and the all-genres wildcard."""
    return df.withColumn(
        "asked_for", F.explode(F.array("genre_key", F.lit(_ALL_GENRES_KEY)))
    )
