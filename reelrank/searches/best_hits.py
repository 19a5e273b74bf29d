"""Find the top-ranked movie per request, for repeated request batches against one catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.skew import lookup_join
from reelrank.plans.catalog import rank_key
from reelrank.searches.matching import (
    SEARCH_PARAM_COLUMNS,
    build_result_blocks,
    has_invalid_pattern,
    match_patterns,
    group_catalog_by_movie,
    build_unfiltered_searches,
    summarize_by_year,
)
from reelrank.sources.tables import FolderTable
from reelrank.workspace import checkpointed, materialize_with_metrics, new_scratch_path


class BestHitFinder:
    """Caches the best match per genre and year for every pattern seen so far.

    The cache can serve any request with a known pattern, so the catalog is rescanned only for new
    patterns. It is scoped to the lifetime of this instance.
    """

    def __init__(self, catalog: DataFrame):
        spark = catalog.sparkSession
        self._movies = checkpointed(group_catalog_by_movie(catalog))
        self._patterns = FolderTable(
            spark, new_scratch_path(spark, "patterns"), "pattern STRING"
        )
        self._leaders = FolderTable(spark, new_scratch_path(spark, "leaders"))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Normalized requests as (request_id, status, movie_id, title, year, rating)."""
        self._learn_patterns(requests)
        searches = (
            requests.filter(F.col("top_n") > 0).select(*SEARCH_PARAM_COLUMNS).distinct()
        )
        blocks = build_result_blocks(searches, self._leaders.read())
        hits = blocks.groupBy(*SEARCH_PARAM_COLUMNS).agg(
            F.min(F.get("years.value", 0)).alias("best")
        )
        is_empty = F.col("best").isNull()
        status = (
            F.when(has_invalid_pattern(), "invalid")
            .when(is_empty, "empty")
            .otherwise("ok")
        )
        results = lookup_join(requests, hits, SEARCH_PARAM_COLUMNS, "left")
        return results.select("request_id", status.alias("status"), "best.*").drop(
            "rank"
        )

    def _learn_patterns(self, requests: DataFrame) -> None:
        requested_patterns = (
            requests.filter(~has_invalid_pattern()).select("pattern").distinct()
        )
        new_patterns = requested_patterns.join(
            self._patterns.read(), "pattern", "left_anti"
        )
        new_patterns, (n_new,) = materialize_with_metrics(
            new_patterns, n_new=F.count("*")
        )
        if self._leaders.exists() and not n_new:
            return
        matches = match_patterns(self._movies, build_unfiltered_searches(new_patterns))
        best_match = F.min(
            F.struct(rank_key().alias("rank"), "movie_id", "title", "year", "rating")
        )
        self._leaders.append(summarize_by_year(matches, best_match))
        self._patterns.append(new_patterns)
