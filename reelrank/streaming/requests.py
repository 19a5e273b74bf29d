"""Streaming job that answers search requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans.catalog import read_catalog
from reelrank.searches.best_hits import BestHitFinder
from reelrank.searches.matching import has_invalid_pattern, normalize_searches
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming.runner import StreamJob

_ANSWERS_SCHEMA = "request_id BIGINT, status STRING, movie_id BIGINT, title STRING, year SMALLINT, rating FLOAT"


class BestHitAnswers(StreamJob):
    """Answer each request id once with the top matching movie from a static ``catalog``.

    Streaming state holds the requests already answered. Deduplication uses an aggregation rather
    than ``dropDuplicates``, which would shuffle all duplicates of a request to one task.
    """

    name = "best_hits"
    inputs = ("search_log",)
    keeps_state = True

    def __init__(self, warehouse: Warehouse, catalog: DataFrame):
        super().__init__(warehouse)
        self.answers = self.table("answers", _ANSWERS_SCHEMA)
        self.invalid = self.table(
            "invalid_requests", "request_id BIGINT, title_regex STRING"
        )
        self._finder = BestHitFinder(catalog)

    def transform(self, requests: DataFrame) -> DataFrame:
        requests = requests.drop("requested_at")
        # In a stream, current_timestamp() is the batch timestamp and is stable across replays.
        grouped = requests.withColumn("seen_at", F.current_timestamp()).groupBy(
            *requests.columns
        )
        deduplicated = grouped.agg(
            (F.min("seen_at") == F.max("seen_at")).alias("is_new")
        )
        return normalize_searches(deduplicated.filter("is_new").drop("is_new"))

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.invalid.append(batch.filter(has_invalid_pattern()), label)
        self.answers.append(self._finder.answer(batch), label)

    def read(self) -> DataFrame:
        return self.answers.read()


def stream_search_best_hit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Answer each incoming search request exactly once with its top matching movie.

    ``status`` is ``invalid`` if the pattern does not compile, and otherwise ``empty`` or ``ok``.
    An invalid pattern does not fail the stream.

    Writes ``answers`` and ``invalid_requests`` in ``streams/best_hits``.
    Returns (request_id, status, movie_id, title, year, rating).
    """
    job = BestHitAnswers(Warehouse(spark, output_dir), read_catalog(spark, data_dir))
    return job.run(data_dir, every)
