"""Per-movie vote totals, aggregated incrementally by batch so old votes are never rescanned."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import timestamp_literal, utc_year
from reelrank.functions.ratings import to_stored_rating
from reelrank.plans.votes import is_vote, mean_of_totals, read_ratings
from reelrank.sources.warehouse import Warehouse

_TOTALS_SCHEMA = "movie_id BIGINT, n_votes BIGINT, rating_sum DOUBLE, rating FLOAT, last_received_at TIMESTAMP"


class RatingTotals:
    """Stored rating totals. Each batch ID is committed with its votes for exactly-once processing.

    A batch (delivery) affects a large share of all movies, so each merge rewrites the whole table.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table("staging/rating_totals", _TOTALS_SCHEMA)

    def apply(self, batch_id: str, ratings: DataFrame) -> None:
        """Add the valid votes in ``ratings`` to the totals, unless the batch is already applied."""
        if not batch_id:
            raise ValueError("a delivery needs a name")
        increments = ratings.filter(is_vote()).select(
            "movie_id",
            F.lit(1).alias("n_votes"),
            F.col("rating").alias("rating_sum"),
            F.col("received_at").alias("last_received_at"),
        )
        merged = (
            increments.unionByName(self.read().drop("rating"))
            .groupBy("movie_id")
            .agg(
                F.sum("n_votes").alias("n_votes"),
                F.sum("rating_sum").alias("rating_sum"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        self._table.replace(
            merged.withColumn("rating", to_stored_rating(mean_of_totals())), batch_id
        )

    def applied_deliveries(self) -> list[str]:
        """Return the IDs of the applied batches, in commit order."""
        return [version.label for version in self._table.versions()]

    def read(self) -> DataFrame:
        """Return the totals, with one row per movie that has votes."""
        return self._table.read()


def split_deliveries_by_year(ratings: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split ratings into one named batch per UTC arrival year, using prunable range filters."""
    years = ratings.select(utc_year("received_at")).dropna().distinct().collect()
    batches = []
    for (year,) in sorted(years):
        start = timestamp_literal(datetime.min.replace(year))
        end = timestamp_literal(datetime.max.replace(year))
        batches.append(
            (str(year), ratings.filter(F.col("received_at").between(start, end)))
        )
    return batches


def refresh_rating_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each movie's mean rating batch by batch, without rescanning earlier votes.

    Each UTC arrival year is one batch, which is final once applied. The last batch is replayed to
    simulate a retry after a lost acknowledgement, and is skipped. The resulting means match those
    of a full rebuild.

    Writes ``staging/rating_totals``.
    Returns (movie_id, n_votes, rating_sum, rating, last_received_at).
    """
    totals = RatingTotals(Warehouse(spark, output_dir))
    batches = split_deliveries_by_year(read_ratings(spark, data_dir))
    for batch_id, ratings in batches + batches[-1:]:
        totals.apply(batch_id, ratings)
    return totals.read()
