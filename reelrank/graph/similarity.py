"""Item-item similarity between movies, based on shared voters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import quantize_score
from reelrank.operators.cooccurrence import (
    to_matrix_entries,
    compute_audience_overlaps,
    symmetrize_pairs,
    compute_item_stats,
)
from reelrank.operators.minhash import find_likely_overlaps
from reelrank.operators.ordered import top_n
from reelrank.plans.votes import current_votes, get_rated_pairs, read_ratings
from reelrank.workspace import checkpointed, eager_shuffle_cleanup, stored


def find_similar_movies(votes: DataFrame, n: int, min_common: int) -> DataFrame:
    """Return each movie's ``n`` nearest neighbours by cosine similarity of ratings.

    Expects at most one vote per user and movie.
    """
    with eager_shuffle_cleanup(votes.sparkSession):
        entries = stored(to_matrix_entries(votes, "movie_id", F.col("rating")))
        item_stats = checkpointed(compute_item_stats(entries, with_crowds=True))
    movies = item_stats.filter("crowd IS NULL AND norm > 0").withColumn(
        "min_common", F.lit(min_common)
    )
    crowd_stats = item_stats.filter("crowd IS NOT NULL")
    pairs = compute_audience_overlaps(
        entries, movies.drop("crowd"), best=n, crowds=crowd_stats
    )
    neighbours = (pairs if n else symmetrize_pairs(pairs)).select(
        F.col("item_a").alias("movie_id"),
        F.col("item_b").alias("other_movie_id"),
        "n_common",
        F.col("cosine").alias("similarity"),
    )
    order = [quantize_score("similarity").desc(), "other_movie_id"]
    nearest = top_n(neighbours, ["movie_id"], order, n)
    return nearest.select(
        "movie_id", "place", "other_movie_id", "n_common", "similarity"
    )


def find_similar_audiences(
    rated_pairs: DataFrame, min_overlap: float, min_voters: int, exact: bool = False
) -> DataFrame:
    """Return movie pairs whose voter sets have a Jaccard similarity of at least ``min_overlap``.

    Expects distinct (user_id, movie_id) rows.
    """
    entries = to_matrix_entries(stored(rated_pairs), "movie_id")
    if exact:
        # Prune most pairs with a lower bound on shared voters: the number a movie would need even
        # when paired with the smallest eligible audience.
        audience_size = F.col("audience")
        min_size_sum = audience_size + F.greatest(
            audience_size * min_overlap, F.lit(min_voters)
        )
        min_common = F.greatest(
            F.ceil(min_size_sum * min_overlap / (1 + min_overlap) - 1e-6), F.lit(1)
        )
        movies = compute_item_stats(entries).filter(F.col("audience") >= min_voters)
        pairs = compute_audience_overlaps(
            entries, movies.withColumn("min_common", min_common)
        )
    else:
        pairs = find_likely_overlaps(entries, min_overlap, min_voters)
    jaccard = F.col("n_common") / (
        F.col("audience_a") + F.col("audience_b") - F.col("n_common")
    )
    return pairs.filter(jaccard >= min_overlap).select(
        F.col("item_a").alias("movie_id_a"),
        F.col("item_b").alias("movie_id_b"),
        "n_common",
        jaccard.alias("overlap"),
    )


def similar_movies_by_votes(
    spark: SparkSession, data_dir: str, n: int = 10, min_common: int = 3
) -> DataFrame:
    """Find the ``n`` most similarly rated movies for each movie, to display as related titles.

    ``similarity`` is the cosine similarity of the two movies' current votes over all users. A pair
    needs at least ``min_common`` users who voted on both.

    Returns (movie_id, place, other_movie_id, n_common, similarity).
    """
    return find_similar_movies(
        current_votes(read_ratings(spark, data_dir)), n, min_common
    )


def approx_similar_audiences(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.3, min_voters: int = 10
) -> DataFrame:
    """Find pairs of movies rated by largely the same accounts, such as one voting ring's targets.

    ``overlap`` is the Jaccard similarity of the two voter sets, for movies with at least
    ``min_voters`` voters. Reported values are exact, but candidate pairs come from MinHash, which
    misses about 1% of the pairs that only just reach ``min_overlap``.

    Returns (movie_id_a, movie_id_b, n_common, overlap).
    """
    return find_similar_audiences(
        get_rated_pairs(read_ratings(spark, data_dir)), min_overlap, min_voters
    )


def all_similar_audiences(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.3, min_voters: int = 10
) -> DataFrame:
    """Find every pair of movies rated by largely the same accounts, with no false negatives.

    This is the exact version of ``approx_similar_audiences`` and is much more expensive at scale.

    Returns (movie_id_a, movie_id_b, n_common, overlap).
    """
    rated_pairs = get_rated_pairs(read_ratings(spark, data_dir))
    return find_similar_audiences(rated_pairs, min_overlap, min_voters, exact=True)
