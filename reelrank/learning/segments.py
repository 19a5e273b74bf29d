"""Segmentation of regular users by the genres of the movies they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.learning.evaluation import MIN_REGULAR_USER_VOTES
from reelrank.plans.catalog import read_listable_movies, with_genres_by_user
from reelrank.plans.votes import get_rated_pairs, read_ratings
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed, stored

# Distances to a centroid below this threshold are floating-point error from computing the mean.
_PROFILE_TOLERANCE = 1e-9


def compute_genre_shares(rated_pairs: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each regular user's ``n_movies`` rated and ``shares``, the fraction in each genre."""
    genre_counts = F.map_from_entries(F.collect_list(F.struct("genre_key", "count")))
    shares = F.transform_values("counts", lambda _, count: count / F.col("n_movies"))
    return (
        with_genres_by_user(stored(rated_pairs), movies)
        .select("user_id", F.posexplode("genre_keys").alias("position", "genre_key"))
        .groupBy("user_id", "genre_key")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("position") == 0).alias("n_first"),
        )
        .groupBy("user_id")
        .agg(F.sum("n_first").alias("n_movies"), genre_counts.alias("counts"))
        .filter(F.col("n_movies") >= MIN_REGULAR_USER_VOTES)
        .select("user_id", "n_movies", shares.alias("shares"))
    )


def assign_segments(
    users: DataFrame, k: int, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Cluster rows by their ``profile`` array using k-means.

    Returns the rows with ``segment`` and ``distance`` added, and the segments as (segment, n_users,
    center), where ``center`` is the centroid. No segment is empty as long as there are at least
    ``k`` distinct profiles.
    """
    assignments = _run_kmeans(users, k, seed)
    while True:
        segments = checkpointed(_compute_centroids(assignments))
        distances = assignments.join(F.broadcast(segments), "segment")
        distances = distances.withColumn(
            "distance", _euclidean_distance("profile", "center")
        )
        empty_ids = set(range(k)) - {
            row.segment for row in segments.select("segment").collect()
        }
        # K-means can leave a cluster empty. Reseed it with the profile farthest from its centroid.
        candidates = distances.filter(F.col("distance") > _PROFILE_TOLERANCE)
        farthest = (
            candidates.orderBy(F.desc("distance"), "profile").first()
            if empty_ids
            else None
        )
        if farthest is None:
            return distances.select(*users.columns, "segment", "distance"), segments
        new_segment = F.when(
            F.col("profile") == F.lit(farthest.profile), min(empty_ids)
        )
        assignments = assignments.withColumn(
            "segment", new_segment.otherwise(F.col("segment"))
        )


def _run_kmeans(users: DataFrame, k: int, seed: int) -> DataFrame:
    points = checkpointed(
        users.withColumn("features", array_to_vector(F.col("profile")))
    )
    if points.isEmpty():
        return points.withColumn("segment", F.lit(0))
    # Every iteration lowers the cost, so k-means always converges and needs no iteration limit.
    kmeans = KMeans(
        k=k, seed=seed, maxIter=2**31 - 1, tol=1e-3, predictionCol="segment"
    )
    return kmeans.fit(points).transform(points)


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    center = vector_to_array(Summarizer.mean(F.col("features")))
    return assignments.groupBy("segment").agg(
        F.count("*").alias("n_users"), center.alias("center")
    )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = F.zip_with(left_col, right_col, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def cluster_user_tastes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 6
) -> DataFrame:
    """Cluster regular users into ``k`` segments by the genres they rate, for targeting by taste.

    A regular user has rated at least five catalog movies. Their profile is the fraction of those
    movies in each genre. ``distance`` is the Euclidean distance from it to the segment's centroid.

    Writes each segment's size and centroid to ``models/taste_segments``.
    Returns (user_id, n_movies, segment, distance).
    """
    rated_pairs = get_rated_pairs(read_ratings(spark, data_dir))
    users = checkpointed(
        compute_genre_shares(rated_pairs, read_listable_movies(spark, data_dir))
    )
    genre_keys = users.select(F.explode(F.map_keys("shares")).alias("genre_key"))
    genres = checkpointed(
        genre_keys.select(F.sort_array(F.collect_set("genre_key")))
    ).scalar()
    profile = F.transform(
        "genres", lambda genre: F.zeroifnull(F.try_element_at("shares", genre))
    )
    profiles = users.withColumn("genres", genres).withColumn("profile", profile)

    assignments, segments = assign_segments(
        profiles.select("user_id", "n_movies", "profile"), k
    )
    labeled_segments = segments.withColumn(
        "center", F.map_from_arrays(genres, "center")
    )
    Warehouse(spark, output_dir).publish("models/taste_segments", labeled_segments)
    return assignments.drop("profile")
