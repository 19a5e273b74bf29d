"""Cold-start rating prediction for unrated movies, based on their title, year and genres."""

from datetime import UTC, datetime

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import decade_of
from reelrank.functions.ratings import MAX_RATING, MIN_RATING, clip_rating
from reelrank.functions.text import fold, tokenize_title
from reelrank.graph.packed_graph import PackedGraph
from reelrank.graph.solver import solve_conjugate_gradient
from reelrank.learning.evaluation import is_test_year, report, rmse
from reelrank.operators.arrays import Columns
from reelrank.plans.catalog import genre_entries, split_year
from reelrank.plans.staging import read_staged_means, read_staged_movies
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed

_MODEL_PATH = "models/unrated_movies"
# Terms are feature-hashed. Allocating several slots per term keeps hash collisions rare.
_SLOTS_PER_TERM, _MAX_SLOTS = 8, 1 << 22
# L2 penalty: shrinks each weight as if this many more movies had the term and an average rating.
_PRIOR_MOVIES = 30.0
# The intercept is the weight of an extra, unregularized feature that every movie has.
_INTERCEPT_INDEX = -1
_TOLERANCE = 1e-7


def add_feature_terms(movies: DataFrame) -> DataFrame:
    """Add a ``terms`` column with each movie's decade, genres and title tokens."""
    decade = F.array(F.concat(F.lit("decade:"), decade_of(F.col("year"))))
    genres = F.transform(
        genre_entries(), lambda genre: F.concat(F.lit("genre:"), fold(genre))
    )
    return movies.withColumn("terms", F.concat(decade, genres, tokenize_title("title")))


def fit_rating_model(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression of ``rating`` on the hashed terms of the training movies.

    Spark's built-in estimator collects a dense gradient on every iteration. Here the weights stay
    on the executors until convergence, and only those of observed features are collected, once.
    """
    (n_terms,) = (
        train_df.select(F.explode("terms")).agg(F.approx_count_distinct("col")).first()
    )
    n_slots = min(1 << (_SLOTS_PER_TERM * n_terms).bit_length(), _MAX_SLOTS)
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_slots, binary=True
    )
    hashed_df = hasher.transform(train_df).withColumn(
        "slots", F.unwrap_udt("features")["indices"]
    )
    sparse_weights = _fit_feature_weights(hashed_df).toArrow()
    weights = np.zeros(n_slots + 1)
    weights[sparse_weights["slot"].to_numpy()] = sparse_weights["weight"].to_numpy()
    return PipelineModel(
        [
            hasher,
            _build_linear_model(weights[:n_slots], float(weights[_INTERCEPT_INDEX])),
        ]
    )


def _fit_feature_weights(movies: DataFrame) -> DataFrame:
    """Solve the ridge regression on a bipartite movie-feature graph and return (slot, weight).

    Movies take the role of the graph's users, and feature slots take the role of its movies.
    """

    def add_diagonal(block: Columns) -> Columns:
        l2_penalty = np.where(block["movie_id"] == _INTERCEPT_INDEX, 0.0, _PRIOR_MOVIES)
        return block | {"own": l2_penalty, "diagonal": block["n_votes"] + l2_penalty}

    def sum_by_user(block: Columns) -> np.ndarray:
        return np.bincount(block["user"], block["direction"])[block["user"]]

    edges = movies.select(
        "movie_id", F.explode(F.array_append("slots", _INTERCEPT_INDEX)), "rating"
    )
    with PackedGraph(edges.toDF("user_id", "movie_id", "rating")) as graph:
        system = graph.with_sums(
            graph.movies, lambda block: {"residual": block["rating"]}
        )
        solution = solve_conjugate_gradient(
            graph, system.mapValues(add_diagonal), sum_by_user, _TOLERANCE
        )
        return graph.rows(solution, "movie_id INT, solution DOUBLE").toDF(
            "slot", "weight"
        )


def _build_linear_model(weights: np.ndarray, intercept: float) -> LinearRegressionModel:
    """Build a Spark model from fitted weights. Only the JVM constructor accepts them directly."""
    java_class = "org.apache.spark.ml.regression.LinearRegressionModel"
    uid = LinearRegression().uid
    java_model = LinearRegressionModel._new_java_obj(
        java_class, uid, Vectors.dense(weights), intercept
    )
    return LinearRegressionModel(java_model)


def predict_unrated_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict ratings for the movies excluded from the catalog because they have no votes.

    The model is trained on the titles, years and genres of rated movies. Rated movies from every
    fifth release year are held out, with ``role`` set to ``test``, to evaluate it against a
    mean-rating baseline. All other returned movies have the role ``unrated``.

    Writes ``metrics`` and ``pipeline/<timestamp>`` under ``models/unrated_movies``.
    Returns (movie_id, role, actual, predicted).
    """
    warehouse = Warehouse(spark, output_dir)
    means = read_staged_means(spark, data_dir)
    movies = split_year(read_staged_movies(spark, data_dir)).join(
        means, "movie_id", "left"
    )
    movies = checkpointed(add_feature_terms(movies))
    actual = F.col("rating")
    is_training = actual.isNotNull() & ~is_test_year()
    train_df = movies.filter(is_training)
    inference_df = movies.filter(~is_training)

    n_training, mean_rating = train_df.agg(F.count("*"), F.avg(actual)).first()
    if n_training:
        model = fit_rating_model(train_df)
        model.save(
            warehouse.path(
                f"{_MODEL_PATH}/pipeline/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            )
        )
        inference_df = model.transform(inference_df)
    else:
        mean_rating = (MIN_RATING + MAX_RATING) / 2
        inference_df = inference_df.withColumn("prediction", F.lit(mean_rating))

    predictions = inference_df.select(
        "movie_id",
        F.when(actual.isNull(), "unrated").otherwise("test").alias("role"),
        actual.alias("actual"),
        clip_rating(F.col("prediction")).alias("predicted"),
    )
    metrics = predictions.agg(
        F.count("actual").alias("n_test"),
        rmse(F.col("predicted"), F.col("actual")).alias("model_rmse"),
        rmse(mean_rating, F.col("actual")).alias("baseline_rmse"),
    )
    report(warehouse, _MODEL_PATH, metrics)
    return predictions
