"""Personalized rating prediction with a user and movie bias model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import clip_rating
from reelrank.graph.offsets import BiasModel, fit_bias_model
from reelrank.learning.evaluation import split_leave_last_out, report, rmse
from reelrank.operators.skew import lookup_join
from reelrank.plans.votes import current_votes, read_ratings
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed, stored

_MODEL_PATH = "models/user_ratings"
# Approximately the variance of a single vote divided by the variance of the biases.
_L2_PENALTY = 3.0
# Prediction error is about half a star, so the biases do not need a tighter tolerance.
_TOLERANCE = 0.02


def save_bias_model(warehouse: Warehouse, model: BiasModel) -> None:
    """Save the model as a single table so that all of its parameters are replaced together."""
    global_mean = warehouse.spark.range(1).select(
        F.lit("mean"), "id", F.lit(model.mean)
    )
    user_biases = model.users.select(F.lit("user"), "user_id", "user_offset")
    movie_biases = model.movies.select(F.lit("movie"), "movie_id", "movie_offset")
    model_df = (
        global_mean.union(user_biases).union(movie_biases).toDF("part", "id", "value")
    )
    warehouse.publish(f"{_MODEL_PATH}/offsets", model_df)


def load_bias_model(warehouse: Warehouse) -> BiasModel:
    """Load the model written by ``save_bias_model``."""
    model_df = warehouse.table(
        f"{_MODEL_PATH}/offsets", "part STRING, id BIGINT, value DOUBLE"
    ).read()
    global_mean, user_biases, movie_biases = (
        model_df.filter(F.col("part") == part).drop("part")
        for part in ("mean", "user", "movie")
    )
    return BiasModel(
        global_mean.first().value,
        user_biases.toDF("user_id", "user_offset"),
        movie_biases.toDF("movie_id", "movie_offset"),
    )


def predict_ratings(model: BiasModel, pairs: DataFrame) -> DataFrame:
    """Add ``predicted`` to (user_id, movie_id) rows. Unseen users and movies have zero bias."""
    joined_df = lookup_join(pairs, model.users, ["user_id"], "left")
    joined_df = lookup_join(joined_df, model.movies, ["movie_id"], "left")
    predicted = clip_rating(model.mean + F.col("user_offset") + F.col("movie_offset"))
    filled_df = joined_df.fillna(0.0, ["user_offset", "movie_offset"])
    return filled_df.select(*pairs.columns, predicted.alias("predicted"))


def predict_held_out_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model of each user's ratings and evaluate it against a movie-mean baseline.

    The model adds a user bias and a movie bias to the global mean. For each user with at least five
    votes, the latest vote is held out and predicted by the saved model. ``baseline`` is the movie's
    mean rating in the training set.

    Writes ``offsets`` and ``metrics`` under ``models/user_ratings``.
    Returns (user_id, movie_id, actual, baseline, predicted).
    """
    warehouse = Warehouse(spark, output_dir)
    train_df, holdout_df = split_leave_last_out(
        current_votes(read_ratings(spark, data_dir))
    )
    train_df = stored(train_df)
    save_bias_model(warehouse, fit_bias_model(train_df, _L2_PENALTY, _TOLERANCE))
    model = load_bias_model(warehouse)

    movie_means = train_df.groupBy("movie_id").agg(F.avg("rating").alias("baseline"))
    test_df = lookup_join(holdout_df, movie_means, ["movie_id"], "left").fillna(
        model.mean, ["baseline"]
    )
    test_df = test_df.select(
        "user_id", "movie_id", F.col("rating").alias("actual"), "baseline"
    )
    predictions = checkpointed(predict_ratings(model, test_df))
    metrics = predictions.agg(
        F.count("*").alias("n_held_out"),
        rmse(F.col("predicted"), F.col("actual")).alias("model_rmse"),
        rmse(F.col("baseline"), F.col("actual")).alias("baseline_rmse"),
    )
    report(warehouse, _MODEL_PATH, metrics)
    return predictions
