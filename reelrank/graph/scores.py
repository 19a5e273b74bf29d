"""Voter-dependent movie scores, computed iteratively over the user-movie graph."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import fold
from reelrank.graph.offsets import fit_bias_model
from reelrank.graph.packed_graph import PackedGraph, user_mean
from reelrank.operators.arrays import Columns
from reelrank.operators.blocks import combined, to_blocks
from reelrank.plans.catalog import read_listable_movies
from reelrank.plans.votes import get_current_likes, current_votes, read_ratings
from reelrank.workspace import checkpointed


def compute_reputation_scores(
    votes: DataFrame, passes: int = 5, error_floor: float = 0.25
) -> DataFrame:
    """Alternately update weighted movie means and user weights of ``1 / (error_floor + MSE)``."""

    def compute_weighted_votes(block: Columns) -> Columns:
        weight = 1 / (
            error_floor + user_mean(block, (block["rating"] - block["score"]) ** 2)
        )
        return {"total": block["rating"] * weight, "weight": weight}

    def compute_unweighted_means(block: Columns) -> Columns:
        mean = block.pop("total") / block["n_votes"]
        return block | {"plain_mean": mean, "score": mean}

    def compute_weighted_means(block: Columns) -> Columns:
        # Leave a single vote unweighted, since floating-point rounding could change its last digit.
        mean = block.pop("total") / block.pop("weight")
        return block | {
            "score": np.where(block["n_votes"] == 1, block["plain_mean"], mean)
        }

    with PackedGraph(votes.select("user_id", "movie_id", "rating")) as graph:
        totals = graph.with_sums(graph.movies, lambda block: {"total": block["rating"]})
        scores = totals.mapValues(compute_unweighted_means)
        for _ in range(passes - 1):
            graph.end_step(scores)
            scores = graph.with_sums(scores, compute_weighted_votes, "score").mapValues(
                compute_weighted_means
            )
        schema = "movie_id BIGINT, n_votes BIGINT, plain_mean DOUBLE, score DOUBLE"
        return graph.rows(scores, schema)


def personalized_pagerank(
    likes: DataFrame, seeds: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run a random walk on the user-movie graph of likes, restarting at the liked ``seeds``."""
    schema = "movie_id BIGINT, is_seed BOOLEAN, score DOUBLE"

    def flag_seeds(block: Columns, seed_block: Columns) -> Columns:
        return block | {"is_seed": np.isin(block["movie_id"], seed_block["movie_id"])}

    def with_score(block: Columns, score: np.ndarray) -> Columns:
        return block | {"score": score, "share": score / block["n_votes"]}

    def propagate_scores(block: Columns) -> Columns:
        return {"received": user_mean(block, block["share"])}

    def apply_restart(block: Columns) -> Columns:
        restart_prob = block["is_seed"] / n_seeds
        return with_score(
            block, damping * block.pop("received") + (1 - damping) * restart_prob
        )

    seeds, n_seeds = checkpointed(seeds.select("movie_id").dropna()), 0
    with PackedGraph(likes.select("user_id", "movie_id")) as graph:
        if graph.n_votes and not seeds.isEmpty():
            movies = combined(
                flag_seeds, graph.movies, to_blocks(seeds, "movie_id", graph.n_blocks)
            )
            n_seeds = sum(
                graph.end_step(movies, lambda block: int(block["is_seed"].sum()))
            )
        if not n_seeds:
            return likes.sparkSession.createDataFrame([], schema)
        scores = movies.mapValues(
            lambda block: with_score(block, block["is_seed"] / n_seeds)
        )
        for _ in range(steps):
            scores = graph.with_sums(scores, propagate_scores, "share").mapValues(
                apply_restart
            )
            graph.end_step(scores)
        return graph.rows(scores, schema)


def debiased_movie_scores(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Score movies after correcting for each voter's tendency to rate high or low.

    Each current vote is modelled as the global mean plus a user bias and a movie bias, with the
    biases regularized by ``penalty``. A movie's score is the global mean plus its bias.

    Returns (movie_id, n_votes, score).
    """
    bias_model = fit_bias_model(current_votes(read_ratings(spark, data_dir)), penalty)
    score = bias_model.mean + F.col("movie_offset")
    return bias_model.movies.select("movie_id", "n_votes", score.alias("score"))


def reputation_weighted_ratings(
    spark: SparkSession, data_dir: str, passes: int = 5
) -> DataFrame:
    """Average each movie's votes, down-weighting users who often disagree with the consensus.

    Movie scores and user weights are updated alternately for ``passes`` iterations, using current
    votes.

    Returns (movie_id, n_votes, plain_mean, score).
    """
    return compute_reputation_scores(
        current_votes(read_ratings(spark, data_dir)), passes
    )


def genre_audience_walk(
    spark: SparkSession, data_dir: str, genre: str = "Children"
) -> DataFrame:
    """Score movies of any genre by their affinity with the audience of ``genre``.

    Runs personalized PageRank seeded with the genre's liked movies. Scores propagate to the users
    who like those movies and then to the other movies they like, and sum to 1. The result is empty
    if there are no seeds.

    Returns (movie_id, is_seed, score) for every movie with at least one like.
    """
    movies = read_listable_movies(spark, data_dir)
    seeds = movies.filter(F.array_contains("genre_keys", fold(F.lit(genre))))
    return personalized_pagerank(
        get_current_likes(read_ratings(spark, data_dir)), seeds
    )
