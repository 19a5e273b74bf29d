"""User and movie biases, fitted to all votes by regularized least squares."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.graph.packed_graph import PackedGraph, user_mean
from reelrank.graph.solver import solve_conjugate_gradient
from reelrank.operators.arrays import Columns


@dataclass(frozen=True)
class BiasModel:
    """Baseline model that predicts a rating as ``mean + user_offset + movie_offset``."""

    mean: float
    users: DataFrame
    movies: DataFrame


def fit_bias_model(
    votes: DataFrame, penalty: float = 10.0, tolerance: float = 1e-8
) -> BiasModel:
    """Fit user and movie biases by least squares, with L2 regularization weighted by ``penalty``.

    Given the movie biases, each user bias is a damped mean. Eliminating the user biases leaves a
    linear system in the movie biases, solved by conjugate gradient until no bias would change by
    more than ``tolerance``. Alternating least squares would cost the same per iteration, but needs
    far more iterations when vote counts per user and movie are heavily skewed.
    """

    def compute_system_terms(block: Columns) -> Columns:
        centred = block["rating"] - mean
        user_weight = 1 / (np.bincount(block["user"]) + penalty)
        residual = centred - user_mean(block, centred, penalty)
        return {"shared": user_weight[block["user"]], "residual": residual}

    def with_diagonal(block: Columns) -> Columns:
        damped_count = block["n_votes"] + penalty
        user_weight_sum = block.pop("shared")
        return block | {"own": damped_count, "diagonal": damped_count - user_weight_sum}

    def compute_coupling_term(block: Columns) -> np.ndarray:
        return -user_mean(block, block["direction"], penalty)

    def compute_user_biases(block: Columns) -> Columns:
        residual_sums = np.bincount(
            block["user"], block["rating"] - mean - block["solution"]
        )
        biases = residual_sums / (np.bincount(block["user"]) + penalty)
        return {"user_id": block["user_id"], "user_offset": biases}

    with PackedGraph(votes.select("user_id", "movie_id", "rating")) as graph:
        mean = graph.votes.agg(F.avg("rating")).first()[0] or 0.0
        system = graph.with_sums(graph.movies, compute_system_terms).mapValues(
            with_diagonal
        )
        solution = solve_conjugate_gradient(
            graph, system, compute_coupling_term, tolerance
        )
        users = graph.votes_with(solution, "solution").mapValues(compute_user_biases)
        users = graph.rows(users, "user_id BIGINT, user_offset DOUBLE")
        movies = graph.rows(
            solution, "movie_id BIGINT, n_votes BIGINT, solution DOUBLE"
        )
    return BiasModel(mean, users, movies.withColumnRenamed("solution", "movie_offset"))
