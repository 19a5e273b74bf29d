"""Distributed solver for linear systems with one unknown per movie in a block-partitioned graph."""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle

from reelrank.graph.packed_graph import PackedGraph
from reelrank.operators.arrays import Columns

_MAX_ITERATIONS = 500

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_conjugate_gradient(
    graph: PackedGraph,
    system: RDD,
    message_fn: Callable[[Columns], np.ndarray],
    tolerance: float,
) -> RDD:
    """Solve a linear system by conjugate gradient with a Jacobi (diagonal) preconditioner.

    Each iteration takes one round of message passing from movies to users and back. The next
    residual's squared norm is expanded into sums that are known before the update, so a single
    aggregation per iteration gives both the step size (alpha) and the coefficient of the previous
    search direction (beta).

    Args:
        graph: The vote graph that couples the unknowns.
        system: The graph's movie blocks, with the right-hand side as ``residual``, the matrix's
            ``diagonal``, and ``own``. A movie's entry in the matrix-vector product is
            ``own * direction`` plus the sum of its messages.
        message_fn: Maps a block of votes, with their movie's ``direction``, to one value per vote.
        tolerance: Iteration stops when no preconditioned residual exceeds this in absolute value.

    Returns:
        The movie blocks with their ``solution``.
    """
    state = graph.cached(system.mapValues(_init_block))
    for _ in range(_MAX_ITERATIONS):
        state = graph.with_sums(
            state, lambda votes: {"echo": message_fn(votes)}, "direction"
        )
        state = state.mapValues(_add_matvec_product)
        block_stats = np.reshape(graph.end_step(state, _compute_partial_stats), (-1, 5))
        residual_norm_sq, curvature, cross_term, product_norm_sq = (
            block_stats[:, :4].sum(axis=0).tolist()
        )
        if curvature:
            alpha = residual_norm_sq / curvature
            beta = max(
                1
                - (2 * alpha * cross_term - alpha**2 * product_norm_sq)
                / residual_norm_sq,
                0.0,
            )
            state = state.mapValues(partial(_apply_step, step=alpha, kept=beta))
        if not curvature or block_stats[:, 4].max() <= tolerance:
            return state
    raise ArithmeticError(
        f"the solution did not settle in {_MAX_ITERATIONS} iterations"
    )


def _init_block(block: Columns) -> Columns:
    direction = block["residual"] / block["diagonal"]
    return block | {"solution": np.zeros(len(direction)), "direction": direction}


def _add_matvec_product(block: Columns) -> Columns:
    product = block["own"] * block["direction"] + block.pop("echo")
    return block | {"product": product}


def _compute_partial_stats(block: Columns) -> list[float]:
    """Return a block's four partial inner products and its max absolute preconditioned residual."""
    residual = block["residual"]
    diagonal = block["diagonal"]
    product = block["product"]
    return [
        np.sum(residual * residual / diagonal),
        np.sum(block["direction"] * product),
        np.sum(residual * product / diagonal),
        np.sum(product * product / diagonal),
        np.abs(residual / diagonal).max(initial=0.0),
    ]


def _apply_step(block: Columns, step: float, kept: float) -> Columns:
    residual = block["residual"] - step * block["product"]
    return block | {
        "solution": block["solution"] + step * block["direction"],
        "residual": residual,
        "direction": residual / block["diagonal"] + kept * block["direction"],
    }
