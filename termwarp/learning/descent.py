"""Distributed convex optimization for parameter tables too large for one machine.

Implements vector-free L-BFGS (Chen, Wang and Zhou, 2014). Each row stores its own components of
the ``basis`` vectors: the gradient, then the most recent steps, each followed by the corresponding
gradient difference. Only the dot products of these few vectors are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.plans.staging import checkpoint_with_metrics

HISTORY_SIZE = 5
# Armijo condition: a step is halved until it achieves this fraction of the predicted decrease.
SUFFICIENT_DECREASE = 1e-4
MAX_BACKTRACKS = 30

# Takes rows with ``term`` and ``weight``; returns the loss and the rows with a ``slope`` (gradient).
Objective = Callable[[DataFrame], tuple[float, DataFrame]]


def minimize(
    objective: Objective, initial_weights: DataFrame, tolerance: float
) -> DataFrame:
    """Return the ``weight`` of each ``term`` once the gradient norm is at most ``tolerance``."""
    loss, gradient_df = objective(initial_weights)
    state, gram = _stage_with_basis(gradient_df, "array(slope)", 1)
    while gram[0, 0] > tolerance**2:
        coeffs = _search_direction(gram)
        for _ in range(MAX_BACKTRACKS):
            new_loss, gradient_df = objective(_apply_step(state, coeffs))
            if new_loss <= loss + SUFFICIENT_DECREASE * (coeffs @ gram[0]):
                break
            coeffs /= 2
        else:
            raise ArithmeticError(
                f"no move lowers the objective; is {tolerance} too strict?"
            )
        loss = new_loss
        size = min(len(coeffs) + 2, 2 * HISTORY_SIZE + 1)
        basis_expr = (
            f"array(slope, move, slope - basis[0]) || slice(basis, 2, {size - 3})"
        )
        state, gram = _stage_with_basis(gradient_df, basis_expr, size)
    return state.select("term", "weight")


def _stage_with_basis(
    df: DataFrame, basis_expr: str, size: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the checkpointed weights with a new basis of ``size`` vectors, and its Gram matrix."""
    upper = np.triu_indices(size)
    sum_exprs = ", ".join(f"sum(basis[{i}] * basis[{j}])" for i, j in zip(*upper))
    state = df.selectExpr("term", "weight", f"{basis_expr} AS basis")
    checkpointed = checkpoint_with_metrics(
        state, products=F.expr(f"array({sum_exprs})")
    )
    gram = np.empty((size, size))
    gram[upper] = gram.T[upper] = checkpointed.facts["products"]
    return checkpointed.frame, gram


def _search_direction(gram: np.ndarray) -> np.ndarray:
    """Compute the search direction as basis coefficients, using the two-loop recursion."""
    coeffs, alphas = -np.eye(len(gram))[0], {}
    for i in range(1, len(gram), 2):
        alphas[i] = coeffs @ gram[i] / gram[i, i + 1]
        coeffs[i + 1] -= alphas[i]
    if alphas:
        coeffs *= gram[1, 2] / gram[2, 2]
    for i in reversed(alphas):
        coeffs[i] += alphas[i] - coeffs @ gram[i + 1] / gram[i, i + 1]
    return coeffs


def _apply_step(state: DataFrame, coeffs: np.ndarray) -> DataFrame:
    step = sum(F.col("basis")[i] * coeff for i, coeff in enumerate(coeffs.tolist()))
    return state.withColumn("move", step).withColumn(
        "weight", F.col("weight") + F.col("move")
    )
