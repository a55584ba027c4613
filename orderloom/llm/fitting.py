"""Utilities for drawing bounded training samples and fitting small models to them."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_documents`` ids from ``labels`` (``doc_id``, ``label``).

    Ids are sampled by hash. Null ids, ids with conflicting labels, and labels other than 0 and 1 are excluded.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    consistent = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sampled = consistent.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return labelled.select("text", F.col("label").cast("int"))


@dataclass(frozen=True)
class Incidence:
    """A sparse matrix in coordinate (COO) format, with ``entries`` (default 1) at (``rows``, ``columns``)."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]
    entries: np.ndarray | float = 1.0

    def transposed(self) -> "Incidence":
        return Incidence(self.columns, self.rows, self.shape[::-1], self.entries)

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        if values.ndim == 2:
            return np.column_stack([self @ column for column in values.T])
        return np.bincount(
            self.rows, self.entries * values[self.columns], self.shape[0]
        ).astype(float)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic_loss(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of ``labels`` and its gradient with respect to ``log_odds``."""
    return (
        float(np.sum(np.logaddexp(0, log_odds) - labels * log_odds)),
        sigmoid(log_odds) - labels,
    )


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int = 150,
) -> np.ndarray:
    """Minimise the loss using L-BFGS with a backtracking line search."""
    params, history = initial_params, deque(maxlen=8)
    loss, gradient = loss_and_gradient(params)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if (gradient_delta := trial[1] - gradient) @ step > 1e-12:
            history.append((step, gradient_delta))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= 1e-7 * max(abs(loss), 1):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
