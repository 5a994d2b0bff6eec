"""Shared model training utilities: the held-out split, bounded sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.batches import sanitized_text

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def is_held_out(folds: int = 4, held_out_fold: int = 2) -> Column:
    """Return whether a row's ``doc_id`` is in the held-out fold, which must not be trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(held_out_fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct (``text``, ``label``) rows by a hash of ``doc_id``.

    Labels other than 0 and 1 are ignored. Duplicate ids resolve to the minimum text and maximum label.
    """
    parsed_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    )
    valid_labels = parsed_labels.filter("doc_id is not null and label in (0, 1)")
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(sanitized_text()).alias("text"), F.max("label").alias("label"))
        .select("text", "label")
        .distinct()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction


def minimize(
    objective: Objective, initial_params: np.ndarray, steps: int, tolerance: float
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS. It must return its value and gradient for given parameters.

    Stops after ``steps`` iterations, or once the relative improvement is at most ``tolerance``.
    """
    params, history = initial_params, deque(maxlen=10)
    value, gradient = objective(params)
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(30):
            next_value, next_gradient = objective(params + step)
            if next_value <= value + 1e-4 * (step @ gradient):
                break
            step /= 2
        if value - next_value <= tolerance * abs(value):
            break
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        params = params + step
        value = next_value
        gradient = next_gradient
    return params
