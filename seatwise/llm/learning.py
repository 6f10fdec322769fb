"""Training utilities shared by the lightweight classifiers: fold assignment, the Adam optimiser and softmax."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

Parameters = dict[str, np.ndarray]


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def adam(
    initial_params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
) -> Parameters:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = {name: value.copy() for name, value in initial_params.items()}
    first_moments = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    second_moments = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(params).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient * gradient - second_moments[name])
            params[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return params
