"""Naive NumPy reference implementations of statistics that cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def standardize(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    return (values - reference.mean(axis=0)) / reference.std(axis=0)


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    c_value: float = 0.5,
    balanced: bool = True,
) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method. Return the coefficients, with the intercept last."""
    design_matrix = with_intercept(features)
    weights = (
        c_value * len(labels) / (2 * np.bincount(labels)[labels])
        if balanced
        else c_value
    )
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probabilities = sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (weights * (probabilities - labels))
            + penalty @ coefficients
        )
        hessian = (
            design_matrix.T * (weights * probabilities * (1 - probabilities))
        ) @ design_matrix + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean((score_diffs > 0) + 0.5 * (score_diffs == 0)))


def explained_variance(target: np.ndarray, predictors: np.ndarray) -> float:
    design_matrix = with_intercept(predictors)
    residuals = (
        target - design_matrix @ np.linalg.lstsq(design_matrix, target, rcond=None)[0]
    )
    return float(1 - residuals.var() / target.var())
