"""Logistic regression for the small, bounded tables used in ranking and calibration."""

import numpy as np

CONVERGENCE_TOLERANCE = 1e-9


def softplus(values: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + exp(values))`` without overflow."""
    return np.logaddexp(0, values)


def fit_logistic_regression(
    features: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a weighted, L2-regularised logistic regression and return its coefficients ``w``.

    Minimises ``sum(weights * softplus(-features @ w)) + l2_penalty * w @ w / 2``. Each row of
    ``features`` is an example multiplied by its label (+1 or -1), so a positive margin is a correct
    prediction. The loss is strictly convex, so Newton's method with step halving finds its minimum.
    """

    def loss(w: np.ndarray) -> float:
        return weights @ softplus(-features @ w) + l2_penalty * w @ w / 2

    coef = np.zeros(features.shape[1])
    while True:
        p_error = np.exp(-softplus(features @ coef))
        gradient = l2_penalty * coef - features.T @ (weights * p_error)
        hessian = (
            features.T * (weights * p_error * (1 - p_error))
        ) @ features + l2_penalty * np.eye(len(coef))
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss(coef)
        while loss(coef - step) > prev_loss:
            step /= 2
        coef -= step
        if prev_loss - loss(coef) <= CONVERGENCE_TOLERANCE * prev_loss:
            return coef
